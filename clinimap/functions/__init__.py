"""Column expressions: distance, text cleaning, keys and hashes, display text."""
