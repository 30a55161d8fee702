"""Readers and writers: input tables, versioned tables, JSON array files and JDBC."""
