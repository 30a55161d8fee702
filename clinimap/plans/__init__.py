"""Jobs and named queries over a folder of input tables, and their DuckDB reference SQL."""
