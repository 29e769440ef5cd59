"""Table I/O for Parquet directories, relational databases and shared scratch storage."""
