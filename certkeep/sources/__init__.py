"""Table definitions and Parquet readers and writers."""
