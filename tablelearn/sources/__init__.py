"""Table I/O: Parquet, CSV files, train/test splits, quarantine tables and upserts."""
