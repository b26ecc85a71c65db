"""Table readers and writers: parquet tables, CSV files and uploads, report tables."""
