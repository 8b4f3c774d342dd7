"""Readers and writers: typed table scans, CSV and JSON dumps, Parquet stores."""
