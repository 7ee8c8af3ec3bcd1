"""Output sinks: scratch folders, Parquet tables, the ratio store, and CSV and JSON files."""
