"""Data sources and sinks: Parquet and catalog tables, CSV exports, text lists and result tables."""
