"""Sources and sinks: Parquet tables, monthly export CSV files, report CSV files."""
