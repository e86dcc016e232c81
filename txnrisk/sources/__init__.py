"""Reading and writing tables: Parquet tables, CSV exports, sinks and stores."""
