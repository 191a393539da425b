"""Sources and sinks: Parquet tables, CSV, zipped CSV archives, JDBC."""
