"""Sources and sinks: CSV files, the Parquet lake, the catalog warehouse and JDBC."""
