"""Sources and sinks: declared schemas, Parquet and JDBC tables, workspaces."""
