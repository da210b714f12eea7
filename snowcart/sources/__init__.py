"""Sources and sinks: the staging table, delivered CSV files, JDBC databases,
named Parquet tables, and the sorted and keyed report stores."""
