"""Writers: parquet tables, text folders, JDBC tables and search indexes."""
