"""Writers: Parquet lake datasets, catalog tables and views, JDBC tables."""
