"""End-to-end jobs. Each public job taking ``(spark, tables_dir)`` reads the
landed tables from that folder and returns its result as a DataFrame."""
