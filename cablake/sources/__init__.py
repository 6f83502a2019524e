"""Readers: landed trip tables, raw monthly text files, CSV, JDBC and the catalog."""
