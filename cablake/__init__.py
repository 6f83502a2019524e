"""cablake: taxi-trip data pipelines on Apache Spark.

Loads raw monthly trip files into a typed Parquet lake or SQL tables, builds
deduplicated staging, dimension and fact tables, checks their quality,
reports revenue and demand by zone, month and service, and keeps running
aggregates over a stream of JSON ride messages.

Everything is written with DataFrames, Spark SQL and Structured Streaming so
that Catalyst and adaptive execution plan the work. Sub-packages:

- ``sources``    readers for trip tables, raw text files, CSV, JDBC and the catalog
- ``sinks``      Parquet, catalog-table and JDBC writers
- ``functions``  column expressions (time buckets, codes, keys, JSON codec)
- ``operators``  DataFrame -> DataFrame building blocks (joins, dedup, checks, sketches)
- ``plans``      the end-to-end jobs and reports
- ``streaming``  Structured Streaming jobs over the ride topic
"""

__version__ = "0.1.0"
