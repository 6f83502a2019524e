"""Command-line entry points, for ``spark-submit`` or ``python -m cablake.cli``.

Examples::

    spark-submit --py-files cablake.zip cablake/cli.py monthly-revenue \\
        --input_green 'lake/green/*/*' --input_yellow 'lake/yellow/*/*' --output reports/monthly
    python -m cablake.cli warehouse --tables /data/landed --database trips_wh
    python -m cablake.cli raw-to-parquet --tables /data/landed --lake /data/lake
    python -m cablake.cli backfill --tables /data/landed --lake /data/lake --service green --year 2020 --months 1 2
    python -m cablake.cli ingest --tables /data/landed --table trips.yellow_trip_data --month 2021-01 --rejects /data/bad
    python -m cablake.cli load-files --folder /data/incoming --lake /data/lake
    python -m cablake.cli load-zones --file taxi+_zone_lookup.csv --table trips.zones
    python -m cablake.cli publish --tables /data/landed --topic-folder /data/topics/rides --rejects /data/unsent
    python -m cablake.cli decode --topic-folder /data/topics/rides --work /data/streams/decoded
    python -m cablake.cli vendor-counts --topic-folder /data/topics/rides --work /data/streams/vendors

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever the submit command sets.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"cablake-{name}").getOrCreate()


def _pairs(options: list[str]) -> dict[str, str]:
    """KEY=VALUE arguments as a dictionary."""
    return dict(o.split("=", 1) for o in options)


def _keep_rejects(rejects: DataFrame, path: str | None) -> None:
    """Add rejected lines to ``path``, when one is given."""
    if path:
        rejects.write.mode("append").parquet(path)


def _topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The ride topic as a stream, from a broker or a folder."""
    from cablake.streaming.rides import kafka_source, topic_folder_source

    if args.bootstrap_servers:
        return kafka_source(spark, args.bootstrap_servers, args.topic, **_pairs(args.kafka_option))
    return topic_folder_source(spark, args.topic_folder)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and return the exit code."""
    parser = argparse.ArgumentParser(prog="cablake")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("monthly-revenue", help="monthly revenue per zone and service")
    p.add_argument("--input_green", required=True)
    p.add_argument("--input_yellow", required=True)
    p.add_argument("--output", help="write the report here as a single Parquet file")
    p.add_argument("--table", help="write the report to this warehouse table instead")
    p.add_argument("--table-format", help="data source for --table, such as a warehouse connector")
    p.add_argument("--option", action="append", default=[], help="KEY=VALUE options for --table-format")

    p = sub.add_parser("hourly-zone-report", help="hourly green and yellow revenue with zone attributes")
    p.add_argument("--tables", required=True, help="folder with green_trips, yellow_trips, taxi_zones")
    p.add_argument("--output", required=True)
    p.add_argument("--cutoff", default="2020-01-01 00:00:00")

    p = sub.add_parser("warehouse", help="seed, staging, dimension, fact and checks")
    p.add_argument("--tables", required=True)
    p.add_argument("--database", required=True)

    p = sub.add_parser("raw-to-parquet", help="raw green and yellow files to the lake")
    p.add_argument("--tables", required=True, help="folder with trip_file_lines")
    p.add_argument("--lake", required=True)
    p.add_argument("--files-per-month", type=int, default=None)
    p.add_argument("--rejects", help="folder for lines that cannot be loaded")

    p = sub.add_parser("backfill", help="chosen months of one service to gzip Parquet")
    p.add_argument("--tables", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--service", default="yellow")
    p.add_argument("--year", type=int, default=2020)
    p.add_argument("--months", type=int, nargs="+", default=[1, 2])
    p.add_argument("--rejects", help="folder for lines that cannot be loaded")

    p = sub.add_parser("ingest", help="one month of raw files to a SQL table")
    p.add_argument("--tables", required=True, help="folder with trip_file_lines")
    p.add_argument("--table", required=True, help="target table")
    p.add_argument("--url", help="JDBC address of an external database; without it the table is in the catalog")
    p.add_argument("--property", action="append", default=[], help="KEY=VALUE connection properties for --url")
    p.add_argument("--service", default="yellow")
    p.add_argument("--month", default="2021-01")
    p.add_argument("--append", action="store_true", help="append trips that had passengers instead of replacing the table")
    p.add_argument("--rejects", help="folder for lines that cannot be loaded")

    p = sub.add_parser("load-files", help="newly arrived .csv.gz trip files to the lake, each once")
    p.add_argument("--folder", required=True, help="folder with raw/SERVICE/...")
    p.add_argument("--lake", required=True, help="folder for trips, rejected lines, the report and the checkpoint")

    p = sub.add_parser("load-zones", help="a zone lookup CSV file to a SQL table, replacing it")
    p.add_argument("--file", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--url", help="JDBC address of an external database; without it the table is in the catalog")
    p.add_argument("--property", action="append", default=[], help="KEY=VALUE connection properties for --url")

    p = sub.add_parser("publish", help="raw yellow trips to the ride topic")
    p.add_argument("--tables", required=True, help="folder with trip_file_lines")
    p.add_argument("--topic-folder")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--kafka-option", action="append", default=[], help="KEY=VALUE Kafka settings, such as logins")
    p.add_argument("--topic", default="rides")
    p.add_argument("--rejects", help="folder for lines that cannot be sent")

    p = sub.add_parser("decode", help="what is new on the ride topic to typed rides, bad messages set aside")
    p.add_argument("--topic-folder")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--kafka-option", action="append", default=[], help="KEY=VALUE Kafka settings, such as logins")
    p.add_argument("--topic", default="rides")
    p.add_argument("--work", required=True, help="folder for the rides, the bad messages and the checkpoint")

    p = sub.add_parser("ride-fact", help="what is new on the ride topic to a fact table by pickup date, with zone names")
    p.add_argument("--topic-folder")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--kafka-option", action="append", default=[], help="KEY=VALUE Kafka settings, such as logins")
    p.add_argument("--topic", default="rides")
    p.add_argument("--tables", required=True, help="folder with taxi_zones")
    p.add_argument("--work", required=True, help="folder for the fact, the bad messages and the checkpoint")

    p = sub.add_parser("vendor-counts", help="running ride count per vendor, printed every 10 s")
    p.add_argument("--topic-folder")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--kafka-option", action="append", default=[], help="KEY=VALUE Kafka settings, such as logins")
    p.add_argument("--topic", default="rides")
    p.add_argument("--work", required=True, help="checkpoint folder")

    args = parser.parse_args(argv)
    spark = _session(args.command)

    if args.command == "monthly-revenue":
        from cablake.plans.reports import run_monthly_revenue_report

        options = _pairs(args.option)
        run_monthly_revenue_report(
            spark, args.input_green, args.input_yellow, args.output, args.table, args.table_format, options
        )
    elif args.command == "hourly-zone-report":
        from cablake.plans.reports import run_hourly_zone_report
        from cablake.schemas import GREEN, YELLOW
        from cablake.sources.tables import trips, zones

        run_hourly_zone_report(
            spark,
            trips(spark, args.tables, GREEN),
            trips(spark, args.tables, YELLOW),
            zones(spark, args.tables),
            args.output,
            cutoff=args.cutoff,
        )
    elif args.command == "warehouse":
        from cablake.plans.warehouse import build_warehouse
        from cablake.schemas import GREEN, YELLOW
        from cablake.sources.tables import trips, zones

        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")
        result = build_warehouse(
            spark,
            trips(spark, args.tables, GREEN),
            trips(spark, args.tables, YELLOW),
            zones(spark, args.tables),
            args.database,
        )
        result.checks.show(truncate=False)
        if result.failed:
            print("error-level data checks failed", file=sys.stderr)
            return 1
    elif args.command == "raw-to-parquet":
        from cablake.plans.ingest import land_services
        from cablake.sources.tables import file_lines

        land_services(spark, file_lines(spark, args.tables), args.lake, files_per_month=args.files_per_month, rejects_path=args.rejects)
    elif args.command == "backfill":
        from cablake.plans.ingest import backfill
        from cablake.sources.tables import file_lines

        result = backfill(spark, file_lines(spark, args.tables), args.lake, args.service, args.year, args.months)
        result.profile.show(truncate=False)
        _keep_rejects(result.rejects, args.rejects)
    elif args.command == "ingest":
        from cablake.plans.ingest import SqlTarget, clean_and_append, load_month_replace
        from cablake.schemas import SERVICES
        from cablake.sources.tables import file_lines

        year, month = (int(x) for x in args.month.split("-"))
        target = SqlTarget(args.table, args.url, _pairs(args.property))
        load = clean_and_append if args.append else load_month_replace
        result = load(file_lines(spark, args.tables), SERVICES[args.service], [(year, month)], target)
        _keep_rejects(result.rejects, args.rejects)
    elif args.command == "load-files":
        from cablake.plans.new_files import load_arrived

        load_arrived(spark, args.folder, args.lake).orderBy("file_path").show(1000, truncate=False)
    elif args.command == "load-zones":
        from cablake.plans.ingest import SqlTarget
        from cablake.schemas import ZONES
        from cablake.sources.files import csv_typed

        target, zone_df = SqlTarget(args.table, args.url, _pairs(args.property)), csv_typed(spark, args.file, ZONES)
        target.create_empty(zone_df)
        target.append(zone_df)
    elif args.command == "publish":
        from cablake.sources.tables import file_lines
        from cablake.streaming.publish import publish, ride_messages_from_lines

        out = ride_messages_from_lines(file_lines(spark, args.tables))
        publish(out.messages, args.topic_folder, args.bootstrap_servers, args.topic, _pairs(args.kafka_option))
        _keep_rejects(out.rejects, args.rejects)
    elif args.command == "decode":
        from cablake.streaming.rides import StreamRun, run_available, start_decode

        run_available(start_decode(_topic(spark, args), StreamRun.under(args.work)))
    elif args.command == "ride-fact":
        from cablake.plans.warehouse import typed_zones
        from cablake.sources.tables import zones
        from cablake.streaming.ride_fact import start_ride_fact
        from cablake.streaming.rides import StreamRun, run_available

        lookup = typed_zones(zones(spark, args.tables))
        run_available(start_ride_fact(_topic(spark, args), lookup, StreamRun.under(args.work)))
    elif args.command == "vendor-counts":
        from cablake.streaming.rides import start_vendor_snapshots

        start_vendor_snapshots(_topic(spark, args), args.work).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
