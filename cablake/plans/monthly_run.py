"""The whole monthly run: raw cab trip files to typed lake tables to the revenue report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cablake.plans.ingest import accepted_lines_sql, land_services
from cablake.plans.reports import MONTHLY_REVENUE_SQL, combine_services, monthly_revenue
from cablake.schemas import GREEN, YELLOW, Service
from cablake.session import work_area
from cablake.sinks.files import write_single_file
from cablake.sources.tables import file_lines


def landed_trips(spark: SparkSession, lake_root: str, service: Service) -> DataFrame:
    """One service's trips in the lake; empty when none of its lines were accepted."""
    fields = [T.StructField(name, dtype) for name, dtype in service.columns]
    schema = T.StructType([*fields, T.StructField("service", T.StringType())])
    return spark.read.schema(schema).parquet(lake_root).where(f"service = '{service.name}'").select(*service.names)


def revenue_from_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Land both cab services under ``root/lake``, set bad lines aside under
    ``root/rejects`` and write the monthly revenue report to ``root/report``.

    A file with a wrong header stops the run before anything is written.
    """
    land_services(spark, lines, f"{root}/lake", rejects_path=f"{root}/rejects", any_folder=True)
    combined = combine_services(landed_trips(spark, f"{root}/lake", GREEN), landed_trips(spark, f"{root}/lake", YELLOW))
    return spark.read.parquet(write_single_file(monthly_revenue(combined), f"{root}/report"))


def raw_files_to_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone and service over every line that the raw files hold."""
    return revenue_from_files(spark, file_lines(spark, tables_dir), work_area(spark, "raw_files_to_revenue"))


RAW_FILES_TO_REVENUE_SQL = f"""
WITH green_trips AS ({accepted_lines_sql(GREEN, any_folder=True)}), yellow_trips AS ({accepted_lines_sql(YELLOW, any_folder=True)})
{MONTHLY_REVENUE_SQL}
"""
