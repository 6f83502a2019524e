import glob

from cablake import cli
from cablake.plans import reports
from tests.oracle import assert_same_rows


def test_monthly_revenue_command(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    rc = cli.main([
        "monthly-revenue",
        "--input_green", f"{small_dir}/green_trips.parquet",
        "--input_yellow", f"{small_dir}/yellow_trips.parquet",
        "--output", out,
    ])
    assert rc == 0
    assert len(glob.glob(out + "/*.parquet")) == 1
    assert_same_rows(spark.read.parquet(out), small_dir, reports.MONTHLY_REVENUE_SQL)


def test_warehouse_command_exit_code(spark, tiny_dir, tmp_path):
    import os

    assert cli.main(["warehouse", "--tables", tiny_dir, "--database", "cli_wh_ok"]) == 0
    assert spark.table("cli_wh_ok.fact_trips").count() > 0
    # The same trips with zone 1 missing from the lookup: a dropoff there fails the error-level check.
    folder = tmp_path / "tables"
    folder.mkdir()
    for t in ("green_trips", "yellow_trips"):
        os.symlink(f"{tiny_dir}/{t}.parquet", folder / f"{t}.parquet")
    green = spark.read.parquet(f"{tiny_dir}/green_trips.parquet").where("VendorID IS NOT NULL")
    missing = green.select("DOLocationID").first()[0]
    zones = spark.read.parquet(f"{tiny_dir}/taxi_zones.parquet").where(f"LocationID != {missing}")
    zones.write.parquet(str(folder / "taxi_zones.parquet"))
    assert cli.main(["warehouse", "--tables", str(folder), "--database", "cli_wh_bad"]) == 1
    assert spark.table("cli_wh_bad.fact_trips").count() > 0
    spark.sql("DROP DATABASE cli_wh_ok CASCADE")
    spark.sql("DROP DATABASE cli_wh_bad CASCADE")


def test_ingest_command(spark, tiny_dir, tmp_path):
    spark.sql(f"CREATE DATABASE cli_ingest LOCATION '{tmp_path}/db'")
    command = ["ingest", "--tables", tiny_dir, "--table", "cli_ingest.trips", "--rejects", str(tmp_path / "bad")]
    assert cli.main(command) == 0
    first = spark.table("cli_ingest.trips")
    n, empty = first.count(), first.where("passenger_count = 0").count()
    assert n > 0 and spark.read.parquet(str(tmp_path / "bad")).columns == ["file_path", "line_no", "line", "reason"]
    assert cli.main([*command, "--append"]) == 0
    assert spark.table("cli_ingest.trips").count() == 2 * n - empty
    spark.sql("DROP DATABASE cli_ingest CASCADE")


def test_publish_and_decode_commands(spark, tiny_dir, tmp_path):
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    assert cli.main(["publish", "--tables", tiny_dir, "--topic-folder", topic, "--rejects", str(tmp_path / "unsent")]) == 0
    sent = spark.read.parquet(topic).count()
    assert sent > 0 and spark.read.parquet(str(tmp_path / "unsent")).count() > 0
    for _ in range(2):  # a second run finds nothing new
        assert cli.main(["decode", "--topic-folder", topic, "--work", work]) == 0
    assert len(glob.glob(work + "/**/valid", recursive=True)) == 1
    assert spark.read.parquet(glob.glob(work + "/**/valid", recursive=True)[0]).count() == sent


def test_load_zones_and_files(spark, tmp_path, capsys):
    import gzip

    from cablake.schemas import GREEN

    zones = tmp_path / "zones.csv"
    zones.write_text('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Newark Airport","EWR"\n264,"Unknown","NV","N/A"\n')
    spark.sql("DROP TABLE IF EXISTS cli_zones")
    for _ in range(2):
        assert cli.main(["load-zones", "--file", str(zones), "--table", "cli_zones"]) == 0
    assert [tuple(r) for r in spark.table("cli_zones").orderBy("LocationID").collect()] == [(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "NV", "N/A")]
    spark.sql("DROP TABLE cli_zones")
    (tmp_path / "in/raw/green").mkdir(parents=True)
    (tmp_path / "in/raw/green/a.csv.gz").write_bytes(gzip.compress((GREEN.header + "\n").encode()))
    assert cli.main(["load-files", "--folder", str(tmp_path / "in"), "--lake", str(tmp_path / "lake")]) == 0
    assert "raw/green/a.csv" in capsys.readouterr().out
