from pyspark.sql import functions as F

from cablake.schemas import GREEN
from cablake.sources import files
from cablake.sinks.files import write_parquet, write_single_file


def _land_csv(spark, small_dir, root):
    """Write two months of green trips as gzip CSV in the release layout."""
    g = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    months = [(2020, 1), (2020, 2)]
    for (y, m), path in zip(months, files.monthly_paths(root, "green", months)):
        part = g.where((F.year(GREEN.pickup) == y) & (F.month(GREEN.pickup) == m))
        tmp = path + ".dir"
        part.coalesce(1).write.option("header", True).option("compression", "gzip").option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
        ).csv(tmp)
        import glob
        import os

        (src,) = glob.glob(os.path.join(tmp, "*.csv.gz"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        os.replace(src, path)
    return g, months


def test_monthly_files_round_trip(spark, small_dir, tmp_path):
    root = str(tmp_path / "raw")
    g, months = _land_csv(spark, small_dir, root)
    df = files.monthly_files(spark, files.monthly_paths(root, "green", months), GREEN)
    expected = g.where((F.year(GREEN.pickup) == 2020) & (F.month(GREEN.pickup) <= 2))
    assert df.drop("year", "month").exceptAll(expected).count() == 0
    assert expected.exceptAll(df.drop("year", "month")).count() == 0
    got = {(r.year, r.month): r["count"] for r in df.groupBy("year", "month").count().collect()}
    assert set(got) == set(months)
    header = files.csv_header(spark, files.monthly_paths(root, "green", months)[0])
    assert header.columns == GREEN.names and all(t == "string" for _, t in header.dtypes)
    inferred = dict(files.csv_inferred(spark, files.monthly_paths(root, "green", months)[0]).dtypes)
    assert inferred["lpep_pickup_datetime"] == "timestamp_ntz"
    assert inferred["fare_amount"] == "double"


def test_parquet_modes(spark, small_dir, tmp_path):
    g = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    path = str(tmp_path / "g")
    write_parquet(g, path, files=4)
    import pytest

    with pytest.raises(Exception):
        write_parquet(g, path)
    write_parquet(g, path, mode="overwrite", compression="gzip")
    assert files.parquet(spark, path).count() == g.count()
    single = str(tmp_path / "one")
    write_single_file(g.groupBy("VendorID").count(), single)
    import glob

    assert len(glob.glob(single + "/*.parquet")) == 1
