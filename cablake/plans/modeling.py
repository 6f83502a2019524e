"""Models over trip tables: trip-duration regression, batch scoring, zone demand
clusters and zone importance in the trip flow graph.

Training and scoring use Spark ML, so both run distributed over the whole
table; fitted models are saved to shared storage and loaded for scoring.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablake.operators.columns import union_all
from cablake.operators.graph import pagerank
from cablake.operators.joins import lookup_join
from cablake.schemas import GREEN, YELLOW
from cablake.session import work_area
from cablake.sources.tables import trips, zones

FEATURES = ["VendorID", "pickup_hour", "pickup_dow", "PULocationID", "DOLocationID", "trip_distance"]
MAX_MINUTES = 180.0
MAX_DISTANCE = 100.0


def duration_features(df: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Model features and the label (minutes from pickup to dropoff)."""
    minutes = F.timestamp_diff("MICROSECOND", pickup, dropoff) / F.lit(60_000_000.0)
    return df.withColumns(
        {
            "pickup_hour": F.hour(pickup),
            "pickup_dow": F.weekday(pickup) + 1,
            "minutes": minutes,
        }
    )


def eligible(df: DataFrame) -> DataFrame:
    """Rows with all features, a duration in (0, 180] minutes and a distance in [0, 100]."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(
        cond
        & (F.col("minutes") > 0)
        & (F.col("minutes") <= MAX_MINUTES)
        & (F.col("trip_distance") >= 0)
        & (F.col("trip_distance") <= MAX_DISTANCE)
    )


def duration_pipeline(seed: int = 42) -> Pipeline:
    """Feature assembly and gradient-boosted trees predicting trip minutes."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="minutes", maxIter=40, maxDepth=6, stepSize=0.2, seed=seed
    )
    return Pipeline(stages=[assembler, gbt])


def train_duration_model(data: DataFrame, model_path: str, seed: int = 42, test_share: float = 0.2):
    """Fit on a seeded random ~80% of the eligible rows, save the model, and
    report held-out accuracy as (metric, value) rows.

    The split is checkpointed so training and evaluation see the same rows
    even if a task is recomputed.
    """
    train, test = data.randomSplit([1 - test_share, test_share], seed=seed)
    train = train.checkpoint(eager=True)
    test = test.checkpoint(eager=True)
    model = duration_pipeline(seed).fit(train)
    model.write().overwrite().save(model_path)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("minutes").alias("mean")).first()
    scored = model.transform(test)
    m = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(F.col("minutes") - F.col("prediction"), 2)).alias("sse"),
        F.sum(F.pow(F.col("minutes") - F.lit(stats["mean"]), 2)).alias("sse_base"),
        F.avg("minutes").alias("mean"),
    ).first()
    sst = scored.agg(F.sum(F.pow(F.col("minutes") - F.lit(m["mean"]), 2))).first()[0]
    n = m["n"] or 0
    rows = [
        ("train_rows", float(stats["n"])),
        ("test_rows", float(n)),
        ("rmse", math.sqrt(m["sse"] / n) if n else None),
        ("baseline_rmse", math.sqrt(m["sse_base"] / n) if n else None),
        ("r2", 1.0 - m["sse"] / sst if sst else None),
    ]
    return data.sparkSession.createDataFrame(rows, "metric string, value double"), model


def green_duration_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible green trips with the model features and the label."""
    t = trips(spark, tables_dir, GREEN)
    return eligible(duration_features(t, GREEN.pickup, GREEN.dropoff)).select(*FEATURES, "minutes")


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the green trip duration model, save it, and report held-out accuracy."""
    path = work_area(spark, "trip_duration_model") + "/model"
    metrics, _ = train_duration_model(green_duration_data(spark, tables_dir), path)
    return metrics


def score_trips(model_path: str, df: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Predicted minutes for every trip with a saved model; NULL where a feature is missing.

    Scoring is a map over partitions inside the JVM: each task scores its
    batch of rows with the broadcast trees, and no row moves between tasks.
    """
    model = PipelineModel.load(model_path)
    feats = duration_features(df, pickup, dropoff)
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(feats)
    return scored.withColumn("predicted_minutes", F.when(complete, F.col("prediction"))).drop(
        "features", "prediction", "pickup_hour", "pickup_dow"
    )


def score_trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every green trip with its predicted duration from a saved model."""
    path = work_area(spark, "score_trip_durations") + "/model"
    train_duration_model(green_duration_data(spark, tables_dir), path)
    return score_trips(path, trips(spark, tables_dir, GREEN), GREEN.pickup, GREEN.dropoff)


# ---------------------------------------------------------------------------
# Zone demand clusters
# ---------------------------------------------------------------------------

WEEK_SLOTS = 7 * 24


def weekly_shape(pickups: DataFrame) -> DataFrame:
    """Per zone, the share of its pickups in each of the 168 (day of week, hour) slots, as a vector.

    Shares are computed on the aggregated (zone, slot) rows, at most 168 per
    zone, before they are pivoted into one column per slot.
    """
    slot = (F.weekday("t") * 24 + F.hour("t")).alias("slot")
    counts = pickups.where(F.col("zone").isNotNull()).groupBy("zone", slot).agg(F.count(F.lit(1)).alias("n"))
    per_zone = Window.partitionBy("zone")
    shares = counts.select(
        "zone", "slot", (F.col("n") / F.sum("n").over(per_zone)).alias("share"), F.sum("n").over(per_zone).alias("trips")
    )
    wide = shares.groupBy("zone", "trips").pivot("slot", list(range(WEEK_SLOTS))).agg(F.first("share"))
    cols = [str(i) for i in range(WEEK_SLOTS)]
    wide = wide.fillna(0.0, subset=cols)
    return VectorAssembler(inputCols=cols, outputCol="features").transform(wide).select("zone", "trips", "features")


def zone_clusters(shapes: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """(zone, trips, cluster) from k-means over the weekly shape vectors."""
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(shapes)
    return model.transform(shapes).select("zone", "trips", F.col("cluster").cast("int"))


def zone_demand_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Pickup zones grouped into ``k`` clusters by their weekly demand shape (yellow and green)."""
    pickups = union_all(
        [
            trips(spark, tables_dir, YELLOW).select(F.col("PULocationID").alias("zone"), F.col(YELLOW.pickup).alias("t")),
            trips(spark, tables_dir, GREEN).select(F.col("PULocationID").alias("zone"), F.col(GREEN.pickup).alias("t")),
        ]
    )
    return zone_clusters(weekly_shape(pickups), k=k)


# ---------------------------------------------------------------------------
# Zone importance in the trip flow graph
# ---------------------------------------------------------------------------


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the taxi zones over green and yellow trip flows (weights = trips)."""
    ids = zones(spark, tables_dir).select(F.col("LocationID").alias("node")).distinct()
    flows = union_all(
        [trips(spark, tables_dir, s).select("PULocationID", "DOLocationID") for s in (GREEN, YELLOW)]
    )
    listed_src = ids.select(F.col("node").alias("__s"))
    listed_dst = ids.select(F.col("node").alias("__d"))
    flows = lookup_join(flows, listed_src, F.col("PULocationID") == F.col("__s"), "left_semi")
    flows = lookup_join(flows, listed_dst, F.col("DOLocationID") == F.col("__d"), "left_semi")
    edges = flows.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    ranks = pagerank(ids, edges)
    return ranks.select(F.col("node").alias("zone"), "rank")
