import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cablake.operators.graph import pagerank
from cablake.plans import modeling


def brute_pagerank(n_ids, edges, d=0.85, tol=1e-10):
    idx = {z: i for i, z in enumerate(n_ids)}
    n = len(n_ids)
    w = np.zeros((n, n))
    for (u, v), c in edges.items():
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        new = (1 - d) / n + d * (r @ p + dangling / n)
        if np.abs(new - r).sum() < tol:
            return dict(zip(n_ids, new))
        r = new


def test_pagerank_small_graph(spark):
    # A made-up graph with a dangling node (4), a self loop and an isolated node (5).
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "node int")
    e = {(1, 2): 3.0, (2, 3): 1.0, (3, 1): 2.0, (3, 4): 1.0, (2, 2): 1.0}
    edges = spark.createDataFrame([(u, v, w) for (u, v), w in e.items()], "src int, dst int, w double")
    got = {r.node: r.rank for r in pagerank(nodes, edges).collect()}
    exp = brute_pagerank(list(range(1, 6)), e)
    assert abs(sum(got.values()) - 1) < 1e-12
    for k in exp:
        assert abs(got[k] - exp[k]) < 1e-9


def test_zone_flow_rank(spark, tiny_dir):
    got = {r.zone: r.rank for r in modeling.zone_flow_rank(spark, tiny_dir).collect()}
    zones = pd.read_parquet(f"{tiny_dir}/taxi_zones.parquet")["LocationID"].tolist()
    listed = set(zones)
    edges = {}
    for t in ("green_trips", "yellow_trips"):
        df = pd.read_parquet(f"{tiny_dir}/{t}.parquet", columns=["PULocationID", "DOLocationID"])
        for u, v in df.itertuples(index=False):
            if u in listed and v in listed:
                edges[(u, v)] = edges.get((u, v), 0) + 1
    exp = brute_pagerank(zones, edges)
    assert set(got) == set(exp)
    assert max(abs(got[k] - exp[k]) for k in exp) < 1e-9


def test_duration_model_beats_baseline(spark, small_dir):
    metrics = {r.metric: r.value for r in modeling.trip_duration_model(spark, small_dir).collect()}
    eligible = modeling.green_duration_data(spark, small_dir).count()
    assert metrics["train_rows"] + metrics["test_rows"] == eligible
    assert metrics["rmse"] <= 0.8 * metrics["baseline_rmse"], metrics


def test_scoring_every_trip(spark, small_dir):
    scored = modeling.score_trip_durations(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/green_trips.parquet").count()
    assert scored.count() == total
    assert scored.where(F.col("predicted_minutes").isNotNull()).count() > 0.8 * total


def test_zone_clusters(spark, small_dir):
    df = modeling.zone_demand_clusters(spark, small_dir)
    rows = df.collect()
    zones = {r.zone for r in rows}
    assert len(zones) == len(rows)
    assert {r.cluster for r in rows} <= set(range(6))
    assert len({r.cluster for r in rows}) > 1
