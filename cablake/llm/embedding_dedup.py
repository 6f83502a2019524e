"""Near-duplicate embeddings: cells of spherical k-means, compared block by block.

Every vector belongs to the cell of its nearest centroid. Two vectors of cosine
``t`` or more lie at most ``sqrt(2 - 2t)`` apart, so if they fall into different
cells, one of the two is at most half that far from the plane between the
cells' centroids. Such border vectors visit the other cell as guests. Comparing
each cell's own vectors with its own and its guests therefore finds every link,
whatever the centroids are; good centroids only save work.

Cells are cut into blocks, and each task multiplies one block with another and
returns a count and one link per vector, never a row per pair. Identical
vectors are folded into one before the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from cablake.llm.components import connected_components, spanning_links
from cablake.llm.workspace import Workspace

BLOCK_ROWS = 4096
# Vectors compared with all centroids at a time.
PLACED_ROWS = 1024


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = 8192,
    max_cells: int = 4096,
    fit_rows: int = 50_000,
    fit_steps: int = 4,
) -> DataFrame:
    """(id, n_links, component_id, kept) for each row of ``vectors``.

    ``n_links`` counts the other rows at cosine ``threshold`` or more,
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the row that carries it. Vectors that are NULL or zero, or hold a NULL or
    non-finite component, link with nothing, others with vectors of their own
    length. An empty table gives an empty result. Centroids are fitted on about
    ``fit_rows`` vectors of each length; all vectors are assigned and compared.
    """
    work = Workspace(vectors.sparkSession, "embedding_dedup")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    distinct = work.save(distinct.withColumn("key", F.monotonically_increasing_id()))
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.sum("n").alias("rows"), F.count("*").alias("keys"))
    lengths = lengths.where("length > 0 AND rows > 1").collect()
    if not lengths:
        return rows.select(
            F.col("id").alias(id_col),
            F.lit(0).cast("long").alias("n_links"),
            F.col("id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    single = isinstance(vectors.schema[vector_col].dataType.elementType, FloatType)
    kind = "<f4" if single else "<f8"
    packed, found = [], []
    for length, _, keys in lengths:
        packed.append(work.save(_pack(distinct.where(F.size("vector") == length))))
        cells = min(max_cells, math.ceil(keys / cell_rows))
        centroids = _fit(packed[-1], cells, kind, min(1.0, fit_rows / keys), fit_steps)
        found.append(work.save(_compare(packed[-1], centroids, threshold, kind, work)))
    packed, found = reduce(DataFrame.unionByName, packed), reduce(DataFrame.unionByName, found)

    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")), work)
    parts = work.save(
        distinct.select("key", "first")
        .join(parts, F.col("key") == F.col("node"), "left")
        .select("key", "first", F.coalesce("component", "key").alias("component"))
    )
    smallest = work.save(parts.groupBy("component").agg(F.min("first").alias("component_id")))
    named = parts.join(smallest, "component").join(counts, "key", "left").select("key", "component_id", "links")
    usable = packed.select("key", F.lit(True).alias("usable"))
    named = distinct.join(named, "key").join(usable, "key", "left").where("usable").select("vector", "n", "component_id", "links")
    # Copies of a vector link with each other too.
    links = F.coalesce(F.col("links"), F.lit(0)) + F.col("n") - 1
    return rows.join(work.save(named), "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(links, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )


def _pack(distinct: DataFrame) -> DataFrame:
    """(key, n, packed): usable vectors as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            good = np.isfinite(values).all(1) & (values != 0).any(1)
            data = pa.array([v.tobytes() for v in values[good]], pa.binary())
            kept = batch.select(["key", "n"]).filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([*kept.columns, data], ["key", "n", "packed"])

    return distinct.select("key", "n", "vector").mapInArrow(pack, "key long, n long, packed binary")


def _units(packed: pd.Series, kind: str) -> np.ndarray:
    """Packed vectors as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fit(packed: DataFrame, cells: int, kind: str, share: float, steps: int) -> np.ndarray:
    """Spherical k-means on a share of the vectors picked by hash. One centroid per cell reaches the driver."""
    chosen = F.xxhash64("key") % 1_000_000
    sample = packed.where(F.abs(chosen) < math.ceil(share * 1_000_000)).select("key", "packed")
    first = sample.orderBy(F.xxhash64("key", F.lit(1)), "key").limit(cells).toPandas()
    if first.empty:
        return np.zeros((1, 1))
    centroids = _units(first.packed, kind)
    for _ in range(steps if len(centroids) > 1 else 0):

        def sums(frames: Iterator[pd.DataFrame], centroids: np.ndarray = centroids) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(centroids)
            for frame in frames:
                for k in range(0, len(frame), PLACED_ROWS):
                    unit = _units(frame.packed[k : k + PLACED_ROWS], kind)
                    np.add.at(total, (unit @ centroids.T).argmax(1), unit)
            cell, axis = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"cell": cell, "axis": axis, "value": total.ravel()})

        moved = sample.mapInPandas(sums, "cell int, axis int, value double").groupBy("cell", "axis").sum("value").toPandas()
        after = np.zeros_like(centroids)
        after[moved.cell, moved.axis] = moved["sum(value)"]
        size = np.linalg.norm(after, axis=1, keepdims=True)
        centroids = np.where(size > 0, after / np.where(size > 0, size, 1), centroids)
    return centroids


def _compare(packed: DataFrame, centroids: np.ndarray, threshold: float, kind: str, work: Workspace) -> DataFrame:
    """(key, links, root) rows: counts of linked rows to be summed by key, and links that connect them."""
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) / 2 + 1e-9

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Distances between centroids from their products; the rounding of these is well below the margin.
        apart = np.sqrt(np.maximum(0, 2 - 2 * (centroids @ centroids.T)))
        for frame in frames:
            if not len(frame):
                continue
            if len(centroids) == 1:
                yield frame.assign(home=0, guest_in=[[]] * len(frame))
                continue
            homes, guests = [], []
            for k in range(0, len(frame), PLACED_ROWS):
                near = _units(frame.packed[k : k + PLACED_ROWS], kind) @ centroids.T
                home = near.argmax(1)
                border = near.max(1, keepdims=True) - near <= reach * apart[home] + 1e-7
                border[np.arange(len(home)), home] = False
                homes.append(home)
                guests += [np.flatnonzero(x) for x in border]
            yield frame.assign(home=np.concatenate(homes), guest_in=guests)

    placed = work.save(packed.mapInPandas(place, "key long, n long, packed binary, home int, guest_in array<int>"))
    here = placed.withColumn("cell", F.explode(F.concat(F.array("home"), "guest_in")))
    # One row per cell, and so small enough to send to every task.
    sizes = here.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("cell") == F.col("home")) / BLOCK_ROWS).cast("int").alias("homes"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("alls"),
    )
    here = here.join(F.broadcast(sizes.where("homes > 0")), "cell")
    left = here.where("cell = home").select(
        "*", F.lit(True).alias("left"), F.pmod(F.hash("key"), "homes").alias("i"), F.explode(F.expr("sequence(0, alls - 1)")).alias("j")
    )
    right = here.select(
        "*", F.lit(False).alias("left"), F.explode(F.expr("sequence(0, homes - 1)")).alias("i"), F.pmod(F.hash("key"), "alls").alias("j")
    )

    def products(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return _linked(key[0], frame, threshold, kind)

    return left.unionByName(right).groupBy("cell", "i", "j").applyInPandas(products, "key long, links long, root long")


def _linked(cell: int, frame: pd.DataFrame, threshold: float, kind: str) -> pd.DataFrame:
    """Links between a cell's own vectors in one block and its own or guest vectors in another."""
    own, other = frame[frame.left], frame[~frame.left]
    a_keys, b_keys, a_n, b_n = own.key.to_numpy(), other.key.to_numpy(), own.n.to_numpy(), other.n.to_numpy()
    home = other.home.to_numpy()
    # A link between two cells may be seen in both; then the lower cell counts it.
    guests = own.guest_in.to_numpy()
    visits = np.repeat(np.arange(len(own)), [len(x) for x in guests]) << 32
    visits |= np.concatenate([*guests, np.empty(0)]).astype(np.int64)
    counts: dict[str, np.ndarray] = {"a": np.zeros(len(own)), "b": np.zeros(len(other))}
    nodes, roots = np.empty(0, np.int64), np.empty(0, np.int64)
    if len(own) and len(other):
        units, others = _units(own.packed, kind), _units(other.packed, kind).T
        for k in range(0, len(own), 512):
            i, j = np.nonzero(units[k : k + 512] @ others >= threshold)
            i += k
            guest = home[j] != cell
            seen_twice = guest & (home[j] < cell) & np.isin((i << 32) | home[j], visits)
            once = (a_keys[i] != b_keys[j]) & ~seen_twice
            i, j, guest = i[once], j[once], guest[once]
            counts["a"] += np.bincount(i, b_n[j], len(own))
            counts["b"] += np.bincount(j[guest], a_n[i[guest]], len(other))
            nodes, roots = spanning_links(np.append(nodes, a_keys[i]), np.append(roots, b_keys[j]))
    links = pd.concat([pd.Series(counts["a"], a_keys), pd.Series(counts["b"], b_keys)])
    links = links[links > 0].groupby(level=0).sum()
    keys = links.index.to_numpy(np.int64)
    root = roots[np.searchsorted(nodes, keys)]
    return pd.DataFrame({"key": keys, "links": links.to_numpy().astype(np.int64), "root": root})
