"""The best documents for each of many queries, by a ranked search over words.

A document's score for an item adds up, over the item's terms, the term's weight
times how much the document is about it, in whole numbers throughout. To find the
best scores without working out all of them, items and documents are both put into
small hierarchies whose nodes hold the largest value that each term has below
them. The product of two nodes bounds the score of every pair below. If it stays
under the weakest of the scores that the node's items already hold in their lists,
the whole batch of pairs is left out; no better document can be lost by this.

Documents are searched in blocks on all executors, each with lists of its own, and
the lists are merged at the end. Items are worked off in groups of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.llm.slices import text_slices
from cablake.llm.workspace import Workspace

# Bytes of item texts that are searched for at once.
GROUP_BYTES = 20_000_000
# Children of a node in both hierarchies, and documents of a block.
WIDTH, BLOCK_DOCS = 8, 2048
# A-Z lower-cased; the ASCII characters that are no letter or digit separate terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all characters beyond ASCII."""
    data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
    return data.translate(_TERMS).split()


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, times): each document's number of terms, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = [terms(x) for x in rows.column("text").cast(pa.large_binary()).to_pylist()]
                sizes = np.array([len(w) for w in words], np.int64)
                known = np.fromiter((k for doc in words for k in map(shared.value.get, doc, repeat(-1))), np.int64, sizes.sum())
                pairs = (np.repeat(np.arange(len(words)), sizes) << 32 | known)[known >= 0]
                pairs, times = np.unique(pairs, return_counts=True)
                edges = np.searchsorted(pairs >> 32, np.arange(len(words) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(edges, x.astype(np.int32)) for x in (pairs & 0xFFFFFFFF, times)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sizes), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def term_weight(docs: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``docs`` documents have."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


@dataclass
class ItemNode:
    """Items with like terms: the terms they have, and each item's total weight of every one of them."""

    items: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    children: list[ItemNode]

    @property
    def most(self) -> np.ndarray:
        return self.weights.max(0)


def item_tree(items: np.ndarray, words: list[dict[int, int]], weight: np.ndarray, width: int) -> ItemNode:
    """The hierarchy over ``items``, whose terms and their numbers are ``words``."""
    columns = np.unique(np.fromiter((t for i in items for t in words[i]), np.int64))
    # Whole numbers are exact as floats, which multiply faster, while the largest possible score is small enough.
    largest = max((sum(n * int(weight[t]) for t, n in words[i].items()) for i in items), default=0) * 1_000_000
    weights = np.zeros((len(items), len(columns)), np.float64 if largest < 1 << 53 else np.int64)
    for row, i in enumerate(items):
        for t, n in words[i].items():
            weights[row, np.searchsorted(columns, t)] = n * weight[t]
    children = []
    if width > 1:
        children = [item_tree(items[k : k + width], words, weight, width // WIDTH) for k in range(0, len(items), width)]
    return ItemNode(items, columns, weights, children)


class BestLists:
    """For each item, its best documents so far: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = np.zeros((items, k), np.int64)
        self.ids = np.full((items, k), np.iinfo(np.int64).max)

    def weakest(self, items: np.ndarray) -> int:
        """A document must score at least this much to get into the list of any of the items."""
        return max(1, int(self.scores[items, -1].min()))

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        new = scores >= max(1, self.scores[item, -1])
        if new.any():
            scores, ids = np.append(self.scores[item], scores[new]), np.append(self.ids[item], ids[new])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores[item], self.ids[item] = scores[best], ids[best]


def _search_block(tree: ItemNode, ids: np.ndarray, rows: np.ndarray, cols: np.ndarray, values: np.ndarray, vocabulary: int, best: BestLists) -> None:
    """Put the documents of a block into the lists of all items that they are good enough for.

    The document in row ``rows[i]`` has the value ``values[i]`` for the term ``cols[i]``.
    """
    place = np.full(vocabulary, -1)
    for top in tree.children:
        place[top.columns] = np.arange(len(top.columns))
        held = place[cols] >= 0
        docs = np.zeros((-(-len(ids) // WIDTH**2) * WIDTH**2, len(top.columns)), np.float32)
        docs[rows[held], place[cols[held]]] = values[held]
        place[top.columns] = -1
        small = docs.reshape(-1, WIDTH, docs.shape[1]).max(1)
        large = small.reshape(-1, WIDTH, docs.shape[1]).max(1)
        near = large.astype(top.weights.dtype) @ top.most >= best.weakest(top.items)
        for node in top.children:
            columns = np.searchsorted(top.columns, node.columns)
            below = np.flatnonzero(np.repeat(near, WIDTH))
            bounds = small[np.ix_(below, columns)].astype(node.weights.dtype) @ node.most
            below = below[bounds >= best.weakest(node.items)]
            found = (below[:, None] * WIDTH + np.arange(WIDTH)).ravel()
            found = found[found < len(ids)]
            scores = (docs[np.ix_(found, columns)].astype(node.weights.dtype) @ node.weights.T).astype(np.int64)
            for k, item in enumerate(node.items):
                best.add(item, scores[:, k], ids[found])


def best_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """(item, rank, id, score) of the ``k`` documents with the highest scores above 0 for each item.

    Equal scores are ranked by ascending id, NULL ids last. ``items`` has the
    item's id and its text in the column ``text_col``. NULL and blank texts have
    no terms: such items find nothing, such documents are not found. Repeated rows of
    ``docs`` are ranked one by one, those of ``items`` count once; items that share
    an id but not a text each get ranks of their own. Documents count for the
    statistics whether they match or not.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "lexical_search")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    groups = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    found = []
    for group in range(groups):
        # About GROUP_BYTES of item texts reach the driver at a time.
        part = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).orderBy("item", "text").collect()
        names = T.StructType([T.StructField("number", T.IntegerType()), queries.schema["item"]])
        names = spark.createDataFrame([(k, row.item) for k, row in enumerate(part)], names)
        found.append(work.save(_search(rows, [row.text for row in part], k, work).join(F.broadcast(names), "number")))
    result = reduce(DataFrame.unionByName, found)
    return result.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search(docs: DataFrame, items: list[str], k: int, work: Workspace) -> DataFrame:
    """(number, rank, id, score) for the texts ``items``, which are numbered from 0."""
    split = [terms(text) for text in items]
    vocabulary = {term: t for t, term in enumerate(sorted({term for words in split for term in words}))}
    vectors = work.save(_vectors(docs, vocabulary))
    total = vectors.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the items.
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weight = np.array([term_weight(total.docs, int(h)) for h in holding], np.int64)
    words = []
    for doc in split:
        known, times = np.unique([vocabulary[w] for w in doc], return_counts=True)
        words.append(dict(zip(known.astype(int).tolist(), times.tolist())))
    # Items with the same frequent terms, such as those in one language, share nodes.
    order = sorted(range(len(items)), key=lambda i: sorted(words[i], key=lambda t: (weight[t], t)))
    shared = docs.sparkSession.sparkContext.broadcast(item_tree(np.array(order, np.int64), words, weight, WIDTH**2))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestLists(len(items), k)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_DOCS):
                block = batch.slice(first, BLOCK_DOCS)
                ids = block.column(0).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
                length = 25 + 75 * block.column(1).to_numpy() * total.docs // max(1, total.terms)
                sizes = block.column(2).value_lengths().to_numpy()
                cols, times = (block.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                doc = np.repeat(np.arange(len(ids)), sizes)
                values = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
                # Documents whose weightiest term is the same become neighbours.
                by_value = np.lexsort((-values * weight[cols], doc))
                top = np.zeros(len(ids), np.int64)
                top[doc[by_value][::-1]] = cols[by_value][::-1]
                order = np.argsort(top, kind="stable")
                row = np.empty_like(order)
                row[order] = np.arange(len(ids))
                _search_block(shared.value, ids[order], row[doc], cols, values, len(weight), best)
        item, place = np.nonzero(best.scores)
        columns = [item.astype(np.int32), best.ids[item, place], best.scores[item, place]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["number", "id", "score"])

    listed = vectors.where(F.size("terms") > 0).mapInArrow(search, "number int, id long, score long")
    ranked = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    listed = listed.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return listed.select("number", "rank", F.expr("nullif(id, 9223372036854775807)").alias("id"), "score")
