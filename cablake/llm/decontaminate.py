"""Find benchmark items inside documents.

An item is compared with windows of a document that hold as many word shingles
as the item does. A window that shares nothing with the item cannot be similar,
and one that begins with an unshared shingle is never more similar than the
next, so only windows that begin with a shingle of some item are looked at.

Each window gets a 64-bit SimHash. Fingerprints are cut into nine blocks; if two
differ in at most 26 bits, they differ by at most two in some block, so items
are listed under every block value within two bits of their own and windows are
looked up by block. Two texts of similarity 0.8 differ in 13 bits on average and
in over 26 about once in 50,000 cases. Candidates are verified by their exact
similarity: shared shingles, weighted by how often they occur, over all.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.workspace import Workspace
from cablake.operators.joins import checked_broadcast

SHINGLE_WORDS = 5
RADIUS = 26
# (number, lowest bit, width) of the blocks of a fingerprint.
BLOCKS = tuple((k, 7 * k, 7 if k < 8 else 8) for k in range(9))
BLOCK_RADIUS = RADIUS // len(BLOCKS)


def shingle_hashes(text: Column) -> Column:
    """Hashes of a text's word shingles in order; words are lower-cased runs of letters and digits.

    A text with fewer words than a shingle has one; NULL and wordless texts have none.
    """
    clean = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))

    def of(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda k: F.xxhash64(*[F.get(words, k + j) for j in range(SHINGLE_WORDS)]))

    # The array of one element binds the words, so that they are split once.
    hashes = F.get(F.transform(F.array(F.split(clean, " ")), of), F.lit(0))
    return F.when(clean == "", F.array().cast("array<long>")).otherwise(hashes)


def simhash(hashes: str) -> Column:
    """64-bit SimHash of a column of shingle hashes: each bit's majority."""
    ones = f"aggregate({hashes}, 0, (n, h) -> n + cast(shiftright(h, b) & 1 AS int))"
    bit = f"shiftleft(cast(2 * {ones} > size({hashes}) AS long), b)"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | {bit})")


def _numbered(hashes: str) -> Column:
    """Hashes made distinct by how often they came before, so that set operations count repeats."""
    repeats = f"transform({hashes}, (h, k) -> xxhash64(h, size(filter(slice({hashes}, 1, k), x -> x = h))))"
    # Few texts repeat a shingle; without repeats there is nothing to count.
    return F.expr(f"if(size(array_distinct({hashes})) = size({hashes}), transform({hashes}, h -> xxhash64(h, 0)), {repeats})")


def _block(fingerprint: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1)).cast("int")


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, item_id, similarity, start) for each benchmark item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. ``similarity`` is that of the best window and ``start`` the place
    of its first word. ``text_hash`` (:func:`text_hash`) tells documents with the same id apart. Items
    without words are never found; items with fewer words than a shingle only
    in documents that consist of them.
    """
    work = Workspace(docs.sparkSession, "decontaminate")
    items = benchmark.select("item_id", shingle_hashes(F.col("text")).alias("hashes")).where("size(hashes) > 0")
    items = work.save(
        items.select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            F.size("hashes").alias("length"),
            "hashes",
            _numbered("hashes").alias("numbered"),
            simhash("hashes").alias("item_print"),
        )
    )
    shingles = items.select("length", F.explode("hashes").alias("hash")).distinct()
    texts = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    places = texts.select("doc_id", "text_hash", F.posexplode(shingle_hashes(F.col("text"))).alias("place", "hash"))
    hits = places.join(checked_broadcast(work.save(shingles)), "hash").groupBy("doc_id", "text_hash", "length")
    hits = work.save(hits.agg(F.collect_set("place").alias("places")))

    found = hits.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("of"), "length", "places")
    texts = texts.join(checked_broadcast(found), F.expr("text_hash = of AND doc_id <=> id"))
    hashed = texts.select("doc_id", "text_hash", "length", "places", shingle_hashes(F.col("text")).alias("hashes"))
    # A window that would run over the end of the text ends with it.
    starts = F.expr("array_distinct(transform(places, p -> greatest(0, least(p, size(hashes) - length))))")
    windows = (
        hashed.select("doc_id", "text_hash", "length", "hashes", F.explode(starts).alias("start"))
        .select("doc_id", "text_hash", "length", "start", F.expr("slice(hashes, start + 1, length)").alias("window"))
        .withColumn("print", simhash("window"))
    )
    windows = work.save(windows)

    listed = items.select("item", "length", "item_print", F.explode(_listing(F.col("item_print"))).alias("key"))
    keys = F.array(*[F.struct(F.lit(k).alias("block"), _block(F.col("print"), low, width).alias("value")) for k, low, width in BLOCKS])
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    near = [F.bit_count(_block(differing, low, width)) <= BLOCK_RADIUS for _, low, width in BLOCKS]
    # A pair that meets in several blocks is taken from the first.
    first = F.array_position(F.array(*near), True) - 1
    candidates = (
        windows.withColumn("key", F.explode(keys))
        .join(checked_broadcast(work.save(listed)), ["length", "key"])
        .where((F.bit_count(differing) <= RADIUS) & (first == F.col("key.block")))
        .select("doc_id", "text_hash", "start", "item", _numbered("window").alias("window"))
    )
    share = F.size(F.array_intersect("window", "numbered")) / F.col("length")
    best = F.max(F.struct(F.col("share").alias("similarity"), (-F.col("start")).alias("back"))).alias("best")
    return (
        candidates.join(checked_broadcast(items.select("item", "item_id", "length", "numbered")), "item")
        .withColumn("share", share)
        .where(F.col("share") >= similarity)
        .groupBy("doc_id", "text_hash", "item", "item_id")
        .agg(best)
        .select("doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.back")).alias("start"))
    )


def text_hash() -> Column:
    """Tells texts apart; 0 for NULL."""
    return F.when(F.col("text").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("text"))


def _listing(fingerprint: Column) -> Column:
    """All (block, value) within the block radius of a fingerprint."""

    def listed(block: int, low: int, width: int) -> Column:
        own = _block(fingerprint, low, width)
        values = F.sequence(F.lit(0), F.lit((1 << width) - 1))
        near = F.filter(values, lambda v: F.bit_count(v.bitwiseXOR(own)) <= BLOCK_RADIUS)
        return F.transform(near, lambda v: F.struct(F.lit(block).alias("block"), v.alias("value")))

    return F.concat(*[listed(*block) for block in BLOCKS])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_items(docs, benchmark, similarity).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("of"))
    found = checked_broadcast(Workspace(docs.sparkSession, "decontaminate").save(found.distinct()))
    return docs.join(found, (text_hash() == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_anti")
