"""Near-duplicate documents by SimHash, found through Golay-code keys.

A document's 64-bit fingerprint takes, for each bit, the majority of the hashes
of its word shingles. Two fingerprints that differ in at most four bits are
linked. To find such pairs without comparing all of them, a fingerprint is cut
into three segments. At most one segment can hold three or more of the four
differing bits, so two segments differ by two bits at most. The binary Golay
code [23, 12] puts a codeword within three bits of every word; for two words
two bits apart, the codeword nearest to a word halfway between them lies within
four bits of both. A fingerprint therefore gets a key for each two segments and
each choice of codewords within four bits of them, and every linked pair shares
a key. Pairs that share a key are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.components import connected_components, spanning_links
from cablake.llm.workspace import Workspace

# Bits of the three segments, lowest first, as (shift, width).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4
# Generator polynomial of the binary Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
GENERATOR = 0b101011100011
SEED = 42
# A key shared by more fingerprints than this is compared by several tasks.
GROUP_ROWS = 8192
_SAMPLED = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of ``text``: for each bit, whether over half of its shingles' XXH64 have it set.

    A-Z are lower-cased and words are what ASCII white space separates. A text
    with fewer words than a shingle counts as one shingle; no words give zero.
    """
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    skip = min(shingle_words, len(starts)) - 1
    starts, ends = starts[: len(starts) - skip].tolist(), ends[skip:].tolist()
    hash64 = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), 65536):
        part = [hash64(joined[s:e], SEED) for s, e in zip(starts[k : k + 65536], ends[k : k + 65536])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """:func:`fingerprint` of a text column, as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of(text)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id, kept) for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included; ``kept`` marks the rows that carry it. Equal fingerprints are
    folded before the search, so exact copies cost nothing there. A NULL or
    blank text has fingerprint zero and links like any other. Repeated ids are
    judged row by row; a NULL id is never a component's smallest. An empty
    table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.save(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("print"))
    )
    distinct = work.save(prints.groupBy("print").agg(F.min("id").alias("first")))
    parts = connected_components(_links(distinct.select("print"), work), work)
    parts = distinct.join(parts, distinct.print == parts.node, "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    parts = work.save(parts)
    smallest = work.save(parts.groupBy("component").agg(F.min("first").alias("component_id")))
    named = work.save(parts.join(smallest, "component").select("print", "component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without all but one document of each group of near copies.

    The smallest id stays, a NULL id only where the group has no other. Rows
    that share an id are told apart by their texts.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    named = docs.withColumn("__name", name).withColumn("__text", F.xxhash64("text"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__name", "__text")
    groups = near_duplicates(named.select(row.alias("row"), "text"), shingle_words, id_col="row")
    gone = groups.where(~F.col("kept")).select("row.__name", "row.__text")
    left = named.join(gone, ["__name", "__text"], "left_anti")
    return left.dropDuplicates(["__name", "__text"]).select(docs.columns)


def _links(prints: DataFrame, work: Workspace) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the distance."""
    keyed = prints.mapInArrow(_keys, "key long, print long")
    busy = keyed.where(F.pmod(F.xxhash64("print"), F.lit(_SAMPLED)) == 0).groupBy("key").count()
    busy = busy.where(F.col("count") * _SAMPLED > GROUP_ROWS).select(
        "key", F.ceil(F.col("count") * _SAMPLED / GROUP_ROWS).cast("int").alias("blocks")
    )
    busy = work.save(busy)
    if not busy.isEmpty():
        # Every two blocks of a busy key meet in a group of their own.
        block = F.pmod(F.hash("print"), F.col("blocks"))
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        keyed = (
            keyed.join(busy, "key", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .select("key", "print", block.alias("i"), other.alias("j"))
            .select(F.xxhash64("key", F.least("i", "j"), F.greatest("i", "j")).alias("key"), "print")
        )
    grouped = keyed.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(_verify, "a long, b long")


@cache
def _patterns() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each remainder: where its error patterns of up to four bits start and end, and the patterns."""
    errors = [sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)]
    errors = np.array(errors, np.int64)
    rest = _remainder(errors)
    order = np.argsort(rest, kind="stable")
    edges = np.searchsorted(rest[order], np.arange(2049))
    return edges[:-1], np.diff(edges), errors[order]


def _remainder(words: np.ndarray) -> np.ndarray:
    """Words of 23 bits modulo the generator; zero for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, index) for each codeword within four bits of each 23-bit word."""
    starts, counts, errors = _patterns()
    rest = _remainder(words)
    n = counts[rest]
    row = np.repeat(np.arange(len(words)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[rest], n)
    return row, (words[row] ^ errors[at]) >> 11


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, fingerprint) rows: two fingerprints within four bits share at least one key."""
    out = []
    near = [codeword_indices((prints >> shift) & ((1 << width) - 1)) for shift, width in SEGMENTS]
    for n, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        (row_i, index_i), (row_j, index_j) = near[i], near[j]
        count_j = np.bincount(row_j, minlength=len(prints))
        first_j = np.cumsum(count_j) - count_j
        times = count_j[row_i]
        left = np.repeat(np.arange(len(row_i)), times)
        right = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + first_j[row_i[left]]
        out.append(((n << 24) | (index_i[left] << 12) | index_j[right], prints[row_i[left]]))
    return np.concatenate([k for k, _ in out]), np.concatenate([p for _, p in out])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for k in range(0, len(prints), 4096):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, fingerprint_keys(prints[k : k + 4096]))), ["key", "print"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal keys; a run that goes on in the next batch is held back for it."""
    held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate((held_keys, batch.column(0).to_numpy(zero_copy_only=False)))
        prints = np.concatenate((held, batch.column(1).to_numpy(zero_copy_only=False)))
        done = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        held_keys, held = keys[done:], prints[done:]
        yield from _linked(keys[:done], prints[:done])
    yield from _linked(held_keys, held)


def _linked(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
    a, b, size = [], [], 0
    at, step = np.arange(len(keys)), 1
    while True:
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= MAX_DISTANCE]
        a.append(prints[near])
        b.append(prints[near + step])
        size += len(near)
        if size > 2_000_000:
            nodes, roots = spanning_links(np.concatenate(a), np.concatenate(b))
            a, b, size = [nodes], [roots], len(nodes)
        step += 1
    if size:
        nodes, roots = spanning_links(np.concatenate(a), np.concatenate(b))
        off = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[off]), pa.array(roots[off])], ["a", "b"])
