"""Removes passages that occur again, within a document or across documents.

Every window of a fixed number of words gets a Rabin-Karp hash. A window whose
words also begin earlier (in a document with a smaller id, or further up in the
same one) is a repeat, and every word that a repeat covers is removed. Windows
are judged on the texts as they come in.

**Shuffle.** One row for each window would move many times the size of the
corpus. Neighbouring windows mostly share their anchor: the lowest hash of the
short word sequences inside a window. Equal windows have equal anchors, so runs
of windows are sent together to the group that their anchor names, as one row with
eight bytes a window. The group comes from an independent hash; the more text and
groups there are, the more bits two windows must share to be taken for equal.

**Hot passages.** A slice of texts sends each distinct window once, however often
it occurs there. Windows that hold only a part of a frequent passage differ, but
would have its anchor in common. Sequences that are frequent in a sample of the
documents are therefore anchors only of windows that hold nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4_000_000
# Bytes of text whose windows are compared in one group.
GROUP_BYTES = 2_000_000
ANCHOR_WORDS = 4
# One document in SAMPLED is searched for frequent sequences; those in FREQUENT of them or more count, MOST at most.
SAMPLED, FREQUENT, MOST = 2000, 10, 1_000_000
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_HOT = np.uint64(1 << 63)
_NO_ID = (1 << 63) - 1


class _WordHashes(dict):
    """XXH64 of each word, worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def sequence_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """Polynomial hashes, modulo 2**64, of all runs of ``length`` word hashes."""
    powers = np.full(len(words), base, np.uint64)
    inverse = np.full(len(words), pow(base, -1, 1 << 64), np.uint64)
    powers[:1] = inverse[:1] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.append(np.uint64(0), np.cumsum(words * inverse))
    return (sums[length:] - sums[:-length]) * powers[length - 1 :]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _anchor_hashes(words: np.ndarray) -> np.ndarray:
    return _mixed(sequence_hashes(words, ANCHOR_WORDS, _BASES[1])) & ~_HOT


def _lowest(values: np.ndarray, count: int) -> np.ndarray:
    """The lowest of each ``count`` neighbouring values."""
    step = 1
    while 2 * step <= count:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = count - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _again(hashes: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Which hashes occurred before, at another place; equal ones must be in order of their places."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
    first = np.maximum.accumulate(np.where(first, np.arange(len(ranked)), 0))
    found = np.zeros(len(hashes), bool)
    found[order] = np.any([p[order] != p[order[first]] for p in place], axis=0)
    return found


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """(id, twin, text) of about ``SLICE_BYTES`` of different documents at a time, in order of their places."""
    rows: dict[tuple[int, int], bytes] = {}
    size = 0

    def ordered() -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        keys = sorted(rows)
        ids, twins = np.array(keys, np.int64).reshape(-1, 2).T
        return ids, twins, [rows[k] for k in keys]

    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for at, twin, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            rows[at, twin] = text.as_py() or b""
            size += len(rows[at, twin])
            if size >= SLICE_BYTES:
                yield ordered()
                rows, size = {}, 0
    if rows:
        yield ordered()


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive numbers with equal other values begin in ``at``, and how long they are."""
    new = np.append(True, np.diff(at) != 1)[: len(at)]
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    begins = np.flatnonzero(new)
    return begins, np.diff(np.append(begins, len(at)))


# ``length`` is set for known repeats only, ``hashes`` for windows that are yet to be compared.
_SENT = "part int, id long, twin int, start int, length int, hashes array<long>"
_SPANS = "id long, twin int, start int, length int"


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """(id, twin, start, length) of windows in a row that are repeats, for ``docs`` with id, twin and text.

    ``start`` is the word, from 0, at which the first of ``length`` such windows
    begins. Id and twin together tell documents apart and order them.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    hot = spark.sparkContext.broadcast(_frequent_sequences(docs))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for ids, twins, texts in _slices(batches):
            words = [text.split() for text in texts]
            ends = np.cumsum([len(w) for w in words])
            if not len(ends) or ends[-1] < window:
                continue
            flat = np.fromiter((hashes[w] for doc in words for w in doc), np.uint64, ends[-1])
            del words, texts
            found = sequence_hashes(flat, window, _BASES[0])
            anchors = _anchor_hashes(flat)
            if len(hot.value):
                anchors |= np.where(np.isin(anchors, hot.value), _HOT, np.uint64(0))
            anchors = _lowest(anchors, window - ANCHOR_WORDS + 1)
            row = np.searchsorted(ends, np.arange(len(found)), side="right")
            whole = np.arange(window, window + len(found)) <= ends[row]
            at = np.flatnonzero(whole)
            again = _again(found[at], at)
            begun = ends - np.diff(np.append(0, ends))
            for kept, sent in ((at[~again], True), (at[again], False)):
                begins, lengths = _runs(kept, anchors[kept]) if sent else _runs(kept)
                first = kept[begins]
                doc = row[first]
                # Repeats that are known already may go to any group.
                group = (anchors[first] if sent else _mixed(found[first])) % np.uint64(groups)
                offsets = np.append(0, np.cumsum(lengths)) if sent else np.zeros(len(begins) + 1, np.int64)
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), found[kept].view(np.int64) if sent else np.empty(0, np.int64))
                columns = [group.astype(np.int32), ids[doc], twins[doc].astype(np.int32), (first - begun[doc]).astype(np.int32), (lengths * (not sent)).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["part", "id", "twin", "start", "length", "hashes"])

    def compare(rows: pa.Table) -> pa.Table:
        ids, twins, starts, lengths = (rows.column(c).to_numpy() for c in ("id", "twin", "start", "length"))
        lists = pa.concat_arrays(rows.column("hashes").chunks)
        sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        order = np.lexsort((starts, twins, ids))
        ids, twins, starts, lengths, sizes, begins = (x[order] for x in (ids, twins, starts, lengths, sizes, np.cumsum(sizes) - sizes))
        known = sizes == 0
        row = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = starts[row] + offset
        again = np.flatnonzero(_again(flat[begins[row] + offset], ids[row], twins[row], at))
        begins, counts = _runs(at[again], row[again])
        row, at = row[again][begins], at[again][begins]
        columns = [np.append(x[known], y) for x, y in ((ids, ids[row]), (twins, twins[row]), (starts, at), (lengths, counts))]
        return pa.table(list(map(pa.array, columns, [pa.int64(), pa.int32(), pa.int32(), pa.int32()])), ["id", "twin", "start", "length"])

    sent = docs.select("id", "twin", "text").mapInArrow(windows, _SENT)
    return sent.groupBy("part").applyInArrow(compare, _SPANS)


def _frequent_sequences(docs: DataFrame) -> np.ndarray:
    """Anchor hashes of the sequences found in many of the sampled documents."""

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for _, _, texts in _slices(batches):
            for text in texts:
                words = np.array([hashes[w] for w in text.split()], np.uint64)
                if len(words) >= ANCHOR_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(_anchor_hashes(words)).view(np.int64))], ["hash"])

    picked = docs.where(F.pmod(F.xxhash64("id", "twin"), F.lit(SAMPLED)) == 0).select("id", "twin", "text")
    counts = picked.mapInArrow(sequences, "hash long").groupBy("hash").count().where(F.col("count") >= FREQUENT)
    # MOST numbers of eight bytes at most reach the driver and the tasks.
    found = counts.orderBy(F.desc("count"), "hash").limit(MOST).select("hash").toPandas()
    return found.hash.to_numpy(np.int64).view(np.uint64)


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the texts.

    Returns all columns; the text becomes its kept words joined by one space.
    ``n_words`` and ``n_removed`` count the words of the old text and those taken
    out; input columns of these names are replaced. Words are what ASCII white
    space separates, compared as they are. A NULL or blank text, or one with
    fewer than ``window`` words, loses nothing (NULL becomes empty). Rows that
    share an id and a text count as one document and get the same result; with
    different texts they are ordered by the text's hash. A NULL id comes last.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window has at least {ANCHOR_WORDS} words")
    names = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    place = [F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.hash(text_col).alias("twin")]
    rows = docs.select(F.struct(*names).alias("rest"), *place, F.coalesce(text_col, F.lit("")).alias("text"))
    spans = repeated_spans(rows.select("id", "twin", "text"), window)
    spans = spans.groupBy("id", "twin").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, starts, lengths in zip(*(batch.column(c) for c in ("text", "starts", "lengths"))):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                gone = 0
                if starts.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    first = np.array(starts.as_py())
                    np.add.at(depth, first, 1)
                    np.add.at(depth, first + np.array(lengths.as_py()) + window - 1, -1)
                    left = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                    gone = len(words) - len(left)
                    kept.append(b" ".join([words[k] for k in left.tolist()]).decode("utf-8", "surrogatepass"))
                else:
                    kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                sizes.append(len(words))
                removed.append(gone)
            columns = [batch.column("rest"), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["rest", "text", "n_words", "n_removed"])

    joined = rows.join(spans, ["id", "twin"], "left").select("rest", "text", "starts", "lengths")
    counts = [T.StructField(name, T.LongType()) for name in ("n_words", "n_removed")]
    done = joined.mapInArrow(cut, T.StructType([joined.schema["rest"], T.StructField("text", T.StringType()), *counts]))
    return done.select("rest.*", F.col("text").alias(text_col), "n_words", "n_removed")
