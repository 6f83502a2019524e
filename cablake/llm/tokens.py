"""Token ids of a corpus: fast encoding and a compressed binary store.

**Store.** Documents are ordered by id and cut into segments of whole documents.
A segment is one row of a Parquet table, so writes are atomic, work on any
storage Spark can reach and survive lost tasks. Ids are coded by a range
asymmetric numeral system: the segment's symbol frequencies, scaled to powers of
two, are shared by its blocks; each block is coded on its own by interleaved
coder states. The final states are kept as checkpoints with the offset and the
CRC-32 of the block's words, so blocks can be decoded in parallel and damage is
found.

**Encoding.** Byte-level vocabularies never merge across a space that is
followed by a visible character, so a text's words can be encoded apart. Each
distinct word of a batch is encoded once, in one text with many others.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cablake.llm.slices import text_slices

SCALE_BITS = 18
# Interleaved coder states of a block, and symbols each of them codes.
LANES, STEPS = 64, 512
LOW = np.uint64(1 << 31)
SEGMENT_TOKENS = 1 << 21
REMEMBERED_WORDS = 300_000
# Distinct words given to the tokenizer as one text.
JOINED_WORDS = 256
IDS = pa.large_list(pa.uint32())

SEGMENT_SCHEMA = (
    "part int, segment int, part_start long, doc_ids array<long>, doc_tokens array<int>, n_tokens long, steps int, "
    "symbols binary, frequencies binary, states binary, block_words binary, block_crcs binary, words binary"
)


class WordEncoder:
    """Encodes texts with a byte-level BPE file, each distinct word once."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write each byte as one character, so a token's length is the bytes it stands for.
        known = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(known.values()) + 1, np.int64)
        self.n_bytes[list(known.values())] = [len(token) for token in known]
        self.words = pa.array([], pa.large_string())
        self.coded = pa.array([], IDS)

    def _encode(self, texts: list[str]) -> pa.Array:
        """Ids of each text. A batch is one text, as more would start threads that compete with other tasks."""
        found = [array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids) for text in texts]
        return _lists(np.frombuffer(b"".join(found), "<u4"), np.array([len(x) for x in found], np.int64))

    def _joined(self, words: pa.Array) -> pa.Array:
        """Ids of each word with a space before it, from texts of many words.

        The ids are told apart by the bytes they stand for. Where a word does not end with an id, each is encoded alone.
        """
        texts = words.to_pylist()
        ids = self._encode([" " + " ".join(texts[k : k + JOINED_WORDS]) for k in range(0, len(texts), JOINED_WORDS)]).flatten()
        upto = np.cumsum(self.n_bytes[ids.to_numpy()])
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        stops = np.searchsorted(upto, ends, "right")
        if (np.append(0, upto)[stops] != ends).any() or (upto[-1:] != ends[-1:]).any():
            return self._encode([" " + word for word in texts])
        return _lists(ids.to_numpy(), np.diff(stops, prepend=0))

    def _words(self, words: pa.Array, counts: np.ndarray) -> pa.Array:
        """Ids of each distinct word with a space before it; those that occur more than once are remembered."""
        at = pc.index_in(words, value_set=self.words)
        new = np.flatnonzero(at.is_null().to_numpy(zero_copy_only=False))
        coded = self._joined(words.take(pa.array(new)))
        at = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        at[new] = len(self.words) + np.arange(len(new))
        found = pa.concat_arrays([self.coded, coded]).take(pa.array(at))
        keep = pa.array(new[counts[new] > 1][: REMEMBERED_WORDS - len(self.words)])
        self.words = pa.concat_arrays([self.words, words.take(keep)])
        self.coded = pa.concat_arrays([self.coded, found.take(keep)])
        return found

    def encode(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """Ids of each text with ``end`` appended; a NULL text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, r" [\s\x0b\x1c-\x1f\x{85}\p{Z}]")
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        out: list = [None] * len(texts)
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for k, ids in zip(at, self._encode(texts.take(pa.array(at)).to_pylist())):
            out[k] = np.append(ids.values.to_numpy(), np.uint32(end))
        at = np.flatnonzero(~whole.to_numpy(zero_copy_only=False))
        if len(at):
            pieces = pc.split_pattern(texts.take(pa.array(at)), " ")
            edges = pieces.offsets.to_numpy()
            words = pieces.flatten().dictionary_encode()
            index = words.indices.to_numpy().astype(np.int64)
            first, n_words = edges[:-1], len(words.dictionary)
            # A text's first word has no space before it; it is encoded as it stands.
            starts = self._encode(words.dictionary.take(words.indices.take(pa.array(first))).to_pylist())
            coded = self._words(words.dictionary, np.bincount(index, minlength=n_words))
            coded = pa.concat_arrays([coded, starts, pa.array([[end]], IDS)])
            index[first] = n_words + np.arange(len(first))
            index = np.insert(index, edges[1:], len(coded) - 1)
            found = coded.take(pa.array(index))
            cuts = found.offsets.to_numpy()[edges[1:] + np.arange(1, len(at) + 1)]
            for k, part in zip(at, np.split(found.values.to_numpy(), cuts[:-1])):
                out[k] = part
        return out


def _lists(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive lists of ``ids``."""
    return pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int64()), pa.array(ids, pa.uint32()))


@cache
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(vocabulary)


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids to ``path`` in ascending order of document ids.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer. Each document
    ends with the id ``end``; NULL and empty texts have that id alone. Rows with
    equal ids are ordered by text, NULL ids come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        part = TaskContext.get().partitionId()
        ids, tokens, size, segment, start = [], [], 0, 0, 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                for doc, coded in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1), end)):
                    ids.append(doc)
                    tokens.append(coded)
                    size += len(coded)
                    if size >= SEGMENT_TOKENS:
                        yield _segment(part, segment, start, ids, tokens)
                        ids, tokens, size, segment, start = [], [], 0, segment + 1, start + size
        if ids:
            yield _segment(part, segment, start, ids, tokens)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_documents(store: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in a store, from its decoded ids.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is
    the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_segment(row)
                sizes = np.array(row["doc_tokens"], np.int64)
                stops = np.cumsum(sizes)
                data = memoryview(ids.astype("<u4").tobytes())
                crcs = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(stops.tolist(), sizes.tolist())]
                columns = [[row["part"]] * len(sizes), row["doc_ids"], row["part_start"] + stops - sizes, sizes, crcs]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    # One row for each task that wrote.
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    found = store.mapInArrow(decode, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def _segment(part: int, segment: int, start: int, ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
    row = {"part": part, "segment": segment, "part_start": start, "doc_ids": ids, "doc_tokens": [len(x) for x in tokens]}
    row |= encode_segment(np.concatenate(tokens))
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int32(), *[pa.binary()] * 6]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to the power of two that the coder divides by, none below one."""
    total = 1 << SCALE_BITS
    scaled = np.maximum(1, counts * total // counts.sum())
    order = np.argsort(-scaled, kind="stable")
    while (excess := int(scaled.sum()) - total) > 0:
        take = np.minimum(scaled[order] // 2, np.maximum(1, scaled[order] * excess // total))
        take = np.minimum(take, scaled[order] - 1)
        upto = np.searchsorted(np.cumsum(take), excess)
        scaled[order[:upto]] -= take[:upto]
        if upto < len(order):
            scaled[order[upto]] -= min(take[upto], excess - take[:upto].sum())
    scaled[order[0]] -= excess
    return scaled


def encode_segment(ids: np.ndarray) -> dict:
    """Code ids block by block; the result's fields are those of the store after ``doc_tokens``.

    A segment holds fewer than 2**18 distinct ids. The last block is filled up
    with the most frequent one.
    """
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    at, counts = (np.cumsum(counts > 0) - 1)[ids], counts[symbols]
    freq = _frequencies(counts)
    blocks = max(1, -(-len(ids) // (LANES * STEPS)))
    steps = max(1, -(-len(ids) // (LANES * blocks)))
    grid = np.full(blocks * steps * LANES, counts.argmax(), np.int64)
    grid[: len(ids)] = at
    grid = grid.reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, -1)
    f, c = freq.astype(np.uint64), (np.cumsum(freq) - freq).astype(np.uint64)
    shift, scale = np.uint64(32), np.uint64(SCALE_BITS)
    limit = f << np.uint64(63 - SCALE_BITS)
    x = np.full(grid.shape[1], LOW)
    spilled, words = np.zeros(grid.shape, bool), np.zeros(grid.shape, "<u4")
    for t in range(steps - 1, -1, -1):
        s = grid[t]
        full = x >= limit[s]
        spilled[t], words[t] = full, x.astype(np.uint32)
        x = np.where(full, x >> shift, x)
        high = x // f[s]
        x = (high << scale) + (x - high * f[s]) + c[s]
    spilled, words = spilled.reshape(steps, blocks, LANES), words.reshape(steps, blocks, LANES)
    data = [words[:, b][spilled[:, b]].tobytes() for b in range(blocks)]
    return {
        "n_tokens": len(ids),
        "steps": steps,
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": freq.astype("<u4").tobytes(),
        "states": x.astype("<u8").tobytes(),
        "block_words": np.array([len(d) // 4 for d in data], "<u4").tobytes(),
        "block_crcs": np.array([zlib.crc32(d) for d in data], "<u4").tobytes(),
        "words": b"".join(data),
    }


def decode_segment(row: dict, blocks: slice = slice(None)) -> np.ndarray:
    """Ids of a segment, or of a run of its blocks; raises ``ValueError`` on damaged words."""
    symbols, freq = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4").astype(np.uint64)
    sizes, crcs = np.frombuffer(row["block_words"], "<u4").astype(np.int64), np.frombuffer(row["block_crcs"], "<u4")
    chosen = range(len(sizes))[blocks]
    begins = np.cumsum(sizes) - sizes
    for b in chosen:
        if zlib.crc32(row["words"][4 * begins[b] : 4 * (begins[b] + sizes[b])]) != crcs[b]:
            raise ValueError(f"checksum of block {b} does not match")
    words = np.append(np.frombuffer(row["words"], "<u4"), np.uint32(0)).astype(np.uint64)
    x = np.frombuffer(row["states"], "<u8").reshape(-1, LANES)[blocks].copy()
    at = begins[blocks].copy()
    cumulated = np.cumsum(freq) - freq
    symbol_of = np.repeat(np.arange(len(freq)), freq.astype(np.int64))
    mask, scale, shift = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), np.uint64(32)
    out = np.empty((row["steps"], *x.shape), np.int64)
    for t in range(row["steps"]):
        slot = x & mask
        s = symbol_of[slot.astype(np.int64)]
        out[t] = s
        x = freq[s] * (x >> scale) + slot - cumulated[s]
        low = x < LOW
        rank = np.cumsum(low, axis=1)
        x = np.where(low, (x << shift) | words[np.minimum(at[:, None] + rank - 1, len(words) - 1)], x)
        at += rank[:, -1]
    ids = symbols[out.transpose(1, 0, 2).reshape(-1)]
    return ids[: row["n_tokens"] - chosen.start * row["steps"] * LANES]
