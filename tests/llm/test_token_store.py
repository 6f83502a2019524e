"""Exact round trips of the token store, on texts and ids made up here."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cablake.llm import tokens


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


TEXTS = ["", None, "a", " a", "a  b", "a \n b", "x <|endoftext|> y", "don't 'tis", "b  c", "trailing ", "  ", "tab\t x", "é è, ß.", "a　b \x85c", "12 .. ,, a.b", "one, two. one,"]


def _ids(vocabulary: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return [*Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids, 0]


def test_words_encode_as_whole_texts_do(vocabulary):
    found = tokens.WordEncoder(vocabulary).encode(pa.array(TEXTS), 0)
    assert [x.tolist() for x in found] == [_ids(vocabulary, t) for t in TEXTS]


def test_distinct_words_reach_the_tokenizer_together(vocabulary):
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = tokens.WordEncoder(vocabulary)
    encoder.tokenizer = Counting(encoder.tokenizer)
    text = " ".join(f"é{k}-x" for k in range(5000))
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(pa.array([text]), 0)] == [_ids(vocabulary, text)]
    assert encoder.tokenizer.texts < 100


def test_words_that_together_make_an_added_token_are_encoded_apart(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.add_tokens(["b c"])
    texts = ["a b", "a c", "a b c"]
    found = tokens.WordEncoder(tokenizer.to_str()).encode(pa.array(texts), 0)
    assert [x.tolist() for x in found] == [_ids(tokenizer.to_str(), t) for t in texts]


@pytest.mark.parametrize("size", [1, 63, 40_000, 200_000])
def test_segments_round_trip(size):
    ids = np.random.default_rng(size).zipf(1.3, size).clip(0, 50_000).astype(np.uint32)
    row = tokens.encode_segment(ids)
    assert (tokens.decode_segment(row) == ids).all()
    if size == 200_000:
        block = row["steps"] * tokens.LANES
        assert (tokens.decode_segment(row, slice(2, 4)) == ids[2 * block : 4 * block]).all()
        row["words"] = row["words"][:100] + bytes([row["words"][100] ^ 1]) + row["words"][101:]
        with pytest.raises(ValueError, match="block 0"):
            tokens.decode_segment(row)


def test_store_lists_documents_in_order(spark, tmp_path, vocabulary, monkeypatch):
    rows = [(100 - k, t) for k, t in enumerate(TEXTS)] + [(None, "no id"), (5, "twice"), (5, "twice")]
    tokens.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, f"{tmp_path}/store")
    found = tokens.read_documents(spark.read.parquet(f"{tmp_path}/store")).orderBy("start").collect()
    expected, start = [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = _ids(vocabulary, text)
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    tokens.write_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary, f"{tmp_path}/empty")
    assert tokens.read_documents(spark.read.parquet(f"{tmp_path}/empty")).count() == 0
