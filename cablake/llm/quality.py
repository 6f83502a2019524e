"""Document quality from weak labels.

Simple heuristics each vote on whether a text is junk: too many symbols, too
many capitals, words repeated in a row, and so on. They overlap and err. From
how often each combination of votes occurs in the corpus, expectation
maximisation estimates how often each heuristic fires on junk and on clean text
and how likely each combination means junk. Those probabilities are the labels
from which a linear scorer over hashed word shapes is trained; it judges texts
on which no heuristic fires, too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.slices import in_slices

BUCKETS = 1024
# Bytes by kind: A capital, a letter (all of other scripts), 0 digit, . sentence mark, # symbol, ? space and control.
_KINDS = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else ord("0") if 48 <= b <= 57
    else ord(".") if b in b".,;:'\"()-?!" else ord("?") if b <= 32 or b == 127 else ord("#")
    for b in range(256)
)
_RUNS = re.compile(rb"(.)\1+")
# Heuristics: the measure each looks at, and the value above which it votes junk.
HEURISTICS = (
    ("symbols", 0.04),
    ("symbol_words", 0.2),
    ("capitals", 0.5),
    ("exclamations", 0.2),
    ("repeats", 0.2),
    ("same_words", 0.85),
)


@dataclass
class Words:
    """The words of a batch of texts: where each text's begin, their indices, and the distinct ones."""

    edges: np.ndarray
    index: np.ndarray
    distinct: list[bytes]

    @classmethod
    def of(cls, texts: pd.Series) -> Words:
        clean = pc.fill_null(pa.array(texts, pa.large_string()), "").cast(pa.large_binary())
        pieces = pc.split_pattern_regex(clean.cast(pa.large_string()), r"[\x09-\x0d ]+")
        words = pieces.flatten().dictionary_encode()
        return cls(pieces.offsets.to_numpy(), words.indices.to_numpy(), [w.encode() for w in words.dictionary.to_pylist()])

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Mean over each text's words."""
        return np.add.reduceat(values, self.edges[:-1]) / np.diff(self.edges)

    def repeated(self) -> np.ndarray:
        """Whether a word is the one before it again."""
        again = np.append(False, self.index[1:] == self.index[:-1])
        again[self.edges[:-1]] = False
        return again


def measures(texts: pd.Series) -> pd.DataFrame:
    """The value of each heuristic's measure for each text.

    ``same_words`` is 0 for texts under 20 words: so few words say nothing about variety.
    """
    words = Words.of(texts)
    kinds = [w.translate(_KINDS) for w in words.distinct]

    def total(values: list[int]) -> np.ndarray:
        return words.mean(np.array(values, float)[words.index])

    symbols, capitals = total([k.count(b"#") for k in kinds]), total([k.count(b"A") for k in kinds])
    letters = total([k.count(b"A") + k.count(b"a") for k in kinds])
    rows = np.repeat(np.arange(len(texts)), np.diff(words.edges))
    different = np.bincount(np.unique((rows << 32) | words.index) >> 32, minlength=len(texts))
    return pd.DataFrame(
        {
            "symbols": symbols / np.maximum(total([len(w) for w in kinds]), 1),
            "symbol_words": total([k.endswith(b"#") for k in kinds]),
            "capitals": capitals / np.maximum(letters, 1),
            "exclamations": total([w.endswith(b"!") for w in words.distinct]),
            "repeats": words.mean(words.repeated().astype(float)),
            "same_words": np.where(np.diff(words.edges) >= 20, 1 - different / np.diff(words.edges), 0),
        }
    )


def vote(texts: pd.Series) -> pd.Series:
    """The heuristics' votes on each text as bits of an integer, the first heuristic's lowest."""
    if not len(texts):
        return pd.Series(dtype="int32")
    values = in_slices(measures, texts)
    return sum((values[name] > limit).astype("int32") * (1 << k) for k, (name, limit) in enumerate(HEURISTICS))


def junk_probabilities(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability of junk for each combination of votes, by expectation maximisation.

    Votes are taken as independent within junk and within clean text. Junk is
    the class on which more heuristics fire. Half a vote of each kind is added,
    so that no estimate is 0 or 1.
    """
    fired = (patterns[:, None] >> np.arange(len(HEURISTICS))) & 1
    junk = np.where(fired.any(1), 0.9, 0.05)
    for _ in range(steps):
        log_odds = 0.0
        for share, sign in ((junk, 1), (1 - junk, -1)):
            weight = share * counts
            rate = (weight @ fired + 0.5) / (weight.sum() + 1)
            log_odds += sign * (np.log((weight.sum() + 0.5) / (counts.sum() + 1)) + fired @ np.log(rate) + (1 - fired) @ np.log(1 - rate))
        junk = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
    return junk


def _features(words: Words) -> np.ndarray:
    """Bucket of each word: the hash of its shape, and whether it repeats the word before it.

    A shape is the word's kinds of characters without runs, of which the first eight count: "Ab12-cd" is "Aa0.a".
    """
    shape = np.array([zlib.crc32(_RUNS.sub(rb"\1", w.translate(_KINDS))[:8]) for w in words.distinct])
    return (shape[words.index] + 7919 * words.repeated()) % BUCKETS


@dataclass
class Scorer:
    """A linear scorer over the shares of a text's words in hashed buckets."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is clean."""
        words = Words.of(texts)
        return 1 / (1 + np.exp(np.clip(words.mean(self.weights[_features(words)]) + self.bias, -50, 50)))


def _train(shares: np.ndarray, junk: np.ndarray, ridge: float = 1e-5, steps: int = 25) -> Scorer:
    """Ridge logistic regression on soft labels by Newton's method."""
    x = np.column_stack((shares, np.ones(len(shares))))
    penalty = np.full(x.shape[1], ridge * len(x))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - junk) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return Scorer(weights[:-1], weights[-1])


def fit(docs: DataFrame, fit_docs: int = 4000, text_col: str = "text") -> Scorer:
    """Train a scorer for the corpus ``docs``.

    Votes are counted over all documents. The scorer is trained on about
    ``fit_docs`` of them, picked by hash, in which copies count once; only their
    word shapes reach the driver. Blank texts are left out; without any text,
    everything scores 0.5.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(r"text RLIKE '[^\\x09-\\x0D ]'")

    def votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield vote(frame.text).value_counts().rename_axis("votes").reset_index(name="n")

    # At most one row for each combination of votes.
    counted = texts.mapInPandas(votes, "votes int, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return Scorer(np.zeros(BUCKETS), 0.0)
    junk = pd.Series(junk_probabilities(counted.votes.to_numpy(), counted.n.to_numpy()), counted.votes)

    def shapes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                words = Words.of(frame.text)
                parts = [np.bincount(x, minlength=BUCKETS) for x in np.split(_features(words), words.edges[1:-1])]
                yield pd.DataFrame({"votes": vote(frame.text), "shares": [(p / p.sum()).astype("<f4").tobytes() for p in parts]})

    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    different = texts.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    picked = texts.where(draw < fit_docs / different).distinct()
    sample = picked.mapInPandas(shapes, "votes int, shares binary").toPandas()
    if sample.empty:
        return Scorer(np.zeros(BUCKETS), 0.0)
    shares = np.frombuffer(b"".join(sample.shares), "<f4").reshape(len(sample), -1)
    return _train(shares, junk.loc[sample.votes].to_numpy())


def judge(docs: DataFrame, scorer: Scorer, least: float = 0.2, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the probability that the text is clean, and ``kept``: whether that is at least ``least``.

    NULL and blank texts have quality 0.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype="float64")
        blank = texts.fillna("").str.strip(" \t\n\r\x0b\f") == ""
        return pd.Series(np.where(blank, 0.0, in_slices(lambda part: pd.Series(scorer.scores(part)), texts)))

    names = [c for c in docs.columns if c not in ("quality", "kept")]
    judged = docs.select(*names, score(F.col(text_col)).alias("quality"))
    return judged.withColumn("kept", F.col("quality") >= least)
