"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts within words, up to four bytes deep,
with counts of the bytes that follow. The code length of a word is found by
looking each byte up under its longest known context; where it was never seen,
an escape is paid and the context shortened. The language with the shortest
code for the whole text wins. Counts are frozen after fitting, so each distinct
word of a batch is measured once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablake.llm.slices import in_slices

# Bytes of a gram: the longest context and the byte that follows.
GRAM = 5
UNDETERMINED = "und"
# Letters after which a run without spaces is cut, and bytes of words measured at a time.
LONGEST_WORD = 500
MEASURED_BYTES = 1 << 20
_LONG_WORD = re.compile(rf"[^ ]{{{LONGEST_WORD}}}(?=[^ ])")


@dataclass
class ContextTree:
    """Costs in bits by gram length: of each seen gram, and of an escape from each seen context."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """From longest grams and how often each was seen."""
        costs, escapes = [], []
        for length in range(1, GRAM + 1):
            seen, at = np.unique(grams & _mask(length), return_inverse=True)
            times = np.bincount(at, counts)
            contexts, of = np.unique(seen >> np.uint64(8), return_inverse=True)
            total, followers = np.bincount(of, times), np.bincount(of)
            costs.append((seen, np.log2((total + followers)[of] / times)))
            escapes.append((contexts, np.log2((total + followers) / followers)))
        return cls(costs, escapes)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram in the context of the others."""
        cost, left = np.zeros(len(grams)), np.arange(len(grams))
        for length in range(GRAM, 0, -1):
            part = grams[left] & _mask(length)
            found, bits = _look_up(*self.grams[length - 1], part)
            cost[left[found]] += bits[found]
            left, part = left[~found], part[~found]
            cost[left] += _look_up(*self.escapes[length - 1], part >> np.uint64(8))[1]
        cost[left] += 8
        return cost


def _mask(length: int) -> np.uint64:
    return np.uint64((1 << 8 * length) - 1)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0.0)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Lower-cased runs of letters and the marks behind them: where each text's begin, their indices, and the distinct ones.

    Runs of more than ``LONGEST_WORD`` letters are cut into words of that length.
    """
    clean = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    clean = pc.ascii_trim(pc.replace_substring_regex(clean, r"(^\p{M}+|[^\p{L}\p{M}]+\p{M}*)+", " "), " ")
    pieces = pc.split_pattern(clean, " ")
    if (pc.max(pc.binary_length(pieces.flatten())).as_py() or 0) > LONGEST_WORD:
        clean = [_LONG_WORD.sub(r"\g<0> ", text) for text in clean.to_pylist()]
        pieces = pc.split_pattern(pa.array(clean, pa.large_string()), " ")
    words = pieces.flatten().dictionary_encode()
    return pieces.offsets.to_numpy(), words.indices.to_numpy(), words.dictionary.to_pylist()


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Longest gram at each byte of each word and at the space that ends it; where each word begins.

    Contexts reach back to the space before the word, and hold zeros beyond it.
    """
    data = np.frombuffer((" ".join(["", *words, ""])).encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    spaces = np.flatnonzero(data == 32)
    grams, at = data[1:].copy(), np.arange(1, len(data))
    before = at - np.repeat(spaces[:-1], np.diff(spaces))
    for back in range(1, GRAM):
        near = before >= back
        grams[near] |= data[at[near] - back] << np.uint64(8 * back)
    return grams, spaces[:-1]


def fit(
    docs: DataFrame, fit_docs: int = 1000, text_col: str = "text", lang_col: str = "lang", most_grams: int = 2_000_000
) -> dict[str, ContextTree]:
    """Context trees by language, from about ``fit_docs`` documents of each, picked by hash.

    Copies of a picked text count once. Rows without a language are not used. The grams of the picked documents are
    counted by Spark; their sums reach the driver, the most frequent ``most_grams`` at most,
    in equal parts for all languages: this bounds the trees, which every task holds.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = rows.groupBy("lang").agg((F.lit(fit_docs) / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    share = docs.sparkSession.createDataFrame(share.collect(), share.schema)  # one row for each language
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    picked = rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text").distinct()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                _, index, words = split_words(pa.array(texts, pa.large_string()))
                grams, starts = word_grams(words)
                times = np.repeat(np.bincount(index, minlength=len(words)), np.diff(np.append(starts, len(grams))))
                seen, at = np.unique(grams, return_inverse=True)
                yield pd.DataFrame({"lang": lang, "gram": seen.astype(np.int64), "n": np.bincount(at, times).astype(np.int64)})

    sums = picked.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    part = F.floor(F.lit(most_grams) / F.greatest(F.lit(1), F.lit(share.count())))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    sums = sums.withColumn("rank", rank).where(F.col("rank") <= part).drop("rank").toPandas()
    return {
        lang: ContextTree.from_counts(x.gram.to_numpy(np.uint64), x.n.to_numpy()) for lang, x in sums.groupby("lang")
    }


def identify(text: Column, trees: dict[str, ContextTree]) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``score`` is the probability of the language among those fitted, taking
    code lengths as likelihoods. NULL texts and texts without a letter are
    ``und`` with score 0; of languages that tie, the first by name is taken.
    """
    names = sorted(trees)
    shared = SparkSession.active().sparkContext.broadcast([trees[name] for name in names])

    def measure_words(words: list[str]) -> np.ndarray:
        """Code length of each word by language."""
        grams, starts = word_grams(words)
        distinct, at = np.unique(grams, return_inverse=True)
        return np.stack([np.add.reduceat(tree.bits(distinct)[at], starts) for tree in shared.value])

    def measure(texts: pd.Series) -> pd.DataFrame:
        edges, index, words = split_words(pa.array(texts, pa.large_string()))
        sizes = np.cumsum([len(w) for w in words])
        cuts = np.flatnonzero(np.diff(sizes // MEASURED_BYTES)) + 1
        parts = [words[a:b] for a, b in zip([0, *cuts], [*cuts, len(words)])]
        bits = np.concatenate([measure_words(part) for part in parts], axis=1)
        total = np.stack([np.add.reduceat(b[index], edges[:-1]) for b in bits])
        best = total.argmin(0)
        score = 1 / np.exp2(total.min(0) - total).sum(0)
        empty = (np.diff(edges) == 1) & (np.array([not w for w in words])[index[edges[:-1]]])
        return pd.DataFrame({"lang": np.where(empty, UNDETERMINED, np.array(names, object)[best]), "score": np.where(empty, 0.0, score)})

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        if not names or not len(texts):
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        return in_slices(measure, texts)

    return of(text)
