"""The operators applied to the landed tables; each job takes the session and the tables' folder."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.llm import (
    decontaminate,
    embedding_dedup,
    html_content,
    language_id,
    lexical_search,
    licenses,
    mixing,
    quality,
    simhash_dedup,
    substring_dedup,
    tokens,
    url_filter,
    whitening,
)
from cablake.llm.workspace import Workspace
from cablake.session import work_area
from cablake.sources.tables import read_table

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings at cosine 0.95: vec_id, n_links, component_id, kept."""
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.95)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over 4-word shingles differ in at most 4 bits."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, redirects and canonical links."""
    pages = read_table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, action string")
    verdicts = url_filter.judge_urls(pages, rules, url_filter.page_aliases(pages))
    return verdicts.select("page_id", "url", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity and first word of the best window."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.find_items(docs, benchmark).select("doc_id", "item_id", "similarity", "start")


def token_index(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write all documents as a compressed token store, read it back and list what it holds per document.

    ``vocabulary_file`` is a byte-level BPE tokenizer as JSON, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return store_tokens(spark, read_table(spark, tables_dir, "documents"), vocabulary_file)


def store_tokens(spark: SparkSession, docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """:func:`token_index` for any table with ``doc_id`` and ``text``."""
    path = f"{work_area(spark, 'tokens')}/store"
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokens.write_tokens(docs, f.read(), path)
    return tokens.read_documents(spark.read.parquet(path))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    return html_content.extract_pages(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a scorer trained on weak labels: doc_id, quality, kept."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judge(docs, quality.fit(docs)).select("doc_id", "quality", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    trees = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents: doc_id, segment, license, similarity, notice."""
    return licenses.find_notices(read_table(spark, tables_dir, "documents"), licenses.template_table(spark))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best: item_id, rank, doc_id, score."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.best_documents(docs, benchmark)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once repeated passages are removed: doc_id, n_words, n_removed, kept_sha256."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = substring_dedup.remove_repeats(docs, window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of each embedding, taken in steps of 1/64.

    One row for each vector and component: vec_id, component, n (vectors), deviation
    (n^2 times the vector's squared distance from the mean, exact; NULL if a long
    cannot hold it), whitened, explained (the component's share of all variance) and
    identity_error. Vectors of different lengths are whitened apart.
    """
    vectors = read_table(spark, tables_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = Workspace(spark, "whitened_embeddings").save(vectors.select("vec_id", steps.alias("embedding")))
    lengths = [row[0] for row in vectors.select(F.size("embedding")).distinct().collect()]
    parts = [_whitened(vectors.where(F.size("embedding") == length)) for length in sorted(lengths)]
    empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], empty)


def _whitened(vectors: DataFrame) -> DataFrame:
    found = whitening.fit(vectors, components=32)
    sums = vectors.select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).orderBy("at").collect()
    sums = F.array(*(F.lit(row.s).cast("long") for row in sums))
    distances = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(found.n), x), s))
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*(F.lit(float(v / found.trace)) for v in found.variances))
    rows = found.apply(vectors.select("vec_id", "embedding", deviation.alias("deviation")))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(found.identity_error(vectors)).alias("identity_error"),
    )
