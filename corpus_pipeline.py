"""A training corpus from crawled documents, in five stages.

Junk goes, near copies go, documents that hold benchmark items go, sources are
mixed to target weights, and what is left is written as token ids. Each stage
takes (spark, docs, tables_dir) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.llm import decontaminate, jobs, mixing, quality, simhash_dedup
from cablake.llm.workspace import Workspace
from cablake.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a scorer trained on weak labels takes for junk."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return quality.judge(rows, quality.fit(docs)).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token store and return what it holds of each document."""
    return jobs.store_tokens(spark, docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("SimHash near-dedup", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored and reread."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, tables_dir))
    return docs
