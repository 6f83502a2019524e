"""Mix sources to target weights by repeating documents.

Each source has a target size, and the ratio of target to actual size is the
rate at which its documents repeat. A document is taken as often as the rate's
whole part says, and once more if a number drawn from its hash falls below the
rest. The draws of a source are known beforehand, so the bound is set where the
sizes drawn below it add up to what the source lacks; this keeps small sources
near their targets as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cablake.llm.workspace import Workspace
from cablake.operators.joins import checked_broadcast

WORD = r"[^\x20\x09-\x0D]+"
# Steps in which the bound of a source's draws is set.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` (one row each) with ``weight``: the cycle's numbers in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, cycle))
    return sources.withColumn("weight", F.get(weights, place % len(cycle)).cast("double"))


def fill_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``: the total size shared by weight.

    A target stops at ``max_repeats`` times its source's size; the excess is
    shared by weight among the others until none is above. The sources that
    stop are those with the least size for their weight, so running sums over
    that order give the level at which the rest share.
    """
    size, weight = F.col("source_size"), F.col("weight")
    order = Window.orderBy(size / weight, F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum(size).over(everything) - max_repeats * F.coalesce(F.sum(size).over(before), F.lit(0))) / (
        F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    )
    # The first source whose share fits under its limit sets the level for all after it.
    fits = F.when(weight * F.col("level") <= max_repeats * size, F.col("level"))
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.coalesce(F.least(weight * F.col("level"), max_repeats * size), max_repeats * size))
        .drop("level")
    )


def mix(docs: DataFrame, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are in words. ``copies`` says how often the mix takes the document,
    never more than ``max_repeats`` times, and depends only on the seed and the
    table's content. Rows equal in id and text are drawn alike. NULL sources
    form one source; NULL and blank texts have size 0. An empty table gives an
    empty result.
    """
    work = Workspace(docs.sparkSession, "mixing")
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    draw = F.pmod(F.xxhash64("doc_id", F.xxhash64("text"), F.lit(seed)), F.lit(STEPS)).cast("int")
    sized = docs.select(*names, word_count(F.col("text")).alias("size"), draw.alias("__draw"))
    # At most STEPS rows a source.
    drawn = work.save(sized.groupBy("source", "__draw").agg(F.sum("size").alias("drawn")))
    sources = cycled_weights(drawn.groupBy("source").agg(F.sum("drawn").alias("source_size")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # The margin keeps a rate that is whole but for rounding from losing a copy.
    targets = work.save(fill_targets(sources, max_repeats).withColumn("whole", F.floor(rate + 1e-9)))

    below = F.sum("drawn").over(Window.partitionBy("source").orderBy("__draw"))
    lack = F.col("target") - F.col("whole") * F.col("source_size")
    bounds = (
        drawn.withColumn("below", below)
        .join(checked_broadcast(targets.withColumnRenamed("source", "name")), F.expr("source <=> name"))
        .groupBy("name", "source_size", "target", "whole")
        .agg(F.min(F.struct(F.abs(F.col("below") - lack).alias("off"), (F.col("__draw") + 1).alias("bound"))).alias("best"))
        .withColumn("bound", F.when(F.abs(lack) <= F.col("best.off"), 0).otherwise(F.col("best.bound")))
        .select("name", "source_size", "target", "whole", "bound")
    )
    copies = F.col("whole") + (F.col("__draw") < F.col("bound")).cast("long")
    return sized.join(checked_broadcast(work.save(bounds)), F.expr("source <=> name")).select(
        *names, "size", "source_size", "target", copies.alias("copies")
    )


def repeat_documents(docs: DataFrame, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`mix` takes it."""
    # The rows travel as they are, so that their own columns may have any name.
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    mixed = mix(rows, max_repeats, seed).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
