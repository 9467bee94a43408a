"""A training mix of sources: how many words to take of each, and of which documents.

Within a source, documents are drawn without replacement with chances in proportion to a quality
weight (Efraimidis and Spirakis, 2006): each gets an exponential key with the weight as its rate, and
the smallest keys are taken until the budget is used up. Whole passes over a source come first; only
what is left of its target is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SOURCE_WEIGHTS = (3, 1, 2)
SHARE_OF_ALL, MOST_PASSES = 1.5, 2.0
LEAST_SLICES, ROWS_PER_SLICE = 1024, 20_000


def word_count(text: Column | str) -> Column:
    """The number of runs without white space; 0 for a null text."""
    runs = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SPACE}]+", "x")
    return F.length(F.regexp_replace(runs, f"[{SPACE}]+", "")).cast("long")


def quality_weight(text: Column | str, size: Column | str) -> Column:
    """Between 0.25 and 1: full for texts with ordinary word lengths, less for very short or very long words."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.25), 1 - F.abs(mean - 6.5) / 10), F.lit(0.25))


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target (words to take) per source.

    Sources weigh 3, 1, 2, 3, ... in code-point order, a null source last. Together they get 150% of
    all words. No target exceeds twice the size of its source: what is above goes to the other sources
    by weight. Shared out to the end, this fills every source up to one common level per unit of
    weight, capped at its own limit; the level follows from running sums over the sources ordered by
    limit per weight. The window runs over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    rows = sources.withColumn("weight", F.get(weights, (order % len(SOURCE_WEIGHTS)).cast("int")))
    rows = rows.withColumn("most", MOST_PASSES * F.col("source_size"))
    rows = rows.withColumn("full_at", F.col("most") / F.col("weight"))
    every, below = Window.partitionBy(), Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = SHARE_OF_ALL * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(below), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(below), F.lit(0))
    rows = rows.withColumn("level", left / open_weight)
    # The first source that is not full sets the level for all after it.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(every)["level"]
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def measured(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` with _size (words) and _key (the smaller, the earlier a document is drawn)."""
    rows = documents.withColumn("_size", word_count("text"))
    uniform = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    return rows.withColumn("_key", -F.log(uniform) / quality_weight("text", "_size"))


def mix(rows: DataFrame) -> DataFrame:
    """Rows of ``measured``, cut to any columns beside source, _size and _key, with what the mix takes of each.

    Adds _source_size, _target and _taken (words, repeats counted). _taken is never above twice the
    size of a document, and adds up to the whole part of its source's target: the document at which
    the budget runs out gives a part of its words. Null texts have no words; a null source is a source of
    its own; rows that repeat each other are drawn one after the other; an empty table gives an empty
    result. Sources are cut into slices by key, each with the words of the slices before it, so that no
    task sorts or sums a whole source. There are more slices the more rows there are; the result does not depend on them.
    """
    count = max(LEAST_SLICES, rows.count() // ROWS_PER_SLICE)
    # 1 - exp(-key) spreads the keys over the slices.
    rows = rows.withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * count).cast("int"))
    slices = rows.groupBy("source", "_slice").agg(F.sum("_size").alias("size"))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    targets = source_targets(slices.select("source", "size")).withColumnRenamed("source", "target_source")
    plan = slices.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        F.col("source").alias("_plan_source"), F.col("_slice").alias("_plan_slice"), F.col("before").alias("_before"),
        F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))

    inside = Window.partitionBy("source", "_slice").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_plan_source")) & (F.col("_slice") == F.col("_plan_slice")))
    # A source without any words has nothing to pass over.
    passes = F.coalesce(F.floor(F.try_divide(F.col("_target"), F.col("_source_size"))), F.lit(0))
    rest = F.floor("_target") - passes * F.col("_source_size") - F.col("_before") - F.col("_within")
    taken = passes * F.col("_size") + F.greatest(F.lit(0), F.least(F.col("_size"), rest))
    return rows.withColumn("_taken", taken.cast("long")).drop(
        "_slice", "_within", "_before", "_plan_source", "_plan_slice", "_key")


def mix_report(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken per document; see ``mix``."""
    slim = measured(documents.select("doc_id", "source", "text")).select("doc_id", "source", "_size", "_key")
    return mix(slim).select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                            F.col("_target").alias("target"), F.col("_taken").alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes words of, with their columns and ``taken``.

    Where the table has a column ``taken`` already, that one stays, and the new one is ``taken_2`` or the next free name.
    """
    used = {c.lower() for c in documents.columns}
    name = next(n for n in ("taken", *(f"taken_{k}" for k in range(2, len(used) + 3))) if n not in used)
    rows = documents.select(F.struct(*documents.columns).alias("document"), "doc_id", "source", "text")
    drawn = mix(measured(rows).drop("doc_id", "text")).where("_taken > 0")
    return drawn.select("document.*", F.col("_taken").alias(name))
