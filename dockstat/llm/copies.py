"""Exact copies, found by sorting texts.

Texts are dealt into ranges of a total order by sampled splitters, and sorted on disk within each
range. Equal texts then lie side by side, and comparing neighbours in full finds the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.llm.work import saved

HEAD_CHARS = 32
ROWS_PER_SHARE, MOST_COMMON_TEXTS = 4096, 100_000


def normalized(text: Column | str) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(documents: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 per document; texts are equal if ``normalized`` alike.

    Of equal texts the row with the smallest doc_id stays (``keep_id``). A row without an id stays only
    where no row of its group has one, and of rows that repeat an id one stays. Other columns are ignored;
    an empty table gives an empty result.

    Rows are ordered by the head of the text, a hash of the whole and the text itself: splitters then stay
    short, and texts with a common opening still spread. A text with very many copies is cut into
    shares by id, so that no task gets all of them; the first rows of its shares are then compared.
    """
    rows = documents.select("doc_id", normalized("text").alias("norm")).select(
        "doc_id", "norm", F.substring("norm", 1, HEAD_CHARS).alias("head"), F.xxhash64("norm").alias("hash"))
    per_share = max(ROWS_PER_SHARE, documents.count() // MOST_COMMON_TEXTS)
    common = rows.groupBy("hash").count().where(F.col("count") > per_share).select(
        "hash", F.ceil(F.col("count") / per_share).alias("shares"))
    # No more than MOST_COMMON_TEXTS hashes can have that many rows.
    rows = rows.join(F.broadcast(common), "hash", "left").withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares"))

    order = ["head", "hash", "share"]
    equal = Window.partitionBy(*order, "norm")
    place = F.row_number().over(equal.orderBy(F.col("doc_id").asc_nulls_last()))
    found = rows.repartitionByRange(*order).select(
        "doc_id", "share", F.min("doc_id").over(equal).alias("least"), F.count("*").over(equal).alias("size"),
        place.alias("place"), "norm")
    first = (F.col("place") == 1) & F.col("share").isNotNull()
    found = saved(found.select("doc_id", "share", "least", "size", "place", F.sha2("norm", 256).alias("text_sha256"),
                               F.when(first, F.col("norm")).alias("norm")), "copies")

    shares = found.where(first)
    whole = shares.groupBy("norm").agg(F.min("least").alias("keep_id"), F.sum("size").alias("group_size"))
    whole = shares.select("norm", "text_sha256", "share").join(whole, "norm").drop("norm")
    split = found.where(F.col("share").isNotNull()).join(whole, ["text_sha256", "share"])
    alone = found.where(F.col("share").isNull()).withColumns({"keep_id": F.col("least"), "group_size": F.col("size")})
    kept = (F.col("place") == 1) & F.col("least").eqNullSafe(F.col("keep_id"))
    return split.unionByName(alone, allowMissingColumns=True).select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
