"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task joins at a time. At most one key for every so many rows is crowded.
ROWS_PER_SHARE = 1_000_000


def left_join_spread(left: DataFrame, right: DataFrame, key: str, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, as a left join, with crowded keys of ``right`` spread over tasks.

    In a left join Spark can split a hot key's rows on the left side only. Here
    the right rows of a crowded key are dealt into shares by a hash of the row, and
    its left rows are repeated for each share. A repeated left row that meets an
    empty share is dropped: its key has rows in another one. Equal rows of
    ``right`` go to the same share. Columns come as from ``left.join(right, key,
    "left")``; NULL keys match nothing.
    """
    crowded = right.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_share).cast("int").alias("_shares"))
    crowded = F.broadcast(crowded.where((F.col("_shares") > 1) & F.col(key).isNotNull()))
    share = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in right.columns]), "_shares").cast("int")
    dealt = right.join(crowded, key, "left").withColumns({"_share": F.coalesce(share, F.lit(0)), "_met": F.lit(True)}).drop("_shares")
    shares = F.sequence(F.lit(0), F.coalesce(F.col("_shares"), F.lit(1)) - 1)
    repeated = left.join(crowded, key, "left").withColumn("_share", F.explode(shares))
    joined = repeated.join(dealt, [key, "_share"], "left")
    return joined.where(F.col("_shares").isNull() | F.col("_met")).drop("_share", "_shares", "_met")
