"""Bring a stored orders table up to date with later exports.

The stored table is a folder of numbered versions.  A merge writes the next
version and leaves the earlier ones alone, so a stopped run changes nothing:
readers take the highest version that was written completely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans.all_tables import publish
from souk.plans.orders import ORDER_COLUMNS


def merge_orders(stored: DataFrame, export: DataFrame) -> DataFrame:
    """One row per order of either table, and ``change``: ``new``, ``updated`` or ``kept``.

    An exported row replaces the stored one whole, NULLs included.  Should one
    table hold different rows for an order, the greatest of them counts.  Both
    tables go through one shuffle on order_id, repeats folded before it.
    """
    values = [c for c in ORDER_COLUMNS if c != "order_id"]
    sides = [
        df.select("order_id", F.struct(F.lit(exported).alias("exported"), *values).alias("row"))
        for exported, df in ((False, stored), (True, export))
    ]
    merged = sides[0].unionByName(sides[1]).groupBy("order_id").agg(
        F.max("row").alias("row"), F.min("row.exported").alias("only_exported")
    )
    change = (
        F.when(F.col("only_exported"), F.lit("new")).when(F.col("row.exported"), F.lit("updated")).otherwise(F.lit("kept"))
    )
    return merged.select("order_id", *[F.col(f"row.{c}") for c in values], change.alias("change"))


def latest_version(spark: SparkSession, store: str) -> int:
    """The highest complete version under ``store``, 0 if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(store).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path(store)):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(path(store))]
    return max((int(n) for n in names if n.isdigit() and fs.exists(path(f"{store}/{n}/_SUCCESS"))), default=0)


def update_stored_orders(spark: SparkSession, store: str, export: DataFrame) -> DataFrame:
    """Merge ``export`` into the latest version under ``store`` and return the version written."""
    version = latest_version(spark, store)
    if not version:
        raise ValueError(f"{store} holds no complete version to update")
    merged = merge_orders(spark.read.parquet(f"{store}/{version}"), export)
    return spark.read.parquet(publish(spark, merged, store, str(version + 1)))
