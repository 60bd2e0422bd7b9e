"""Payments: keep the first payment row of each order in file order.

The kept row is the first in the file, not the lowest ``payment_sequential``;
later rows are dropped even when they differ, so the cleaned table does not
hold payment totals.  ``payments_dropped`` shows what that loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.numeric import to_cents
from souk.operators.profile import duplicate_count
from souk.operators.rows import first_per_key
from souk.plans.items import LINE_COLUMNS, distinct_lines
from souk.sources.position import POSITION
from souk.sources.tables import read_table

PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def clean_payments(payments: DataFrame) -> DataFrame:
    """First whole row per order_id in input order (``payments`` carries its position)."""
    return first_per_key(payments, ["order_id"]).select(*PAYMENT_COLUMNS)


def payments_dropped(payments: DataFrame) -> DataFrame:
    """Orders with several payment rows: total, kept first value and dropped value.

    One grouped aggregate; the first row's value is ``min_by`` the input position.
    """
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("payment_value").alias("total_value"),
        F.min_by("payment_value", F.col(POSITION)).alias("kept_value"),
    )
    return per_order.filter(F.col("n_rows") > 1).withColumn(
        "dropped_value", F.col("total_value") - F.col("kept_value")
    )


def _units(cents: F.Column) -> F.Column:
    return cents.cast("double") / F.lit(100.0)


def payment_totals(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: all payment rows summed, beside the value of its distinct lines.

    Sums are exact in whole cents.  ``paid_minus_billed`` is the total paid
    minus item prices and freight; it is NULL when either side is missing, and
    orders with payments but no lines (or the reverse) keep a row with zero
    counts on the missing side.  Both sides are reduced to one row per order by
    grouped aggregates before the full join, and both come out partitioned by
    order_id, so the join adds no shuffle of its own.
    """
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payment_rows"),
        F.sum(to_cents("payment_value")).alias("_paid"),
    )
    billed = distinct_lines(lines.select(*LINE_COLUMNS)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(to_cents("price")).alias("_items"),
        F.sum(to_cents("freight_value")).alias("_freight"),
    )
    joined = paid.join(billed, "order_id", "full")
    return joined.select(
        "order_id",
        F.coalesce("n_payment_rows", F.lit(0)).alias("n_payment_rows"),
        _units(F.col("_paid")).alias("total_paid"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        _units(F.col("_items")).alias("items_value"),
        _units(F.col("_freight")).alias("freight_value"),
        _units(F.col("_paid") - F.col("_items") - F.col("_freight")).alias("paid_minus_billed"),
    )


def clean_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_payments(read_table(spark, root, "payments", position=True))


def payments_dropped_by_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return payments_dropped(read_table(spark, root, "payments", position=True))


def payment_totals_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_totals(read_table(spark, root, "payments"), read_table(spark, root, "order_lines"))


def duplicate_key_count_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_count(read_table(spark, root, "payments"), ["order_id"])


# Reference SQL (DuckDB): payment rows minus distinct order ids, NULL one value.
DUPLICATE_KEY_COUNT_SQL = """
SELECT count(*) - count(DISTINCT order_id)
       - CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS n_duplicates
FROM payments
"""

# Reference SQL (DuckDB): per-order payment and line totals in cents, fully joined.
PAYMENT_TOTALS_PER_ORDER_SQL = """
WITH p AS (SELECT order_id, count(*) AS n, sum(CAST(round(payment_value * 100) AS BIGINT)) AS paid
           FROM payments GROUP BY order_id),
     b AS (SELECT order_id, count(*) AS n, sum(CAST(round(price * 100) AS BIGINT)) AS items,
                  sum(CAST(round(freight_value * 100) AS BIGINT)) AS freight
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT coalesce(p.order_id, b.order_id) AS order_id, coalesce(p.n, 0) AS n_payment_rows,
       CAST(p.paid AS DOUBLE) / 100 AS total_paid, coalesce(b.n, 0) AS n_lines,
       CAST(b.items AS DOUBLE) / 100 AS items_value, CAST(b.freight AS DOUBLE) / 100 AS freight_value,
       CAST(p.paid - b.items - b.freight AS DOUBLE) / 100 AS paid_minus_billed
FROM p FULL OUTER JOIN b ON p.order_id = b.order_id
"""
