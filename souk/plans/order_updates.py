"""Keep the repaired orders up to date with later exports, without reading earlier ones again.

Every repair depends on means over all orders. They are kept as counts and exact
sums that can be added up, so an export only adds its own orders and takes out the
ones that it replaces. A delivered order whose carrier time was filled in still
counts for its city: the time from the last known milestone is kept, and the
means in between are taken off when the city's mean is worked out.

A store holds one folder for each run, and numbered versions that name the
folder to read. The version is published last, so a stopped run changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.temporal import micros_between
from souk.plans.all_tables import publish
from souk.plans.merges import latest_version
from souk.plans.orders import (
    APPROVED,
    CARRIER,
    CLEAN_ORDER_COLUMNS,
    DELIVERED,
    DELIVERED_STATUS,
    ORDER_COLUMNS,
    ORDER_TIMES,
    PURCHASE,
    buyer_cities,
    parse_order_times,
    repair_approval_and_carrier,
    repair_delivery,
    with_approval_duration,
    with_transit,
)

# Milestones that the repair can fill in, each with the flag that says it did.
_IMPUTED = {APPROVED: "approved_imputed", CARRIER: "carrier_imputed", DELIVERED: "delivery_imputed"}
STORED_COLUMNS = (*CLEAN_ORDER_COLUMNS, "customer_city", *_IMPUTED.values())

# Types of the stored columns that are no text.
_TYPES = {
    **dict.fromkeys(ORDER_TIMES, "timestamp_ntz"),
    **dict.fromkeys(("purchase_approved_diff", "customers_carrier_difference"), "interval day to second"),
    **dict.fromkeys(("hours_to_approve", "minutes_to_approve", "sec_to_approve"), "bigint"),
    **dict.fromkeys(_IMPUTED.values(), "boolean"),
}
_SCHEMAS = {
    "orders": ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in (*STORED_COLUMNS, "change")),
    "statistics": "span string, customer_city string, n bigint, total_us decimal(38,0)",
}

# Spans between milestones that the means are made of. Transits start at the last
# milestone known before the delivery.
APPROVAL, HAND_OVER = "approval", "hand_over"
FROM_CARRIER, FROM_APPROVAL, FROM_PURCHASE = "from_carrier", "from_approval", "from_purchase"


def spans(orders: DataFrame, sign: int = 1) -> DataFrame:
    """``(span, customer_city, n, total_us)`` of orders as they were exported; the city is NULL for global means."""
    nowhere = F.lit(None).cast("string")
    arrived = (F.col("order_status") == DELIVERED_STATUS) & F.col(DELIVERED).isNotNull() & F.col("customer_city").isNotNull()
    start = F.when(F.col(CARRIER).isNotNull(), FROM_CARRIER).when(F.col(APPROVED).isNotNull(), FROM_APPROVAL).otherwise(FROM_PURCHASE)
    entries = [
        (F.lit(APPROVAL), nowhere, micros_between(PURCHASE, APPROVED)),
        (F.lit(HAND_OVER), nowhere, micros_between(APPROVED, CARRIER)),
        (start, F.col("customer_city"), F.when(arrived, micros_between(F.coalesce(CARRIER, APPROVED, PURCHASE), DELIVERED))),
    ]
    rows = F.array(*[F.struct(s.alias("span"), c.alias("customer_city"), us.alias("us")) for s, c, us in entries])
    one = orders.select(F.inline(rows)).where("us IS NOT NULL")
    return one.groupBy("span", "customer_city").agg(
        (F.count(F.lit(1)) * sign).alias("n"), (F.sum(F.col("us").cast("decimal(38,0)")) * sign).cast("decimal(38,0)").alias("total_us")
    )


def add_spans(*parts: DataFrame) -> DataFrame:
    """Statistics of several sets of orders taken together."""
    summed = reduce(DataFrame.unionByName, parts).groupBy("span", "customer_city")
    return summed.agg(F.sum("n").alias("n"), F.sum("total_us").cast("decimal(38,0)").alias("total_us")).where("n != 0")


def global_means(statistics: DataFrame) -> tuple[int | None, int | None]:
    """Mean microseconds from purchase to approval and from approval to hand-over, truncated toward zero."""
    rows = statistics.where(F.col("span").isin(APPROVAL, HAND_OVER)).selectExpr("span", "total_us div n AS mean").collect()
    found = {row.span: row["mean"] for row in rows}
    return found.get(APPROVAL), found.get(HAND_OVER)


def city_means(statistics: DataFrame, approval: int | None, hand_over: int | None) -> DataFrame:
    """``(customer_city, mean_transit_us)``, where filled-in carrier times stand at their mean distance."""
    between = {FROM_CARRIER: 0, FROM_APPROVAL: hand_over, FROM_PURCHASE: None if None in (approval, hand_over) else approval + hand_over}
    parts = [
        statistics.where(F.col("span") == span).select("customer_city", "n", F.expr(f"total_us - n * {us}BD").alias("total_us"))
        for span, us in between.items()
        if us is not None
    ]
    summed = reduce(DataFrame.unionByName, parts).groupBy("customer_city").agg(F.sum("n").alias("n"), F.sum("total_us").alias("total_us"))
    return summed.selectExpr("customer_city", "cast(total_us AS decimal(38,0)) div n AS mean_transit_us")


def as_exported(stored: DataFrame) -> DataFrame:
    """Stored orders without what the repair filled in."""
    return stored.select(
        *[F.when(~F.col(_IMPUTED[c]), F.col(c)).alias(c) if c in _IMPUTED else F.col(c) for c in ORDER_COLUMNS], "customer_city"
    )


def read_store(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The ``orders`` or the ``statistics`` of the latest version under ``store``."""
    run = spark.read.parquet(f"{store}/versions/{latest_version(spark, f'{store}/versions')}").first().run
    return spark.read.schema(_SCHEMAS[table]).parquet(f"{store}/runs/{run}/{table}")


def update_clean_orders(spark: SparkSession, store: str, export: DataFrame, buyers: DataFrame) -> DataFrame:
    """Bring the repaired orders under ``store`` up to date with ``export`` and return them with ``change``.

    The result is what ``clean_orders`` gives for all orders at once. An exported
    order replaces the stored one whole; of different rows for one order the
    greatest counts. ``change`` is ``new``, ``updated`` if any column differs from before,
    or ``kept``; each kind is written to a folder of its own. The first run starts the
    store. ``buyers`` carries its input position and must be the same in every run.
    """
    version = latest_version(spark, f"{store}/versions")
    values = [c for c in ORDER_COLUMNS if c != "order_id"]
    latest = export.groupBy("order_id").agg(F.max(F.struct(*values)).alias("row")).select("order_id", "row.*")
    incoming = parse_order_times(latest).join(buyer_cities(buyers).select("customer_id", "customer_city"), "customer_id", "left")
    incoming = incoming.select(*ORDER_COLUMNS, "customer_city")
    statistics = [spans(incoming)]
    merged = incoming.withColumn("before", F.lit(None))
    if version:
        stored = read_store(spark, store, "orders").select(*STORED_COLUMNS)
        replaced = stored.join(incoming.select("order_id"), "order_id", "left_semi")
        statistics += [read_store(spark, store, "statistics"), spans(as_exported(replaced), -1)]
        before = stored.select("order_id", F.struct(*CLEAN_ORDER_COLUMNS).alias("before"))
        rest = as_exported(stored).join(incoming.select("order_id"), "order_id", "left_anti")
        merged = incoming.unionByName(rest).join(before, "order_id", "left")

    run = f"{store}/runs/{version + 1}-{uuid.uuid4().hex[:12]}"
    add_spans(*statistics).write.parquet(f"{run}/statistics")
    known = spark.read.parquet(f"{run}/statistics")
    means = global_means(known)
    repaired = repair_approval_and_carrier(with_approval_duration(merged), F.array(*[F.lit(m).cast("bigint") for m in means]))
    repaired = repair_delivery(with_transit(repaired), city_means(known, *means))
    if version:
        same = F.struct(*CLEAN_ORDER_COLUMNS).eqNullSafe(F.col("before"))
        change = F.when(F.col("before").isNull(), "new").when(same, "kept").otherwise("updated")
    else:
        change = F.lit("new")
    repaired.select(*STORED_COLUMNS, change.alias("change")).write.partitionBy("change").parquet(f"{run}/orders")
    publish(spark, spark.createDataFrame([(run.rsplit("/", 1)[1],)], "run string"), f"{store}/versions", str(version + 1))
    return read_store(spark, store, "orders").select(*CLEAN_ORDER_COLUMNS, "change")
