"""Orders: repair each order's delivery timeline.

Milestones of an order are purchase, approval, hand-over to the carrier and
delivery to the customer.  Delivered orders sometimes lack one or several of
them.  The repair fills, for delivered orders only and never over a stored value:

1. a missing approval with purchase + the mean purchase-to-approval time,
2. a missing carrier hand-over with the (repaired) approval + the mean
   approval-to-carrier time,
3. a missing delivery with the carrier hand-over + the mean carrier-to-customer
   transit of the buyer's city.

Both global means are taken over all orders of any status that have the two
timestamps, repeated rows included; the city means over delivered orders with a
stored delivery.  Means are exact sums of microseconds truncated toward zero.
The buyer's city comes from the first buyers row of the order's customer_id.

Plan shape: one scalar subquery computes both global means in a single scan;
the city is joined on customer_id; the per-city means are a grouped aggregate
joined back onto the orders, which adaptive execution broadcasts if it is small,
so the orders need no shuffle by city (one city holds a sixth of them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.temporal import (
    duration_parts,
    mean_micros,
    micros_between,
    parse_timestamp,
    shift_micros,
)
from souk.operators.impute import fill_from_anchor
from souk.operators.joins import ROWS_PER_SHARE, left_join_spread
from souk.operators.rows import dedup_rows, first_per_key
from souk.operators.stats import join_per_key
from souk.sources.tables import read_table

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASE, APPROVED, CARRIER, DELIVERED, ESTIMATED)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMES)

DELIVERED_STATUS = "delivered"

# Placeholder the export convention writes for a missing milestone.
MISSING_TIME_PLACEHOLDER = "1999-01-01 00:00:00"

CLEAN_ORDER_COLUMNS = (
    *ORDER_COLUMNS,
    "purchase_approved_diff",
    "hours_to_approve",
    "minutes_to_approve",
    "sec_to_approve",
    "customers_carrier_difference",
)


def _is_delivered() -> F.Column:
    return F.col("order_status") == F.lit(DELIVERED_STATUS)


def parse_order_times(purchases: DataFrame) -> DataFrame:
    """The milestone columns present parsed to zone-less timestamps (bad text fails)."""
    return purchases.withColumns({c: parse_timestamp(c) for c in ORDER_TIMES if c in purchases.columns})


def with_approval_duration(orders: DataFrame) -> DataFrame:
    """Add approval minus purchase as an interval and as floored hours/min/sec."""
    us = micros_between(PURCHASE, APPROVED)
    hours, minutes, seconds = duration_parts(us)
    return orders.withColumns(
        {
            "purchase_approved_diff": F.col(APPROVED) - F.col(PURCHASE),
            "hours_to_approve": hours,
            "minutes_to_approve": minutes,
            "sec_to_approve": seconds,
        }
    )


def milestone_means(orders: DataFrame) -> DataFrame:
    """One row: pair counts and mean microseconds of approval and carrier times.

    ``approval_*`` is over rows with purchase and approval, ``carrier_*`` over
    rows with approval and carrier hand-over; any status, repeats included,
    negative durations included.
    """
    a = micros_between(PURCHASE, APPROVED)
    c = micros_between(APPROVED, CARRIER)
    return orders.agg(
        F.count(a).alias("approval_pairs"),
        mean_micros(a).alias("approval_mean_us"),
        F.count(c).alias("carrier_pairs"),
        mean_micros(c).alias("carrier_mean_us"),
    )


def mean_duration(orders: DataFrame, start: str, end: str) -> DataFrame:
    """One row ``(n_pairs, mean_us)`` of ``end - start`` over rows having both."""
    d = micros_between(start, end)
    return orders.agg(F.count(d).alias("n_pairs"), mean_micros(d).alias("mean_us"))


def repair_approval_and_carrier(orders: DataFrame, means: Column | None = None) -> DataFrame:
    """Fill approval, then carrier hand-over, of delivered orders from global means.

    ``means`` is an array of both in microseconds.  By default they come from
    one scalar subquery (one scan of the orders).  Adds
    ``approved_imputed`` and ``carrier_imputed``: the stored value was NULL and
    the repaired one is not.
    """
    if means is None:
        means = milestone_means(orders).select(F.array("approval_mean_us", "carrier_mean_us")).scalar()
    approved_fill = _is_delivered() & F.col(APPROVED).isNull()
    approved = F.when(approved_fill, shift_micros(PURCHASE, means[0])).otherwise(F.col(APPROVED))
    carrier_fill = _is_delivered() & F.col(CARRIER).isNull()
    carrier = F.when(carrier_fill, shift_micros(approved, means[1])).otherwise(F.col(CARRIER))
    return orders.withColumns(
        {
            APPROVED: approved,
            CARRIER: carrier,
            "approved_imputed": approved_fill & approved.isNotNull(),
            "carrier_imputed": carrier_fill & carrier.isNotNull(),
        }
    )


def buyer_cities(buyers: DataFrame) -> DataFrame:
    """``(customer_id, customer_city[, customer_state])`` from the first buyers row of each id.

    The state comes along when ``buyers`` has it.  ``buyers`` must carry its
    input position.
    """
    first = first_per_key(buyers.filter(F.col("customer_id").isNotNull()), ["customer_id"])
    return first.select("customer_id", "customer_city", *[c for c in ("customer_state",) if c in buyers.columns])


def with_transit(orders: DataFrame) -> DataFrame:
    """Add the carrier-to-customer transit of delivered orders with a stored delivery."""
    has_transit = _is_delivered() & F.col(DELIVERED).isNotNull() & F.col(CARRIER).isNotNull()
    return orders.withColumns(
        {
            "customers_carrier_difference": F.when(has_transit, F.col(DELIVERED) - F.col(CARRIER)),
            "transit_us": F.when(has_transit, micros_between(CARRIER, DELIVERED)),
        }
    )


def city_transit_means(orders_with_city: DataFrame) -> DataFrame:
    """``(customer_city, n_transits, mean_transit_us)`` over orders with a city."""
    return (
        orders_with_city.filter(F.col("customer_city").isNotNull())
        .groupBy("customer_city")
        .agg(
            F.count("transit_us").alias("n_transits"),
            mean_micros("transit_us").alias("mean_transit_us"),
        )
    )


def repaired_orders(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Every purchases row with its repaired timeline, before duplicate removal.

    Keeps the helper columns ``customer_city``, ``customer_state``, ``transit_us``,
    ``mean_transit_us`` and the ``*_imputed`` flags for the reports.
    ``buyers`` must carry its input position.
    """
    orders = with_approval_duration(parse_order_times(purchases.select(*ORDER_COLUMNS)))
    orders = with_transit(repair_approval_and_carrier(orders))
    with_city = orders.join(buyer_cities(buyers), "customer_id", "left")
    return repair_delivery(with_city, city_transit_means(with_city).select("customer_city", "mean_transit_us"))


def repair_delivery(with_city: DataFrame, means: DataFrame) -> DataFrame:
    """Fill the delivery of delivered orders from ``(customer_city, mean_transit_us)``; adds ``delivery_imputed``."""
    out = join_per_key(with_city, means, ["customer_city"])
    filled = shift_micros(CARRIER, "mean_transit_us")
    out = out.withColumn("delivery_imputed", _is_delivered() & F.col(DELIVERED).isNull() & filled.isNotNull())
    return fill_from_anchor(out, DELIVERED, _is_delivered(), filled)


def clean_orders(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders with parsed milestones, approval durations and repaired timeline.

    Identical rows collapse to one at the end, so repeated rows weigh on the
    means as they do in the raw table.
    """
    return repaired_orders(purchases, buyers).select(*CLEAN_ORDER_COLUMNS).dropDuplicates()


def fill_time_placeholder(orders: DataFrame, placeholder: str = MISSING_TIME_PLACEHOLDER) -> DataFrame:
    """Milestones with NULL replaced by the placeholder time, as a last step only."""
    value = F.lit(placeholder).cast("timestamp_ntz")
    return orders.select("order_id", *[F.coalesce(F.col(c), value).alias(c) for c in ORDER_TIMES])


def imputation_candidates(purchases: DataFrame) -> DataFrame:
    """``(order_id, milestone)`` for each milestone a delivered order will get filled."""
    needs = F.array(
        F.when(F.col(APPROVED).isNull(), F.lit("approved")),
        F.when(F.col(CARRIER).isNull(), F.lit("carrier")),
        F.when(F.col(DELIVERED).isNull() & F.col(CARRIER).isNotNull(), F.lit("delivery")),
    )
    return (
        purchases.filter(_is_delivered())
        .select("order_id", F.explode(needs).alias("milestone"))
        .filter(F.col("milestone").isNotNull())
    )


# Consecutive milestone pairs checked for time running backwards.
MILESTONE_PAIRS = (
    ("purchase_to_approved", PURCHASE, APPROVED),
    ("approved_to_carrier", APPROVED, CARRIER),
    ("carrier_to_delivered", CARRIER, DELIVERED),
)


def milestone_order_violations(purchases: DataFrame) -> DataFrame:
    """``(order_id, pair, gap_us)`` where the later milestone is stored earlier."""
    orders = parse_order_times(purchases.select("order_id", PURCHASE, APPROVED, CARRIER, DELIVERED))
    checks = F.array(
        *[F.struct(F.lit(name).alias("pair"), micros_between(a, b).alias("gap_us")) for name, a, b in MILESTONE_PAIRS]
    )
    return (
        orders.select("order_id", F.inline(checks))
        .filter(F.col("gap_us") < 0)
        .dropDuplicates(["order_id", "pair", "gap_us"])
    )


def delivered_orders_left_undated(repaired: DataFrame) -> DataFrame:
    """Delivered orders still without a delivery date, and why."""
    reason = (
        F.when(F.col(CARRIER).isNull(), F.lit("no_carrier"))
        .when(F.col("customer_city").isNull(), F.lit("no_city"))
        .otherwise(F.lit("city_without_transit"))
    )
    return (
        repaired.filter(_is_delivered() & F.col(DELIVERED).isNull())
        .select("order_id", reason.alias("reason"))
        .dropDuplicates()
    )


def imputed_milestones(repaired: DataFrame) -> DataFrame:
    """Per order, which milestones the repair filled in; orders with none left out."""
    flags = ("approved_imputed", "carrier_imputed", "delivery_imputed")
    return (
        repaired.filter(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]))
        .select("order_id", *flags)
        .dropDuplicates()
    )


US_PER_DAY = 86_400_000_000


def _days(micros: F.Column) -> F.Column:
    return micros.cast("double") / F.lit(float(US_PER_DAY))


def delivery_delays(repaired: DataFrame) -> DataFrame:
    """Per buyer state: how late delivered orders arrived against their estimate.

    Over the distinct delivered orders of the repaired table that have both a
    delivery date (stored or imputed) and an estimate.  The delay is delivery
    minus estimate; late orders (delay > 0) and the rest (on time or early) are
    counted and averaged apart.  Means are exact microsecond means truncated
    toward zero, shown in days.  Orders whose buyer is unknown form the NULL
    state.  One grouped aggregate with a map-side combine, so a state holding a
    third of the orders is summed in every task before the shuffle.
    """
    delay = micros_between(ESTIMATED, DELIVERED)
    orders = (
        repaired.filter(_is_delivered() & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull())
        .select("order_id", "customer_state", delay.alias("delay_us"), "delivery_imputed")
        .dropDuplicates()
    )
    late = F.col("delay_us") > 0
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(late).alias("n_late"),
        F.count_if(~late).alias("n_on_time_or_early"),
        _days(mean_micros("delay_us")).alias("mean_delay_days"),
        _days(mean_micros(F.when(late, F.col("delay_us")))).alias("mean_days_late"),
        _days(mean_micros(F.when(~late, -F.col("delay_us")))).alias("mean_days_early"),
        F.count_if(F.col("delivery_imputed")).alias("n_imputed_delivery"),
    )


def late_delivery_by_seller(repaired: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: delivered orders and lines, and how many arrived after the estimate.

    An order counts when it is delivered with a delivery date (stored or
    imputed) and an estimate; it is late when delivered after the estimate.
    The orders are first reduced to one flag per order and the distinct lines
    to one count per (order, seller), so the join on order_id meets one row per
    order and seller, however many lines an order or a seller holds.
    """
    late = micros_between(ESTIMATED, DELIVERED) > 0
    flags = (
        repaired.filter(_is_delivered() & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull())
        .groupBy("order_id")
        .agg(F.max(late).alias("late"))
    )
    per_order_seller = dedup_rows(lines).groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_order_seller.join(flags, "order_id")
    n_lines = F.sum("n")
    n_late_lines = F.sum(F.when(F.col("late"), F.col("n")).otherwise(F.lit(0)))
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("late")).alias("n_late_orders"),
        n_lines.alias("n_lines"),
        n_late_lines.alias("n_late_lines"),
        (n_late_lines / n_lines).alias("late_line_share"),
    )


def repeat_buyers(buyers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Persons (``customer_unique_id``) with more than one order, and their purchase span.

    Orders reach a person through ``customer_id``.  Both sides are first reduced
    to distinct pairs, and (person, order, purchase time) triples are made
    distinct before the per-person aggregate: that shuffle spreads a person
    holding a third of the orders over many tasks, and the aggregate itself is
    pre-summed in every task.  ``days_between`` is last minus first purchase.
    """
    persons = buyers.select("customer_id", "customer_unique_id").filter(F.col("customer_id").isNotNull()).distinct()
    orders = purchases.select("order_id", "customer_id", parse_timestamp(PURCHASE).alias(PURCHASE)).distinct()
    triples = orders.join(persons, "customer_id").select("customer_unique_id", "order_id", PURCHASE).distinct()
    per_person = triples.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min(PURCHASE).alias("first_purchase"),
        F.max(PURCHASE).alias("last_purchase"),
    )
    return per_person.filter(F.col("n_orders") > 1).withColumn(
        "days_between", _days(micros_between("first_purchase", "last_purchase"))
    )


def customer_orders(buyers: DataFrame, purchases: DataFrame, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """Left join of buyers to their orders; buyers without orders keep one row.

    The orders of a customer who holds a large share of them are joined in several tasks.
    """
    orders = purchases.select(*ORDER_COLUMNS)
    return left_join_spread(buyers, orders, "customer_id", rows_per_share).select(
        "customer_id", *[c for c in buyers.columns if c != "customer_id"], *[c for c in ORDER_COLUMNS if c != "customer_id"]
    )


def customers_without_orders(buyers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct buyer ids that no order refers to."""
    ids = buyers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return ids.join(purchases.select("customer_id"), "customer_id", "left_anti")


def orders_without_customer(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct ``(order_id, customer_id)`` whose buyer is absent (or NULL)."""
    pairs = purchases.select("order_id", "customer_id").distinct()
    return pairs.join(buyers.select("customer_id"), "customer_id", "left_anti").select("order_id", "customer_id")


# ---------------------------------------------------------------------------
# Jobs over tables stored under a root folder.


def _purchases(spark: SparkSession, root: str, position: bool = False) -> DataFrame:
    return read_table(spark, root, "purchases", position=position)


def _buyers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "buyers", position=True)


def clean_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Repaired orders of the raw purchases and buyers tables."""
    return clean_orders(_purchases(spark, root), _buyers(spark, root))


def fill_sentinel_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_time_placeholder(clean_orders_job(spark, root))


def mean_approval_time_job(spark: SparkSession, root: str) -> DataFrame:
    return mean_duration(parse_order_times(_purchases(spark, root)), PURCHASE, APPROVED)


def mean_carrier_time_job(spark: SparkSession, root: str) -> DataFrame:
    return mean_duration(parse_order_times(_purchases(spark, root)), APPROVED, CARRIER)


def orders_in_status_job(spark: SparkSession, root: str, status: str = "shipped") -> DataFrame:
    return _purchases(spark, root).filter(F.col("order_status") == F.lit(status))


def canceled_without_approval_job(spark: SparkSession, root: str) -> DataFrame:
    p = _purchases(spark, root)
    return p.filter((F.col("order_status") == F.lit("canceled")) & F.col(APPROVED).isNull())


def orders_with_observed_milestones_job(spark: SparkSession, root: str) -> DataFrame:
    p = _purchases(spark, root)
    return p.filter(F.col(APPROVED).isNotNull() & F.col(CARRIER).isNotNull())


def imputation_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return imputation_candidates(_purchases(spark, root))


def milestone_order_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return milestone_order_violations(_purchases(spark, root))


def delivered_orders_left_undated_job(spark: SparkSession, root: str) -> DataFrame:
    return delivered_orders_left_undated(repaired_orders(_purchases(spark, root), _buyers(spark, root)))


def imputed_milestones_report_job(spark: SparkSession, root: str) -> DataFrame:
    return imputed_milestones(repaired_orders(_purchases(spark, root), _buyers(spark, root)))


def city_delivery_means_job(spark: SparkSession, root: str) -> DataFrame:
    orders = with_transit(
        repair_approval_and_carrier(parse_order_times(_purchases(spark, root).select(*ORDER_COLUMNS)))
    )
    with_city = orders.join(buyer_cities(_buyers(spark, root)), "customer_id", "left")
    return city_transit_means(with_city)


def delivery_delay_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_delays(repaired_orders(_purchases(spark, root), _buyers(spark, root)))


def late_delivery_by_seller_job(spark: SparkSession, root: str) -> DataFrame:
    repaired = repaired_orders(_purchases(spark, root), _buyers(spark, root))
    return late_delivery_by_seller(repaired, read_table(spark, root, "order_lines"))


def repeat_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_buyers(read_table(spark, root, "buyers"), _purchases(spark, root))


def customer_orders_join_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_orders(read_table(spark, root, "buyers"), _purchases(spark, root))


def customers_without_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_orders(read_table(spark, root, "buyers"), _purchases(spark, root))


def orders_without_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_without_customer(_purchases(spark, root), read_table(spark, root, "buyers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the
# order-independent queries above return; the tests compare both.

_TS = "CAST({} AS TIMESTAMP)"


def _mean_duration_sql(start: str, end: str) -> str:
    return f"""
SELECT count(*) AS n_pairs,
       CAST(sum(date_diff('microsecond', {_TS.format(start)}, {_TS.format(end)})) // count(*) AS BIGINT) AS mean_us
FROM purchases
WHERE {start} IS NOT NULL AND {end} IS NOT NULL
"""


MEAN_APPROVAL_TIME_SQL = _mean_duration_sql(PURCHASE, APPROVED)
MEAN_CARRIER_TIME_SQL = _mean_duration_sql(APPROVED, CARRIER)

SHIPPED_ORDERS_SQL = "SELECT * FROM purchases WHERE order_status = 'shipped'"

CANCELED_WITHOUT_APPROVAL_SQL = (
    "SELECT * FROM purchases WHERE order_status = 'canceled' AND order_approved_at IS NULL"
)

ORDERS_WITH_OBSERVED_MILESTONES_SQL = (
    "SELECT * FROM purchases WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL"
)

IMPUTATION_CANDIDATES_SQL = """
SELECT order_id, 'approved' AS milestone FROM purchases
WHERE order_status = 'delivered' AND order_approved_at IS NULL
UNION ALL
SELECT order_id, 'carrier' FROM purchases
WHERE order_status = 'delivered' AND order_delivered_carrier_date IS NULL
UNION ALL
SELECT order_id, 'delivery' FROM purchases
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
  AND order_delivered_carrier_date IS NOT NULL
"""

MILESTONE_ORDER_VIOLATIONS_SQL = "SELECT DISTINCT order_id, pair, gap_us FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT order_id, '{name}' AS pair, "
    f"date_diff('microsecond', {_TS.format(a)}, {_TS.format(b)}) AS gap_us FROM purchases"
    for name, a, b in MILESTONE_PAIRS
) + "\n) WHERE gap_us < 0"

CUSTOMER_ORDERS_JOIN_SQL = """
SELECT b.customer_id, b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state,
       p.order_id, p.order_status, p.order_purchase_timestamp, p.order_approved_at,
       p.order_delivered_carrier_date, p.order_delivered_customer_date, p.order_estimated_delivery_date
FROM buyers b LEFT JOIN purchases p ON b.customer_id = p.customer_id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT customer_id FROM buyers b
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = b.customer_id)
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT DISTINCT order_id, customer_id FROM purchases p
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = p.customer_id)
"""

REPEAT_BUYERS_SQL = """
WITH t AS (
  SELECT DISTINCT b.customer_unique_id, p.order_id, CAST(p.order_purchase_timestamp AS TIMESTAMP) AS ts
  FROM purchases p JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM buyers) b
    ON p.customer_id = b.customer_id
)
SELECT customer_unique_id, count(*) AS n_orders, min(ts) AS first_purchase, max(ts) AS last_purchase,
       CAST(date_diff('microsecond', min(ts), max(ts)) AS DOUBLE) / 86400000000 AS days_between
FROM t GROUP BY customer_unique_id HAVING count(*) > 1
"""
