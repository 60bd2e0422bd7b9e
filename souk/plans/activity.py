"""How orders move over time: open orders per day, and customers who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.temporal import parse_timestamp
from souk.operators.rows import first_per_key
from souk.plans.items import distinct_lines
from souk.plans.orders import clean_orders
from souk.sources.tables import read_table


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Open orders at the end of each day, by the stage they have reached, and how many are overdue.

    ``orders`` are repaired ones. Canceled and unavailable orders stand outside the
    usual course, and delivered ones without a delivery time can't be placed; both
    are left out. Days run from the first to the last purchase.

    An order is written only where its stage changes, never once for each day that it
    is open, so the work does not grow with delivery times.
    """
    status = F.coalesce("order_status", F.lit(""))
    delivered = F.to_date("order_delivered_customer_date")
    counted = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & ~status.isin("canceled", "unavailable")
        & ((status != "delivered") | delivered.isNotNull())
    )
    # Least and greatest skip NULL, so a time not reached yet leaves the others to decide.
    never = F.lit("9999-12-31").cast("date")
    bought = F.to_date("order_purchase_timestamp")
    closed = F.greatest(bought, F.coalesce(delivered, never))

    def reached(column: str):
        return F.least(closed, F.greatest(bought, F.coalesce(F.to_date(column), never)))

    sent = reached("order_delivered_carrier_date")
    approved = F.least(sent, reached("order_approved_at"))
    overdue = reached("order_estimated_delivery_date")

    def change(day, unapproved=0, at_seller=0, in_transit=0, late=0, purchases=0):
        values = {"unapproved": unapproved, "at_seller": at_seller, "in_transit": in_transit, "overdue": late, "purchases": purchases}
        return F.struct(day.alias("day"), *(F.lit(value).cast("bigint").alias(name) for name, value in values.items()))

    changes = F.array(
        change(bought, unapproved=1, purchases=1),
        change(approved, unapproved=-1, at_seller=1),
        change(sent, at_seller=-1, in_transit=1),
        change(overdue, late=1),
        change(closed, in_transit=-1, late=-1),
    )
    stages = ("unapproved", "at_seller", "in_transit", "overdue")
    days = counted.select(F.inline(changes)).groupBy("day").agg(*(F.sum(c).alias(c) for c in (*stages, "purchases")))
    # From here on there is at most one row for each calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.max(F.when(F.col("purchases") > 0, F.col("day"))).over(whole)
    days = days.select(
        "day",
        last.alias("last"),
        F.lead("day").over(Window.orderBy("day")).alias("next"),
        *(F.sum(c).over(so_far).alias(f"n_{c}") for c in stages),
    ).where("day <= last")
    until = F.least("last", F.date_sub("next", 1))
    return days.select(F.explode(F.sequence("day", until)).alias("day"), *(f"n_{c}" for c in stages))


def cohort_value(purchases: DataFrame, buyers: DataFrame, lines: DataFrame) -> DataFrame:
    """For customers who first ordered in the same month: orders and item value in each month since.

    ``buyers`` carry their input position; the first row of a customer_id names the
    person. Orders without such a person, or without a purchase time, are left out.
    Months without activity have zeros. Orders are summed per person and month before
    a person's first month is looked up.
    """
    people = first_per_key(buyers, ["customer_id"]).select("customer_id", F.col("customer_unique_id").alias("person"))
    values = distinct_lines(lines).groupBy("order_id").agg(F.sum("price").alias("value"))
    month = F.trunc(F.to_date(parse_timestamp("order_purchase_timestamp")), "month")
    orders = purchases.dropDuplicates().select("order_id", "customer_id", month.alias("month"))
    active = (
        orders.join(people.where("person IS NOT NULL"), "customer_id")
        .join(values, "order_id", "left")
        .where("month IS NOT NULL")
        .groupBy("person", "month")
        .agg(F.count("*").alias("orders"), F.sum("value").alias("value"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("person")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("n_active"), F.sum("orders").alias("n_orders"), F.sum("value").alias("items_value"))
    )
    # At most one row for each pair of months from here on.
    cohort = Window.partitionBy("cohort").orderBy("month")
    active = active.select(
        "*",
        F.max("month").over(Window.partitionBy()).alias("last"),
        F.first("n_active").over(cohort).alias("n_persons"),
        F.lead("month").over(cohort).alias("next"),
    )
    until = F.coalesce(F.add_months("next", -1), "last")
    active = active.withColumn("shown", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))))
    here = F.col("shown") == F.col("month")
    return active.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        F.months_between("shown", "cohort").cast("bigint").alias("months_since"),
        "n_persons",
        F.when(here, F.col("n_active")).otherwise(0).alias("n_active"),
        F.when(here, F.col("n_orders")).otherwise(0).alias("n_orders"),
        F.when(here, F.coalesce("items_value", F.lit(0.0))).otherwise(0.0).alias("items_value"),
    )


def daily_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    buyers = read_table(spark, root, "buyers", position=True)
    return daily_backlog(clean_orders(read_table(spark, root, "purchases"), buyers))


def cohort_value_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_value(
        read_table(spark, root, "purchases"),
        read_table(spark, root, "buyers", position=True),
        read_table(spark, root, "order_lines"),
    )
