"""How far imputed order milestones lie from the truth.

Every known milestone of a delivered order is predicted from the other orders:
its start plus the mean duration of its pool without the order itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.temporal import US_PER_HOUR, micros_between
from souk.operators.stats import join_per_key
from souk.plans.orders import APPROVED, CARRIER, DELIVERED, DELIVERED_STATUS, ORDER_COLUMNS, PURCHASE, buyer_cities, parse_order_times
from souk.sources.tables import read_table


def _pool(duration: str) -> Column:
    """Exact sum and number of the durations of a pool."""
    return F.struct(F.sum(F.col(duration).cast("decimal(38,0)")).alias("total"), F.count(duration).alias("n"))


def _errors(name: str, duration: str, pool: Column) -> Column:
    """One report row: the pool's mean without the order's own duration, against that duration."""
    own = F.col(duration)
    others = F.when(pool["n"] > 1, (pool["total"] - own).cast("double") / (pool["n"] - 1))
    hours = (others - own) / F.lit(float(US_PER_HOUR))
    return F.struct(
        F.lit(name).alias("milestone"),
        F.count(own).alias("n_tested"),
        F.count_if(own.isNotNull() & hours.isNull()).alias("n_unpredicted"),
        F.avg(F.abs(hours)).alias("mean_abs_error_hours"),
        F.sqrt(F.avg(hours * hours)).alias("rms_error_hours"),
    )


def imputation_error(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per milestone: orders tested, orders without a prediction, mean and root mean square error in hours.

    Approval and carrier times have one pool of orders of any status, delivery
    times one pool of delivered orders per buyer city.  Repeated rows count
    once.  ``buyers`` must carry its input position.
    """
    orders = parse_order_times(
        purchases.select(*ORDER_COLUMNS).distinct()
    ).select(
        "customer_id",
        "order_status",
        micros_between(PURCHASE, APPROVED).alias("approved"),
        micros_between(APPROVED, CARRIER).alias("carrier"),
        micros_between(CARRIER, DELIVERED).alias("delivery"),
    )
    overall = orders.agg(F.struct(_pool("approved").alias("approved"), _pool("carrier").alias("carrier"))).scalar()
    delivered = orders.filter(F.col("order_status") == DELIVERED_STATUS).join(
        buyer_cities(buyers).select("customer_id", "customer_city"), "customer_id", "left"
    )
    per_city = delivered.filter(F.col("customer_city").isNotNull()).groupBy("customer_city").agg(_pool("delivery").alias("city_pool"))
    tested = join_per_key(delivered, per_city, ["customer_city"]).withColumn("overall", overall)
    report = tested.agg(
        F.array(
            _errors("approved", "approved", F.col("overall.approved")),
            _errors("carrier", "carrier", F.col("overall.carrier")),
            _errors("delivery", "delivery", F.col("city_pool")),
        ).alias("report")
    )
    return report.select(F.inline("report"))


def imputation_error_job(spark: SparkSession, root: str) -> DataFrame:
    return imputation_error(read_table(spark, root, "purchases"), read_table(spark, root, "buyers", position=True))
