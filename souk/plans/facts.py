"""One analysis-ready row per order, joined from the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.rows import first_per_key
from souk.plans.all_tables import cleaning_jobs, publish
from souk.session import fresh_path
from souk.sources.tables import read_table


def order_facts(
    orders: DataFrame, buyers: DataFrame, lines: DataFrame, products: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Each order with its buyer, goods, payment type and reviews.

    All tables are cleaned ones, except ``buyers``, which are raw and carry their
    input position: the first row of a customer_id counts.  Lines, categories and
    reviews are reduced to one row per order before they are joined, so they
    never multiply each other.  An order without lines or reviews has counts of
    0, no categories, and NULL for the rest.
    """
    people = first_per_key(buyers, ["customer_id"]).select("customer_id", "customer_unique_id", "customer_state")
    goods = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("price").alias("items_value"),
        F.sum("freight_value").alias("freight_value"),
    )
    categories = (
        lines.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name").distinct(), "product_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_category_name")).alias("categories"))
    )
    opinions = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("mean_score")
    )
    joined = orders.join(people, "customer_id", "left")
    for per_order in (goods, categories, payments.select("order_id", "payment_type"), opinions):
        joined = joined.join(per_order, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        "items_value",
        "freight_value",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        "payment_type",
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        "mean_score",
    )


def order_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Order facts of the tables under ``root``, published under a new folder of the shared folder."""
    jobs = cleaning_jobs(spark, root)
    cleaned = [jobs[name]() for name in ("order_lines", "products", "payments", "reviews")]
    facts = order_facts(jobs["purchases"](), read_table(spark, root, "buyers", position=True), *cleaned)
    return spark.read.parquet(publish(spark, facts, fresh_path(spark, "facts"), "order_facts"))
