"""The nine raw tables of the marketplace and how to load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.sources.position import POSITION, with_parquet_position

# Input tables in the order the cleaning jobs report them.
MARKETPLACE_TABLES = (
    "buyers",
    "purchases",
    "order_lines",
    "payments",
    "products",
    "reviews",
    "geo_points",
    "merchants",
    "category_translation",
)


# Column names and types of the raw tables, in stored order.
MARKETPLACE_SCHEMAS = {
    "buyers": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    "purchases": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
        ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ),
    "order_lines": (
        ("order_id", "string"),
        ("order_item_id", "bigint"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "string"),
        ("price", "double"),
        ("freight_value", "double"),
    ),
    "payments": (
        ("order_id", "string"),
        ("payment_sequential", "bigint"),
        ("payment_type", "string"),
        ("payment_installments", "bigint"),
        ("payment_value", "double"),
    ),
    "products": (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_length", "bigint"),
        ("product_description_length", "bigint"),
        ("product_photos_qty", "bigint"),
        ("product_weight_g", "bigint"),
        ("product_length_cm", "bigint"),
        ("product_height_cm", "bigint"),
        ("product_width_cm", "bigint"),
    ),
    "reviews": (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "bigint"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "string"),
        ("review_answer_timestamp", "string"),
    ),
    "geo_points": (
        ("geolocation_zip_code_prefix", "string"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ),
    "merchants": (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    "category_translation": (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
}


def schema_ddl(name: str) -> str:
    """The schema of table ``name`` as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in MARKETPLACE_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    position: bool = False,
) -> DataFrame:
    """Read table ``name`` under ``root``; with ``position`` add its input position."""
    df = spark.read.parquet(table_path(root, name))
    if position:
        df = with_parquet_position(df, POSITION)
    return df
