"""Products: translate categories to English, drop repeats, drop incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.text import CATEGORY_TRANSLATION, translate
from souk.operators.rows import drop_incomplete
from souk.sources.tables import read_table

CATEGORY = "product_category_name"


def translate_categories(products: DataFrame) -> DataFrame:
    """Category replaced by its English name on an exact match; others unchanged."""
    return products.withColumn(CATEGORY, translate(CATEGORY))


def clean_products(products: DataFrame) -> DataFrame:
    """Translate, then collapse identical rows, then drop rows with a NULL.

    Deduplication follows translation, so a product listed once in Portuguese
    and once in English becomes one row.
    """
    return drop_incomplete(translate_categories(products).dropDuplicates())


def untranslated_categories(products: DataFrame) -> DataFrame:
    """Non-NULL categories that are no key of the mapping, with their row counts."""
    keys = [k for k, _ in CATEGORY_TRANSLATION]
    return (
        products.filter(F.col(CATEGORY).isNotNull() & ~F.col(CATEGORY).isin(keys))
        .groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def clean_products_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_products(read_table(spark, root, "products"))


def drop_incomplete_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_incomplete(read_table(spark, root, "products"))


def untranslated_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return untranslated_categories(read_table(spark, root, "products"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the queries
# above return; the tests compare both.

_MAPPING = "mapping(pt, en) AS (VALUES " + ", ".join(f"('{k}', '{v}')" for k, v in CATEGORY_TRANSLATION) + ")"

_PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _PRODUCT_COLUMNS)

CLEAN_PRODUCTS_SQL = f"""
WITH {_MAPPING},
t AS (SELECT DISTINCT p.product_id, coalesce(mapping.en, p.product_category_name) AS product_category_name,
             p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
             p.product_length_cm, p.product_height_cm, p.product_width_cm
      FROM products p LEFT JOIN mapping ON p.product_category_name = mapping.pt)
SELECT * FROM t WHERE {_ALL_PRESENT}
"""

DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM products WHERE {_ALL_PRESENT}"

UNTRANSLATED_CATEGORIES_SQL = f"""
WITH {_MAPPING}
SELECT product_category_name, count(*) AS n_rows FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT pt FROM mapping)
GROUP BY product_category_name
"""
