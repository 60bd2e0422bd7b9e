"""Product categories translated by a delivered table as well as by the built-in mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.text import CATEGORY_TRANSLATION
from souk.plans.products import CATEGORY
from souk.session import fresh_path
from souk.sources.csv import refuse_input_path
from souk.sources.tables import read_table

ENGLISH = "product_category_name_english"


def merged_translations(products: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every category with its English name in the mapping and in the table, and which of them counts.

    One row per Portuguese name of either source and per other category of a
    product. Where both sources have a name the mapping's counts; ``status`` is then
    ``agreed`` or ``conflict``, else ``mapping`` or ``table``. A category without an English
    name is ``english`` if it is one itself, else ``missing``. ``n_products`` counts distinct
    products. Should the table give a category several names, the first by the alphabet counts.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias(CATEGORY), F.lit(v).alias("mapping_name")) for k, v in CATEGORY_TRANSLATION])
    mapping = products.sparkSession.range(1).select(F.inline(pairs))
    table = delivered.where(F.col(CATEGORY).isNotNull()).groupBy(CATEGORY).agg(F.min(ENGLISH).alias("table_name"))
    names = mapping.join(table, CATEGORY, "full")
    used = products.where(F.col(CATEGORY).isNotNull()).groupBy(CATEGORY).agg(F.count_distinct("product_id").alias("n_products"))
    english = names.select(F.explode(F.array("mapping_name", "table_name")).alias(CATEGORY)).where(F.col(CATEGORY).isNotNull()).distinct()
    rows = names.join(used, CATEGORY, "full").join(english.withColumn("is_english", F.lit(True)), CATEGORY, "left")
    one, other = F.col("mapping_name"), F.col("table_name")
    status = (
        F.when(one != other, "conflict")
        .when(one == other, "agreed")
        .when(one.isNotNull(), "mapping")
        .when(other.isNotNull(), "table")
        .when(F.col("is_english"), "english")
        .otherwise("missing")
    )
    counted = F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products")
    return rows.select(CATEGORY, "mapping_name", "table_name", F.coalesce(one, other).alias("english"), status.alias("status"), counted)


def translate_products(products: DataFrame, translations: DataFrame, path: str) -> None:
    """Write ``products`` to ``path`` with each category in English, unchanged where no name is known."""
    refuse_input_path(products, path)
    known = translations.select(CATEGORY, "english").where("english IS NOT NULL")
    translated = products.join(known, CATEGORY, "left").withColumn(CATEGORY, F.coalesce("english", CATEGORY))
    translated.select(*products.columns).write.parquet(path)


def merge_translations_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the translated products to a new folder and return the translations used."""
    products = read_table(spark, root, "products")
    translations = merged_translations(products, read_table(spark, root, "category_translation"))
    translate_products(products, translations, fresh_path(spark, "translated-products"))
    return translations


# Reference SQL (DuckDB, over the raw tables as views) for the translations.
MERGE_TRANSLATIONS_SQL = f"""
WITH mapping({CATEGORY}, mapping_name) AS (VALUES {", ".join(f"('{k}', '{v}')" for k, v in CATEGORY_TRANSLATION)}),
delivered AS (
  SELECT {CATEGORY}, min({ENGLISH}) AS table_name FROM category_translation WHERE {CATEGORY} IS NOT NULL GROUP BY 1
),
used AS (SELECT {CATEGORY}, count(DISTINCT product_id) AS n FROM products WHERE {CATEGORY} IS NOT NULL GROUP BY 1),
english AS (SELECT mapping_name AS name FROM mapping UNION SELECT table_name FROM delivered WHERE table_name IS NOT NULL)
SELECT {CATEGORY}, mapping_name, table_name, coalesce(mapping_name, table_name) AS english,
       CASE WHEN mapping_name <> table_name THEN 'conflict' WHEN mapping_name = table_name THEN 'agreed'
            WHEN mapping_name IS NOT NULL THEN 'mapping' WHEN table_name IS NOT NULL THEN 'table'
            WHEN {CATEGORY} IN (SELECT name FROM english) THEN 'english' ELSE 'missing' END AS status,
       coalesce(n, 0) AS n_products
FROM mapping FULL JOIN delivered USING ({CATEGORY}) FULL JOIN used USING ({CATEGORY})
"""
