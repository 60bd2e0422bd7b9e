"""Consistency audits: keys that point nowhere, place names spelled several ways.

Both audits pre-aggregate before any shuffle of rows: the child side of a key
check is first reduced to one row per key value (with a map-side combine), and
names to one row per spelling.  A product that holds a tenth of all order lines
or a city that holds a sixth of all buyers is then one row of a small table, so
no task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.text import fold_name
from souk.sources.tables import read_table

# (child table, key column, parent table, parent key column): every non-NULL
# key of the child should name a row of the parent.
KEY_RELATIONS = (
    ("purchases", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "purchases", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
    ("payments", "order_id", "purchases", "order_id"),
    ("reviews", "order_id", "purchases", "order_id"),
)

# (table, column) holding a city name.
CITY_COLUMNS = (
    ("buyers", "customer_city"),
    ("geo_points", "geolocation_city"),
    ("merchants", "seller_city"),
)


def orphan_key_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows, rows with a NULL key, rows and keys naming no parent row.

    Shuffles only distinct key values: the child's keys with their row counts
    and the parent's distinct keys, joined on the key.
    """
    per_key = child.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    known = (
        parent.select(F.col(parent_key).alias("_key"))
        .filter(F.col("_key").isNotNull())
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    flagged = per_key.join(known, "_key", "left")
    orphan = F.col("_key").isNotNull() & F.col("_found").isNull()
    return flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null_key_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("n_orphan_keys"),
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """``(city_key, n_spellings, spellings, n_rows)`` for names written several ways.

    Names are grouped by their compare-form (stripped, lower case, no accents);
    only groups with two or more distinct spellings are kept.  ``spellings`` is
    sorted.  NULL names are left out.
    """
    per_spelling = (
        df.select(F.col(column).alias("_name"))
        .filter(F.col("_name").isNotNull())
        .groupBy("_name")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grouped = per_spelling.groupBy(fold_name("_name").alias("city_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_spellings"),
        F.sort_array(F.collect_list("_name")).alias("spellings"),
        F.sum("_n").cast("bigint").alias("n_rows"),
    )
    return grouped.filter(F.col("n_spellings") > 1)


def orphan_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Referential checks between the marketplace tables, one row per relation."""
    parts = [
        orphan_key_counts(read_table(spark, root, child), key, read_table(spark, root, parent), parent_key).select(
            F.lit(child).alias("child_table"),
            F.lit(key).alias("key_column"),
            F.lit(parent).alias("parent_table"),
            "*",
        )
        for child, key, parent, parent_key in KEY_RELATIONS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def city_spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """City names written several ways in the buyers, geolocation and sellers tables."""
    parts = [
        spelling_variants(read_table(spark, root, table), column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column in CITY_COLUMNS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views); the tests compare both.

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS key_column, '{parent}' AS parent_table,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE c.{key} IS NULL)::BIGINT AS n_null_key_rows,
       count(*) FILTER (WHERE c.{key} IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{key}))::BIGINT AS n_orphan_rows,
       count(DISTINCT c.{key}) FILTER (WHERE NOT EXISTS
           (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{key}))::BIGINT AS n_orphan_keys
FROM {child} c"""
    for child, key, parent, parent_key in KEY_RELATIONS
)

CITY_SPELLING_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, city_key,
       count(*)::BIGINT AS n_spellings, list_sort(list(name)) AS spellings, sum(n)::BIGINT AS n_rows
FROM (
    SELECT {column} AS name, count(*) AS n,
           translate(lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')),
                     'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc') AS city_key
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
)
GROUP BY city_key
HAVING count(*) > 1"""
    for table, column in CITY_COLUMNS
)
