"""Jobs that treat every marketplace table alike: dedup-only cleaning and audits.

Audits over the nine tables are nine one-pass aggregates, unioned into one
result with a ``table_name`` column.  The row label of reviews (``review_id``)
is left out wherever rows are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.profile import (
    duplicate_count,
    first_positions,
    null_counts,
    quality_summary,
    shape,
    value_counts,
    value_types,
)
from souk.operators.rows import dedup_rows
from souk.operators.stats import join_per_key
from souk.sources.position import POSITION, apply_offsets, dense_ordinal, file_offsets
from souk.sources.tables import MARKETPLACE_TABLES, read_table

# Columns that label rows rather than hold data, per table.
ROW_LABELS = {"reviews": ("review_id",)}


def clean_customers(buyers: DataFrame) -> DataFrame:
    """Distinct buyers rows; ids with differing rows all stay."""
    return dedup_rows(buyers)


def clean_geolocation(points: DataFrame) -> DataFrame:
    """Distinct geolocation points; a zip prefix may keep many."""
    return dedup_rows(points)


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct seller rows."""
    return dedup_rows(sellers)


def clean_category_names(names: DataFrame) -> DataFrame:
    """Distinct rows of the category translation table."""
    return dedup_rows(names)


def points_per_zip_prefix(points: DataFrame) -> DataFrame:
    """Rows and distinct complete (lat, lng) points per zip prefix."""
    return points.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("geolocation_lat", "geolocation_lng").alias("n_points"),
    )


def zip_prefix_centroids(points: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the distinct points of each zip prefix.

    A point is a complete, non-NaN (lat, lng) pair; repeats of a point count
    once, so a location logged many times does not pull the centroid.  The
    distinct step shuffles on prefix and both coordinates, which spreads a
    prefix holding a third of all rows over many tasks; the mean is then a
    grouped aggregate with a map-side combine.
    """
    zip_prefix, lat, lng = "geolocation_zip_code_prefix", F.col("geolocation_lat"), F.col("geolocation_lng")
    complete = lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
    distinct = points.select(zip_prefix, lat, lng).filter(complete).distinct()
    return distinct.groupBy(zip_prefix).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(lat).alias("centroid_lat"),
        F.avg(lng).alias("centroid_lng"),
    )


def buyer_locations(buyers: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct buyers with the centroid of their zip prefix; ``located`` says if one exists.

    The centroids hold one row per prefix, a number bounded by the prefix
    format rather than by the data volume; ``join_per_key`` checks that count
    before broadcasting them, so the buyers are not shuffled for the join.
    """
    centroids = zip_prefix_centroids(points).select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"), "centroid_lat", "centroid_lng"
    )
    located = join_per_key(clean_customers(buyers), centroids, ["customer_zip_code_prefix"])
    return located.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "centroid_lat",
        "centroid_lng",
        F.col("centroid_lat").isNotNull().alias("located"),
    )


def _per_table(
    spark: SparkSession,
    root: str,
    profile: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    parts = [
        profile(name, read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*")
        for name in MARKETPLACE_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_shape_job(spark: SparkSession, root: str) -> DataFrame:
    return _per_table(spark, root, lambda name, df: shape(df))


def null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return _per_table(spark, root, lambda name, df: null_counts(df))


def column_types_job(spark: SparkSession, root: str) -> DataFrame:
    return _per_table(spark, root, lambda name, df: value_types(df))


def duplicate_row_count_job(spark: SparkSession, root: str) -> DataFrame:
    return _per_table(spark, root, lambda name, df: duplicate_count(df, exclude=ROW_LABELS.get(name, ())))


def table_quality_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _per_table(spark, root, lambda name, df: quality_summary(df, exclude=ROW_LABELS.get(name, ())))


def clean_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_customers(read_table(spark, root, "buyers"))


def clean_geolocation_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_geolocation(read_table(spark, root, "geo_points"))


def clean_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_sellers(read_table(spark, root, "merchants"))


def clean_category_names_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_category_names(read_table(spark, root, "category_translation"))


def points_per_zip_prefix_job(spark: SparkSession, root: str) -> DataFrame:
    return points_per_zip_prefix(read_table(spark, root, "geo_points"))


def zip_prefix_centroids_job(spark: SparkSession, root: str) -> DataFrame:
    return zip_prefix_centroids(read_table(spark, root, "geo_points"))


def buyer_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_locations(read_table(spark, root, "buyers"), read_table(spark, root, "geo_points"))


def null_counts_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return null_counts(read_table(spark, root, "purchases"), by=["order_status"])


def row_counts_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(read_table(spark, root, "purchases"), "order_status")


def row_ordinal_job(spark: SparkSession, root: str) -> DataFrame:
    purchases = read_table(spark, root, "purchases", position=True)
    return dense_ordinal(purchases, "row_ordinal").select("row_ordinal", "order_id")


def distinct_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    purchases = read_table(spark, root, "purchases", position=True)
    firsts = first_positions(purchases, "order_status", POSITION, name=POSITION)
    numbered = apply_offsets(firsts, file_offsets(purchases), "first_position")
    return numbered.select("order_status", "first_position")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the
# order-independent queries above return; the tests compare both.


def _columns(name: str) -> list[tuple[str, str]]:
    from souk.sources.tables import MARKETPLACE_SCHEMAS

    return list(MARKETPLACE_SCHEMAS[name])


def _missing_sql(column: str, kind: str) -> str:
    return f"({column} IS NULL OR isnan({column}))" if kind == "double" else f"{column} IS NULL"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CLEAN_CUSTOMERS_SQL = "SELECT DISTINCT * FROM buyers"
CLEAN_GEOLOCATION_SQL = "SELECT DISTINCT * FROM geo_points"
CLEAN_SELLERS_SQL = "SELECT DISTINCT * FROM merchants"
CLEAN_CATEGORY_NAMES_SQL = "SELECT DISTINCT * FROM category_translation"

POINTS_PER_ZIP_PREFIX_SQL = """
SELECT geolocation_zip_code_prefix, count(*) AS n_rows,
       count(DISTINCT CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                           THEN [geolocation_lat, geolocation_lng] END) AS n_points
FROM geo_points GROUP BY geolocation_zip_code_prefix
"""

ZIP_PREFIX_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, count(*) AS n_points,
       avg(geolocation_lat) AS centroid_lat, avg(geolocation_lng) AS centroid_lng
FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geo_points
      WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
        AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng))
GROUP BY geolocation_zip_code_prefix
"""

BUYER_LOCATIONS_SQL = f"""
WITH c AS ({ZIP_PREFIX_CENTROIDS_SQL})
SELECT b.customer_id, b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state,
       c.centroid_lat, c.centroid_lng, c.centroid_lat IS NOT NULL AS located
FROM (SELECT DISTINCT * FROM buyers) b
LEFT JOIN c ON b.customer_zip_code_prefix = c.geolocation_zip_code_prefix
"""

TABLE_SHAPE_SQL = _union(
    [f"SELECT '{t}' AS table_name, count(*) AS n_rows, {len(_columns(t))} AS n_columns FROM {t}" for t in MARKETPLACE_TABLES]
)

NULL_COUNTS_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {_missing_sql(c, k)}) AS n_null FROM {t}"
        for t in MARKETPLACE_TABLES
        for c, k in _columns(t)
    ]
)

NULL_COUNTS_BY_STATUS_SQL = _union(
    [
        f"SELECT order_status, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
        f"FROM purchases GROUP BY order_status"
        for c, _ in _columns("purchases")
    ]
)

ROW_COUNTS_BY_STATUS_SQL = "SELECT order_status, count(*) AS n_rows FROM purchases GROUP BY order_status"


def _distinct_on(t: str) -> str:
    return ", ".join(c for c, _ in _columns(t) if c not in ROW_LABELS.get(t, ()))


DUPLICATE_ROW_COUNT_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT {_distinct_on(t)} FROM {t})) AS n_duplicates"
        for t in MARKETPLACE_TABLES
    ]
)

TABLE_QUALITY_SUMMARY_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {_distinct_on(t)} FROM {t})) AS n_distinct_rows, "
        + "CAST(" + " + ".join(f"count(*) FILTER (WHERE {_missing_sql(c, k)})" for c, k in _columns(t)) + " AS BIGINT) AS n_null_cells, "
        + "count(*) FILTER (WHERE " + " OR ".join(_missing_sql(c, k) for c, k in _columns(t)) + ") AS n_rows_with_null "
        + f"FROM {t}"
        for t in MARKETPLACE_TABLES
    ]
)


def _type_sql(t: str, position: int, c: str, kind: str) -> str:
    if kind != "string":
        value_type = f"'{kind}'"
    else:
        nonnull = f"{c} IS NOT NULL"
        value_type = (
            f"CASE WHEN count({c}) = 0 THEN 'string' "
            f"WHEN count(*) FILTER (WHERE {nonnull} AND NOT regexp_full_match({c}, '[+-]?[0-9]+')) = 0 THEN 'bigint' "
            f"WHEN count(*) FILTER (WHERE {nonnull} AND NOT regexp_full_match({c}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double' "
            f"WHEN count(*) FILTER (WHERE {nonnull} AND (NOT regexp_full_match({c}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"OR try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NULL)) = 0 THEN 'timestamp' "
            f"ELSE 'string' END"
        )
    source = f" FROM {t}" if kind == "string" else ""
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({position} AS BIGINT) AS position, "
        f"{value_type} AS value_type{source}"
    )


COLUMN_TYPES_SQL = _union(
    [_type_sql(t, i, c, k) for t in MARKETPLACE_TABLES for i, (c, k) in enumerate(_columns(t))]
)
