"""Logistics: how freight grows with the distance between seller and buyer.

Sellers and buyers are placed at the centroid of their zip prefix
(``tables.zip_prefix_centroids``); the distance is the great-circle distance
between the two centroids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.stats import join_per_key
from souk.plans.items import distinct_lines
from souk.plans.tables import zip_prefix_centroids
from souk.sources.tables import read_table

# Mean Earth radius in kilometres.
EARTH_RADIUS_KM = 6371.0

# Lower edges of the distance bands in kilometres, in increasing order.
DISTANCE_BANDS_KM = (0, 50, 200, 500, 1000, 2000)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def distance_band(km: Column, edges=DISTANCE_BANDS_KM) -> Column:
    """The lower edge of the band holding ``km``; NULL for a NULL distance."""
    band = None
    for edge in reversed(edges[1:]):
        band = F.when(km >= edge, F.lit(edge)) if band is None else band.when(km >= edge, F.lit(edge))
    return band.when(km.isNotNull(), F.lit(edges[0]))


def _located(keys: DataFrame, key: str, zip_col: str, centroids: DataFrame) -> DataFrame:
    """One row per ``key`` with the smallest zip prefix among its rows and that prefix's centroid."""
    per_key = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(zip_col).alias("_zip"))
    return join_per_key(per_key, centroids, ["_zip"]).drop("_zip")


def seller_distance_freight(
    lines: DataFrame, purchases: DataFrame, buyers: DataFrame, sellers: DataFrame, points: DataFrame
) -> DataFrame:
    """Per distance band: distinct lines, their mean distance and mean freight.

    An order's buyer is the smallest customer_id among its rows, a buyer's and a
    seller's place the centroid of their smallest zip prefix.  Lines whose seller
    or buyer cannot be placed stay, in the NULL band.  Lines are first reduced to
    one row per (order, seller); the centroids hold one row per prefix and are
    broadcast after a row-count check.
    """
    centroids = zip_prefix_centroids(points).select(
        F.col("geolocation_zip_code_prefix").alias("_zip"), "centroid_lat", "centroid_lng"
    )
    seller_at = _located(sellers, "seller_id", "seller_zip_code_prefix", centroids).select(
        "seller_id", F.col("centroid_lat").alias("_s_lat"), F.col("centroid_lng").alias("_s_lng")
    )
    buyer_at = _located(buyers, "customer_id", "customer_zip_code_prefix", centroids).select(
        "customer_id", F.col("centroid_lat").alias("_b_lat"), F.col("centroid_lng").alias("_b_lng")
    )
    order_buyer = (
        purchases.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    per_pair = distinct_lines(lines).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("freight_value").alias("_n_freight"),
        F.sum("freight_value").alias("_freight"),
    )
    joined = (
        per_pair.join(order_buyer, "order_id", "left")
        .join(buyer_at, "customer_id", "left")
        .join(seller_at, "seller_id", "left")
    )
    km = great_circle_km(F.col("_s_lat"), F.col("_s_lng"), F.col("_b_lat"), F.col("_b_lng"))
    banded = joined.select("_n", "_n_freight", "_freight", km.alias("_km")).withColumn(
        "band_from_km", distance_band(F.col("_km"))
    )
    return banded.groupBy("band_from_km").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        (F.sum(F.col("_km") * F.col("_n")) / F.sum(F.when(F.col("_km").isNotNull(), F.col("_n")))).alias(
            "mean_distance_km"
        ),
        (F.sum("_freight") / F.sum("_n_freight")).alias("mean_freight"),
    )


def seller_distance_freight_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_distance_freight(
        read_table(spark, root, "order_lines"),
        read_table(spark, root, "purchases"),
        read_table(spark, root, "buyers"),
        read_table(spark, root, "merchants"),
        read_table(spark, root, "geo_points"),
    )


# Reference SQL (DuckDB, over the raw tables as views): the same bands.
def _band_sql(km: str) -> str:
    cases = " ".join(f"WHEN {km} >= {edge} THEN {edge}" for edge in reversed(DISTANCE_BANDS_KM[1:]))
    return f"CASE {cases} WHEN {km} IS NOT NULL THEN {DISTANCE_BANDS_KM[0]} END"


SELLER_DISTANCE_FREIGHT_SQL = f"""
WITH c AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geo_points
        WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
          AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng))
  GROUP BY geolocation_zip_code_prefix),
s AS (SELECT m.seller_id, c.lat, c.lng
      FROM (SELECT seller_id, min(seller_zip_code_prefix) AS zip FROM merchants
            WHERE seller_id IS NOT NULL GROUP BY seller_id) m LEFT JOIN c ON m.zip = c.zip),
b AS (SELECT u.customer_id, c.lat, c.lng
      FROM (SELECT customer_id, min(customer_zip_code_prefix) AS zip FROM buyers
            WHERE customer_id IS NOT NULL GROUP BY customer_id) u LEFT JOIN c ON u.zip = c.zip),
o AS (SELECT order_id, min(customer_id) AS customer_id FROM purchases WHERE order_id IS NOT NULL GROUP BY order_id),
pp AS (SELECT order_id, seller_id, count(*) AS n, count(freight_value) AS nf, sum(freight_value) AS fr
       FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id, seller_id),
j AS (SELECT pp.n, pp.nf, pp.fr,
             2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(b.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - s.lng) / 2), 2))) AS km
      FROM pp LEFT JOIN o ON pp.order_id = o.order_id
              LEFT JOIN b ON o.customer_id = b.customer_id
              LEFT JOIN s ON pp.seller_id = s.seller_id)
SELECT {_band_sql("km")} AS band_from_km, CAST(sum(n) AS BIGINT) AS n_lines,
       sum(km * n) / sum(CASE WHEN km IS NOT NULL THEN n END) AS mean_distance_km,
       sum(fr) / sum(nf) AS mean_freight
FROM j GROUP BY 1
"""
