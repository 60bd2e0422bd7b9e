"""Give the cities of buyers and sellers one spelling and fill gaps from their zip prefix."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from souk.plans.all_tables import publish
from souk.session import fresh_path
from souk.sources.tables import read_table, table_path

# Id, prefix, city and state columns of the tables that are repaired.
PLACED_TABLES = {
    "buyers": ("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    "merchants": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
}


def plain_name(name: str | None) -> str | None:
    """Lower case, without accents or outer white space; None if nothing is left."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return unicodedata.normalize("NFC", "".join(letters)).strip() or None


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map({name: plain_name(name) for name in names.unique()})


def prefix_places(points: DataFrame) -> DataFrame:
    """Commonest city and state of each zip prefix; identical points count once.

    Points are counted by their stored spelling first, so that only distinct
    spellings of a prefix are respelled.
    """
    spellings = points.distinct().groupBy("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state").agg(
        F.count(F.lit(1)).alias("n")
    )
    spelled = spellings.select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        _plain_names("geolocation_city").alias("common_city"),
        F.col("geolocation_state").alias("common_state"),
        "n",
    )
    best = [
        spelled.filter(F.col(c).isNotNull())
        .groupBy("zip_prefix", c)
        .agg(F.sum("n").alias("n"))
        .groupBy("zip_prefix")
        .agg(F.min(F.struct((-F.col("n")).alias("rank"), F.col(c).alias("value")))["value"].alias(c))
        for c in ("common_city", "common_state")
    ]
    return best[0].join(best[1], "zip_prefix", "full")


def repair_places(df: DataFrame, places: DataFrame, prefix: str, city: str, state: str) -> DataFrame:
    """``df`` with its city respelled, missing cities and states filled, and a flag for each."""
    spelled = df.withColumn(city, _plain_names(city))
    joined = spelled.join(places, F.col(prefix) == F.col("zip_prefix"), "left")
    return joined.select(
        *[
            F.coalesce(c, F.col("common_city" if c == city else "common_state")).alias(c) if c in (city, state) else c
            for c in df.columns
        ],
        (F.col(city).isNull() & F.col("common_city").isNotNull()).alias("city_filled"),
        (F.col(state).isNull() & F.col("common_state").isNotNull()).alias("state_filled"),
    )


def repair_places_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish both repaired tables in a new folder; return the distinct places of their ids."""
    places = prefix_places(spark.read.parquet(table_path(root, "zip_points")))
    out = fresh_path(spark, "places")
    parts = []
    for name, (key, prefix, city, state) in PLACED_TABLES.items():
        repaired = repair_places(read_table(spark, root, name), places, prefix, city, state)
        parts.append(
            spark.read.parquet(publish(spark, repaired, out, name)).select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("id"),
                F.col(prefix).alias("zip_code_prefix"),
                F.col(city).alias("city"),
                F.col(state).alias("state"),
                "city_filled",
                "state_filled",
            )
        )
    return parts[0].unionByName(parts[1]).distinct()
