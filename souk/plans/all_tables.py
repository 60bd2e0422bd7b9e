"""Run the nine cleaning jobs and publish each cleaned table.

Dependency order: buyers are cleaned first and the orders job uses the cleaned
buyers (with their input positions, so "first buyers row" keeps its meaning);
the other jobs are independent.

Publishing: each table is written as Parquet to a new staging folder and then
renamed to ``<out_root>/<table>``.  A table is complete if its folder holds the
``_SUCCESS`` file that Spark writes last.  A rerun after a stop skips complete
tables and writes the others again.  Nothing is deleted: a folder without that
file, as a rename stopped on an object store can leave, is set aside under
``_incomplete``, and a staging folder left by a stopped run is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

from souk.functions.temporal import interval_micros
from souk.operators.profile import column_fill
from souk.operators.rows import dedup_rows
from souk.plans import items, orders, payments, products, reviews, tables
from souk.session import fresh_path
from souk.sources.csv import read_csv, refuse_input_path, write_csv
from souk.sources.position import POSITION
from souk.sources.tables import MARKETPLACE_SCHEMAS, MARKETPLACE_TABLES, read_table

# Tables whose text may hold newlines, so that their CSV files are read whole.
FREE_TEXT_TABLES = ("reviews",)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, df: DataFrame, out_root: str, name: str) -> str:
    """Write ``df`` to ``<out_root>/<name>`` unless a complete copy is there already."""
    final = f"{out_root.rstrip('/')}/{name}"
    refuse_input_path(df, final)
    final_path, fs = _fs(spark, final)
    if fs.exists(_fs(spark, f"{final}/_SUCCESS")[0]):
        return final
    if fs.exists(final_path):
        aside, _ = _fs(spark, f"{out_root.rstrip('/')}/_incomplete/{name}-{uuid.uuid4().hex[:12]}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(final_path, aside):
            raise OSError(f"could not set aside the incomplete {final}")
    staging = f"{out_root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    staging_path, _ = _fs(spark, staging)
    if not fs.rename(staging_path, final_path) and not fs.exists(final_path):
        raise OSError(f"could not publish {staging} as {final}")
    return final


def jobs_over(read: Callable[..., DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Cleaned output of each input table, in dependency order.

    ``read(name)`` gives a raw table and ``read(name, position=True)`` adds the
    input position of its rows.
    """
    clean_buyers = dedup_rows(read("buyers", position=True), position=POSITION)
    return {
        "buyers": lambda: clean_buyers.drop(POSITION),
        "purchases": lambda: orders.clean_orders(read("purchases"), clean_buyers),
        "order_lines": lambda: items.clean_order_items(read("order_lines")),
        "payments": lambda: payments.clean_payments(read("payments", position=True)),
        "products": lambda: products.clean_products(read("products")),
        "reviews": lambda: reviews.clean_reviews(read("reviews", position=True)),
        "geo_points": lambda: tables.clean_geolocation(read("geo_points")),
        "merchants": lambda: tables.clean_sellers(read("merchants")),
        "category_translation": lambda: tables.clean_category_names(read("category_translation")),
    }


def cleaning_jobs(spark: SparkSession, root: str) -> dict[str, Callable[[], DataFrame]]:
    """The cleaning jobs over the Parquet tables under ``root``."""
    return jobs_over(partial(read_table, spark, root))


def clean_csv_exports(spark: SparkSession, csv_root: str, out_root: str) -> DataFrame:
    """Clean ``<csv_root>/<table>`` to ``<out_root>/<table>``, both headed CSV, and profile what was written.

    Durations are written as whole microseconds.  The profile reads the new
    files back: per table and column its rows, values and distinct values.
    """

    def read(name: str, position: bool = False) -> DataFrame:
        types = dict(MARKETPLACE_SCHEMAS[name])
        return read_csv(spark, f"{csv_root}/{name}", types, multiline=name in FREE_TEXT_TABLES, position=position)

    profiles = []
    for name, job in jobs_over(read).items():
        cleaned = job()
        durations = [f.name for f in cleaned.schema if isinstance(f.dataType, DayTimeIntervalType)]
        cleaned = cleaned.withColumns({c: interval_micros(c) for c in durations})
        write_csv(cleaned, f"{out_root}/{name}")
        written = read_csv(
            spark, f"{out_root}/{name}", cleaned.schema, multiline=name in FREE_TEXT_TABLES, missing=()
        )
        profiles.append(column_fill(written).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def clean_all_tables(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Clean and publish the nine tables; return rows read and written per table."""
    published = {name: publish(spark, job(), out_root, name) for name, job in cleaning_jobs(spark, root).items()}
    parts = [
        read_table(spark, root, name)
        .agg(F.count(F.lit(1)).alias("rows_read"))
        .select(
            F.lit(name).alias("table_name"),
            "rows_read",
            spark.read.parquet(published[name]).agg(F.count(F.lit(1))).scalar().alias("rows_written"),
        )
        for name in MARKETPLACE_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def clean_all_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """All nine cleaning jobs, published under a new folder of the shared folder."""
    return clean_all_tables(spark, root, fresh_path(spark, "cleaned"))
