"""Profiles of files that arrive one after another, with totals over all so far.

Only the new file is read. A store keeps each file's own figures, which can be
put together, and the values that no earlier file had. Both are published in one
step each, the figures last, so a file counts once however often it is profiled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from souk.operators.rows import missing
from souk.plans.all_tables import publish

PROFILE = (
    "column_name string, n_rows bigint, n_null bigint, n_new bigint, total_rows bigint, total_null bigint, "
    "total_mean double, total_stddev double, squares double, files bigint"
)
VALUES = "column_name string, value binary"


def _figures(df: DataFrame) -> DataFrame:
    """Per column its rows, missing values, mean, and squared distances from the mean summed up."""
    parts = []
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        absent = missing(column, isinstance(field.dataType, (FloatType, DoubleType)))
        number = F.when(~absent, column.cast("double")) if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        parts.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(absent).alias("n_null"),
                F.avg(number).alias("mean"),
                (F.var_pop(number) * F.count(number)).alias("squares"),
            )
        )
    return df.agg(F.array(*parts).alias("all")).select(F.inline("all"))


def _values(df: DataFrame) -> DataFrame:
    """Distinct values of each column that are not missing, as digests of their text."""
    parts = []
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        absent = missing(column, isinstance(field.dataType, (FloatType, DoubleType)))
        parts.append(F.struct(F.lit(field.name).alias("column_name"), F.when(~absent, F.unhex(F.md5(column.cast("string")))).alias("value")))
    return df.select(F.inline(F.array(*parts))).where("value IS NOT NULL").distinct()


def _with_totals(own: Row, before: Row | None, counted: dict[str, int], files: int) -> tuple:
    """One column's row of a profile: its own figures, and those of all files so far put together."""
    rows, null, mean, squares = own.n_rows, own.n_null, own.mean, own.squares
    if before:
        n, m = before.total_rows - before.total_null, rows - null
        rows, null = rows + before.total_rows, null + before.total_null
        if mean is None:
            mean, squares = before.total_mean, before.squares
        elif before.total_mean is not None:
            apart = mean - before.total_mean
            mean, squares = before.total_mean + apart * m / (n + m), squares + before.squares + apart**2 * n * m / (n + m)
    deviation = math.sqrt(squares / (rows - null - 1)) if squares is not None and rows - null > 1 else None
    return own.column_name, own.n_rows, own.n_null, counted.get(own.column_name, 0), rows, null, mean, deviation, squares, files


def profile_export(spark: SparkSession, store: str, name: str, export: DataFrame) -> DataFrame:
    """Profile of the file ``name``, one row per column, with totals over it and all files profiled before.

    ``n_new`` counts distinct values that no earlier file had. Repeated rows count
    each time; NULL and NaN are missing. ``total_mean`` and ``total_stddev`` (of a sample)
    are NULL for columns that hold no numbers. A file that was profiled before is
    not read again and keeps its first profile.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/profiles")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [found.getPath().getName() for found in files.listStatus(path)] if files.exists(path) else []
    earlier = [one for one in done if not one.startswith("_")]
    if name not in earlier:
        new = _values(export)
        if earlier:
            known = spark.read.schema(VALUES).parquet(*[f"{store}/values/{one}" for one in earlier])
            new = new.join(known, ["column_name", "value"], "left_anti")
        found = spark.read.schema(VALUES).parquet(publish(spark, new, f"{store}/values", name))
        counted = {row.column_name: row["count"] for row in found.groupBy("column_name").count().collect()}
        before = {}
        if earlier:
            latest = spark.read.schema(PROFILE).parquet(*[f"{store}/profiles/{one}" for one in earlier])
            before = {row.column_name: row for row in latest.where(F.col("files") == len(earlier)).collect()}
        rows = [_with_totals(own, before.get(own.column_name), counted, len(earlier) + 1) for own in _figures(export).collect()]
        publish(spark, spark.createDataFrame(rows, PROFILE).coalesce(1), f"{store}/profiles", name)
    profile = spark.read.schema(PROFILE).parquet(f"{store}/profiles/{name}")
    return profile.drop("squares", "files")
