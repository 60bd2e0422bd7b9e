"""Missing-value repair: constant fills and masked updates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column by its value (any type, timestamps too)."""
    return df.withColumns(
        {name: F.coalesce(F.col(f"`{name}`"), F.lit(value).cast(df.schema[name].dataType)) for name, value in values.items()}
    )


def update_where(df: DataFrame, column: str, mask: Column, value: Column) -> DataFrame:
    """Overwrite ``column`` with ``value`` only on rows where ``mask`` is true."""
    return df.withColumn(column, F.when(mask, value).otherwise(F.col(f"`{column}`")))


def fill_from_anchor(df: DataFrame, column: str, where: Column, filled: Column) -> DataFrame:
    """Fill NULLs of ``column`` on rows matching ``where`` with ``filled``.

    Stored values never change: only rows whose ``column`` is NULL are touched,
    and a NULL ``filled`` (for example a missing anchor) leaves them NULL.
    """
    c = F.col(f"`{column}`")
    return update_where(df, column, where & c.isNull(), filled)
