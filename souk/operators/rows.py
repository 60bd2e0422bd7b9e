"""Row-level operators: deduplication, first row per key, head, incomplete rows.

"First" always means first in a stated order (usually the input position), never
whichever row a shuffle happens to deliver first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.sources.position import POSITION, ROW_LABEL, position_order


def data_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns of ``df`` minus ``exclude``, the input position and row labels.

    A row label is a column whose metadata carries ``row_label`` (see
    ``read_csv(label_first=True)``).
    """
    skip = set(exclude) | {POSITION}
    return [f.name for f in df.schema.fields if f.name not in skip and not f.metadata.get(ROW_LABEL)]


def _quoted(names: Iterable[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def dedup_rows(df: DataFrame, exclude: Iterable[str] = (), position: str | None = None) -> DataFrame:
    """Collapse rows that are equal in every data column (NULL equals NULL).

    Without ``position`` this is ``dropDuplicates``: a hash aggregate with a
    map-side combine, so a heavily repeated row is folded before the shuffle.
    With ``position`` each kept row carries the smallest position of its copies.
    Columns in ``exclude`` must then be absent or handled by the caller.
    """
    cols = data_columns(df, exclude)
    if position is None:
        return df.dropDuplicates(cols)
    return df.groupBy(*_quoted(cols)).agg(F.min(position).alias(position))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Keep the whole first row of each key in ``order`` (input order by default).

    Written as ``row_number() == 1`` so that Catalyst inserts a per-partition
    group limit before the shuffle: each map task sends at most one row per key,
    which also bounds the cost of a key that holds a large share of the rows.
    NULL keys form one group.
    """
    if order is None:
        order = position_order()
    w = Window.partitionBy(*_quoted(keys)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def dedup_ignoring(
    df: DataFrame,
    ignore: Sequence[str],
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Keep the first of rows that are equal apart from the ``ignore`` columns."""
    return first_per_key(df, data_columns(df, ignore), order)


def head_rows(df: DataFrame, n: int, name: str = "position", order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 0-based place as ``name``.

    A top-n: every task keeps its own n smallest rows and one task merges them.
    """
    if order is None:
        order = position_order()
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))


def drop_incomplete(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Drop rows with NULL (or floating NaN) in any data column."""
    return df.na.drop("any", subset=data_columns(df, exclude))


def missing(col: Column, is_float: bool) -> Column:
    """NULL, or NaN for floating columns: what profiles count as missing."""
    return (col.isNull() | F.isnan(col)) if is_float else col.isNull()
