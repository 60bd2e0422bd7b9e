"""Quantiles, Tukey fences and group means.

Scalar statistics stay in the plan.  A filter against a statistic uses a scalar
subquery (``DataFrame.scalar()``): Spark computes the one-row aggregate once and
substitutes its value, with no cross join and nothing collected by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative rank error of the approximate quantiles: 1 / accuracy.
DEFAULT_ACCURACY = 10_000


def exact_percentiles(df: DataFrame, columns: dict[str, Sequence[float]]) -> DataFrame:
    """One row with an array of exact percentiles for each column, NULLs skipped.

    Values are first counted across the cluster, each with the number of its
    rows, so the task that ranks them gets every distinct value once.
    """
    values = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns]
    counted = (
        df.select(F.inline(F.array(*values)))
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = {c: F.when(F.col("column") == c, F.col("value")) for c in columns}
    return counted.agg(*[F.percentile(own[c], list(ps), F.col("n")).alias(c) for c, ps in columns.items()])


def quantile_values(
    df: DataFrame,
    columns: Sequence[tuple[str, Sequence[float]]],
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Long table ``(column_name, p, value)`` of quantiles, NULLs skipped.

    Exact quantiles interpolate linearly at position ``p * (n - 1)``.  One task
    ranks the distinct values; that suits money in cents, but for continuous values at scale
    pass ``exact=False`` for ``percentile_approx`` (a value that occurs in the
    data, rank error at most n / accuracy, bounded memory per task).
    All columns are computed in one aggregate, so the table is scanned once.
    """
    if exact:
        one_row = exact_percentiles(df, dict(columns))
    else:
        doubles = {name: F.col(f"`{name}`").cast("double") for name, _ in columns}
        one_row = df.agg(*[F.percentile_approx(doubles[c], list(ps), accuracy).alias(c) for c, ps in columns])
    parts = []
    for name, ps in columns:
        pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col(f"`{name}`").alias("value"))
        parts.append(
            one_row.select(F.explode(pairs).alias("q")).select(
                F.lit(name).alias("column_name"),
                F.col("q.p").alias("p"),
                F.col("q.value").cast("double").alias("value"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tukey_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: q25, q75, iqr, lower = q25 - k*iqr, upper = q75 + k*iqr.

    The lower fence is not clamped at zero.  One aggregate for all columns.
    """
    one_row = exact_percentiles(df, {c: [0.25, 0.75] for c in columns})
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}`")[0].alias("q25"),
            F.col(f"`{c}`")[1].alias("q75"),
        )
        for c in columns
    ]
    long = one_row.select(F.explode(F.array(*rows)).alias("f")).select("f.*")
    iqr = F.col("q75") - F.col("q25")
    return long.select(
        "column_name",
        "q25",
        "q75",
        iqr.alias("iqr"),
        (F.col("q25") - F.lit(k) * iqr).alias("lower"),
        (F.col("q75") + F.lit(k) * iqr).alias("upper"),
    )


def fence_bounds(df: DataFrame, column: str, k: float = 1.5) -> tuple[Column, Column]:
    """Lower and upper fence of ``column`` as scalar-subquery columns."""
    fences = tukey_fences(df, [column], k)
    bounds = fences.select(F.struct("lower", "upper")).scalar()
    return bounds.getField("lower"), bounds.getField("upper")


def outside_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the fences; NULL values never do."""
    lower, upper = fence_bounds(df, column, k)
    c = F.col(f"`{column}`")
    return df.filter((c < lower) | (c > upper))


def inside_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies within the fences, ends included; NULL never does."""
    lower, upper = fence_bounds(df, column, k)
    c = F.col(f"`{column}`")
    return df.filter((c >= lower) & (c <= upper))


def join_per_key(df: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``per_key`` (one row per key) onto every row of ``df``.

    The join stays part of the plan.  Adaptive execution measures ``per_key`` and
    broadcasts it if it is small, so ``df`` is not shuffled and a key holding a
    third of the rows costs no more than any other.  Otherwise it is a shuffle
    join, in which the partitions of hot keys are split.
    """
    return df.join(per_key, list(keys), "left")


def with_group_aggregate(df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]) -> DataFrame:
    """Attach per-group aggregates to every row, NULL keys getting NULL.

    The aggregate runs as a grouped aggregate with a map-side combine and is
    joined back on the keys (``join_per_key``), rather than a window partitioned
    by the keys: a window would send every row of a hot key to one task, while
    here the hot key is one row of a small table.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    grouped = df.filter(present).groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggregates.items()])
    return join_per_key(df, grouped, keys)
