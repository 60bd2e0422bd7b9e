"""Input position of rows: where a row sits in the files it was read from.

Spark DataFrames are unordered, but several cleaning rules depend on file order
("keep the first payment row of an order").  The position is captured at the
scan as a struct ``(file, row)``: the file's path and the row's 0-based index
inside that file.  Comparing the structs orders rows by file name, then by
stored order, and costs no shuffle.  A dense 0..n-1 ordinal needs only one small
aggregate of row counts per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = "_position"

# Column metadata key marking a column that labels rows rather than holds data.
ROW_LABEL = "row_label"

# One row per input file is broadcast to turn per-file indices into a global
# ordinal; beyond this many files the offsets are joined with a shuffle.
MAX_BROADCAST_FILES = 200_000


def with_parquet_position(df: DataFrame, name: str = POSITION) -> DataFrame:
    """Add the input position to a DataFrame read straight from Parquet files.

    Must be applied to the scan itself, before any projection, because it reads
    the hidden ``_metadata`` column of the file source.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def position_order(name: str = POSITION) -> list[Column]:
    """Sort keys that put rows in input order."""
    return [F.col(f"{name}.file"), F.col(f"{name}.row")]


def file_offsets(df: DataFrame, position: str = POSITION, n_files: int | None = None) -> DataFrame:
    """``(_file, _offset)``: rows in all earlier files, one row per input file.

    ``df`` must still hold every row of its input.  The table is marked for
    broadcast when the number of input files is known to be small.
    """
    counts = df.groupBy(F.col(f"{position}.file").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    if n_files is None:
        n_files = len(df.inputFiles())
    return F.broadcast(offsets) if n_files <= MAX_BROADCAST_FILES else offsets


def apply_offsets(df: DataFrame, offsets: DataFrame, name: str, position: str = POSITION) -> DataFrame:
    """Add ``name`` = file offset + row index for rows carrying ``position``."""
    joined = df.join(offsets, F.col(f"{position}.file") == F.col("_file"), "left")
    return joined.withColumn(name, (F.col("_offset") + F.col(f"{position}.row")).cast("bigint")).drop(
        "_file", "_offset"
    )


def dense_ordinal(df: DataFrame, name: str, position: str = POSITION, n_files: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based place in input order, dense over all files.

    ``df`` must still hold every row of its input, since the ordinal is the
    per-file row index plus the number of rows in earlier files.
    """
    return apply_offsets(df, file_offsets(df, position, n_files), name, position)
