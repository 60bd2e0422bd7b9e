"""Helpers shared by the text operators: Arrow batches, held-out rows and tables written on the way."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import fresh_path

# Rows handled at a time inside a task. It bounds the memory of a Python
# worker when texts are long; results do not depend on it.
ROWS_AT_A_TIME = 512


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | dict], schema: str) -> DataFrame:
    """Apply ``fn`` to small Arrow batches of ``df``; a dict of columns becomes a batch.

    Columns returned as a dict are typed by ``schema``, so plain lists with
    None in them are fine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                out = fn(batch.slice(start, ROWS_AT_A_TIME))
                yield pa.RecordBatch.from_pydict(out) if isinstance(out, dict) else out

    return df.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model may learn from; NULL for a NULL id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def hash_share(share: float | Column, *columns: str) -> Column:
    """True for about ``share`` of all rows, chosen by a hash of ``columns``, alike on every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_003)) < F.floor(F.least(F.lit(1.0), F.lit(share)) * 1_000_003)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the cluster's shared folder and read it back.

    This cuts the plan as a checkpoint does, in compact Parquet: a lost
    executor costs only a read. The table goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)
