"""Streaming deduplication.

``distinct_rows``: Spark's streaming ``dropDuplicates`` over all columns.  The
state holds one entry per distinct row; since copies are identical, it does not
matter which copy of a row a micro-batch keeps.

``append_first_per_key``: keep the first row to arrive for each key, whole, and
drop every later row of that key even if it differs.  Each micro-batch is an
ordinary DataFrame: its earliest rows are found by a window, and the keys that
earlier batches wrote are taken out by an anti-join on 32-byte digests.  The
output is its own state, one folder for each batch number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.rows import first_per_key
from souk.plans.all_tables import publish

# The digest of a row's key, and the number of the batch that wrote it.
KEY, BATCH = "_key", "_batch"


def distinct_rows(stream: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a stream that were not seen before (all columns, NULL equals NULL)."""
    return stream.dropDuplicates(list(columns) if columns else None)


def append_first_per_key(batch: DataFrame, number: int, output: str, keys: Sequence[str], order_col: str) -> None:
    """Write the rows of a micro-batch whose key is new to ``<output>/_batch=<number>``.

    Of several rows with one key the smallest ``order_col`` stays.  NULL is a key of
    its own, apart from empty text.  A batch that is tried again after a stop finds
    its folder complete and leaves it, or writes it anew; it never counts twice.
    """
    spark = batch.sparkSession
    digest = F.unhex(F.sha2(F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}), 256))
    first = first_per_key(batch.withColumn(KEY, digest), [KEY], [order_col]).drop(order_col)
    if number:
        written = spark.read.schema(f"{KEY} binary").parquet(*[f"{output}/{BATCH}={earlier}" for earlier in range(number)])
        first = first.join(written, KEY, "left_anti")
    publish(spark, first, output, f"{BATCH}={number}")
