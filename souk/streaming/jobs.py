"""Streaming cleaning jobs: label reviews, first payment per order, distinct orders.

Each job reads a landing folder of Parquet files as a stream, applies the same
rules as the batch job and appends its output to a Parquet table, every
micro-batch exactly once.  Its progress is kept in ``checkpoint``.
``run_to_end`` processes everything that has landed and stops; rerunning with
the same checkpoint continues after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from souk.plans.payments import PAYMENT_COLUMNS
from souk.plans.reviews import REVIEW_COLUMNS, label_reviews
from souk.sources.tables import schema_ddl
from souk.streaming.dedup import append_first_per_key, distinct_rows

PARTITIONS = "spark.sql.shuffle.partitions"
# Parts of a stream's state, unless the cluster has more than half as many cores.
STATE_PARTS = 32


def read_landing(
    spark: SparkSession,
    folder: str,
    table: str,
    order_col: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Stream of the rows of ``table`` landing in ``folder``, with their arrival column."""
    schema = f"{schema_ddl(table)}, {order_col} bigint"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_to_end(result: DataFrame, output: str, checkpoint: str) -> None:
    """Append ``result`` to the Parquet table ``output`` until all input is processed.

    Every micro-batch writes files for each part of the state, however few rows it
    brings, so a new checkpoint has no more parts than keep the cores busy. A
    restarted stream keeps the number that it began with.
    """
    spark = result.sparkSession
    partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(partitions), max(STATE_PARTS, 2 * spark.sparkContext.defaultParallelism)))
    try:
        query = (
            result.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(output)
        )
    finally:
        spark.conf.set(PARTITIONS, partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_first_per_key(stream: DataFrame, keys: Sequence[str], order_col: str, output: str, checkpoint: str) -> None:
    """Append the first row to arrive of each key to ``output`` until all input is processed."""

    def append(batch: DataFrame, number: int) -> None:
        append_first_per_key(batch, number, output, keys, order_col)

    query = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def distinct_purchases_stream(stream: DataFrame, order_col: str) -> DataFrame:
    """Each distinct purchases row once, however late its repeat arrives."""
    return distinct_rows(stream.drop(order_col))


def classify_reviews(spark: SparkSession, landing: str, output: str, checkpoint: str, order_col: str) -> DataFrame:
    """Filled and labelled reviews; of rows that are equal apart from ``review_id`` the first to arrive."""
    # A file is often read by a single task. Labelling takes most of the time, so the rows are spread before it.
    labelled = label_reviews(read_landing(spark, landing, "reviews", order_col).repartition(order_col))
    columns = [*REVIEW_COLUMNS, "review_class"]
    run_first_per_key(labelled, [c for c in columns if c != "review_id"], order_col, output, checkpoint)
    return spark.read.parquet(output).select(*columns)


def clean_payments(spark: SparkSession, landing: str, output: str, checkpoint: str, order_col: str) -> DataFrame:
    """The first payment row to arrive for each order."""
    run_first_per_key(read_landing(spark, landing, "payments", order_col), ["order_id"], order_col, output, checkpoint)
    return spark.read.parquet(output).select(*PAYMENT_COLUMNS)


def dedup_purchases(spark: SparkSession, landing: str, output: str, checkpoint: str, order_col: str) -> DataFrame:
    run_to_end(
        distinct_purchases_stream(read_landing(spark, landing, "purchases", order_col), order_col), output, checkpoint
    )
    return spark.read.parquet(output)
