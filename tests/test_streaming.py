"""Streaming jobs on landing folders the tests fill, with a stop and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souk.streaming import jobs
from souk.streaming.dedup import append_first_per_key
from tests.conftest import assert_rows_equal

PAYMENT_SCHEMA = (
    "order_id string, payment_sequential bigint, payment_type string, "
    "payment_installments bigint, payment_value double, arrival bigint"
)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_first_payment_survives_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    # Order a pays in two rows listed in reverse sequence; its repeat arrives in a later file.
    land(spark, landing, [("a", 2, "voucher", 1, 5.0, 0), ("b", 1, "boleto", 1, 9.0, 1), ("a", 1, "credit_card", 3, 7.0, 2)], PAYMENT_SCHEMA)
    land(spark, landing, [(None, 1, "voucher", 1, 1.0, 3), ("c", 1, "boleto", 1, 2.0, 4)], PAYMENT_SCHEMA)
    first = jobs.clean_payments(spark, landing, out, ckpt, "arrival")
    assert first.count() == 4
    # The stream stops here; more rows land, and it restarts from its checkpoint.
    land(spark, landing, [("a", 3, "voucher", 1, 1.5, 5), ("d", 1, "debit_card", 1, 3.0, 6), (None, 2, "boleto", 1, 4.0, 7)], PAYMENT_SCHEMA)
    final = jobs.clean_payments(spark, landing, out, ckpt, "arrival")
    assert_rows_equal(
        final.collect(),
        [
            ("a", 2, "voucher", 1, 5.0),
            ("b", 1, "boleto", 1, 9.0),
            (None, 1, "voucher", 1, 1.0),
            ("c", 1, "boleto", 1, 2.0),
            ("d", 1, "debit_card", 1, 3.0),
        ],
    )


def test_distinct_purchases_keep_late_repeats_out(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    schema = ", ".join(
        f"{c} string"
        for c in (
            "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        )
    ) + ", arrival bigint"
    row = ("o1", "c1", "delivered", "2017-01-01 00:00:00", None, None, None, "2017-01-20 00:00:00")
    other = ("o2", "c2", "shipped", "2017-01-02 00:00:00", None, None, None, "2017-01-22 00:00:00")
    land(spark, landing, [(*row, 0), (*other, 1), (*row, 2)], schema)
    jobs.dedup_purchases(spark, landing, out, ckpt, "arrival")
    land(spark, landing, [(*row, 3), (*other, 4)], schema)
    final = jobs.dedup_purchases(spark, landing, out, ckpt, "arrival")
    assert_rows_equal(final.collect(), [row, other])


def test_state_has_few_parts(spark, tmp_path, monkeypatch):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    land(spark, landing, [("a", 0), ("b", 1), ("a", 2)], "k string, arrival bigint")
    stream = spark.readStream.schema("k string, arrival bigint").parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(jobs, "STATE_PARTS", 2)
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        jobs.run_to_end(jobs.distinct_purchases_stream(stream, "arrival"), out, ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_rows_equal(spark.read.parquet(out).collect(), [("a",), ("b",)])
    parts = [p for p in (tmp_path / "ckpt/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism


def test_reviews_stream_keeps_first_label(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    schema = (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string, arrival bigint"
    )
    base = ("o1", 1, None, None, "2018-01-01 00:00:00", "2018-01-02 00:00:00")
    land(spark, landing, [("r1", *base, 0), ("r2", "o2", 5, None, "Arrived early", "d", "t", 1)], schema)
    land(spark, landing, [("r3", *base, 2)], schema)
    final = jobs.classify_reviews(spark, landing, out, ckpt, "arrival")
    assert_rows_equal(
        final.collect(),
        [
            ("r1", "o1", 1, None, "No Comment", "2018-01-01 00:00:00", "2018-01-02 00:00:00", "No Comment"),
            ("r2", "o2", 5, None, "Arrived early", "d", "t", "Delivery"),
        ],
    )


@pytest.fixture
def small_parts(spark):
    """Few rows stay in as many parts as there are shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_reviews_of_one_file_are_labelled_by_several_tasks(spark, small_parts, tmp_path, monkeypatch):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    schema = (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string, arrival bigint"
    )
    land(spark, landing, [(f"r{k}", f"o{k}", 5, None, "Arrived early", "d", "t", k) for k in range(50)], schema)
    tasks = []

    def append(batch, *rest):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())
        append_first_per_key(batch, *rest)

    monkeypatch.setattr(jobs, "append_first_per_key", append)
    assert jobs.classify_reviews(spark, landing, out, ckpt, "arrival").where("review_class = 'Delivery'").count() == 50
    assert len(tasks) == 1
    assert tasks[0] > 1


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    out, rows = str(tmp_path / "out"), [("a", 2, 1), ("a", 1, 0), ("b", 3, 2)]
    batches = [spark.createDataFrame(rows, "k string, v int, arrival int"), spark.createDataFrame([("a", 9, 3), ("c", 4, 4)], "k string, v int, arrival int")]
    for number in (0, 1):
        append_first_per_key(batches[number], number, out, ["k"], "arrival")
    # The stream stopped before it noted the second batch, once after and once while writing it.
    append_first_per_key(batches[1], 1, out, ["k"], "arrival")
    (tmp_path / "out/_batch=1/_SUCCESS").unlink()
    append_first_per_key(batches[1], 1, out, ["k"], "arrival")
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("k", "v").collect()) == [("a", 1), ("b", 3), ("c", 4)]
