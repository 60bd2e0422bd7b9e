"""Consistency audits on small inputs built by the tests, with their expected values."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.functions.text import fold_name
from souk.plans.consistency import orphan_key_counts, spelling_variants


def test_orphan_counts_split_null_known_and_missing_keys(spark):
    child = spark.createDataFrame(
        [("o1",), ("o1",), ("o2",), ("o9",), ("o9",), ("o8",), (None,), (None,)], "order_id string"
    )
    parent = spark.createDataFrame([("o1",), ("o1",), ("o2",), (None,)], "order_id string")
    row = orphan_key_counts(child, "order_id", parent, "order_id").first()
    assert tuple(row) == (8, 2, 3, 2)


def test_orphan_counts_of_empty_child_are_zero(spark):
    parent = spark.createDataFrame([("o1",)], "order_id string")
    child = parent.limit(0)
    assert tuple(orphan_key_counts(child, "order_id", parent, "order_id").first()) == (0, 0, 0, 0)


def test_orphan_counts_with_a_hot_key(spark):
    # One key holds most of the child rows; it is known, so only "x" is an orphan.
    child = spark.range(1000).select(F.when(F.col("id") < 700, F.lit("hot")).otherwise(F.lit("x")).alias("k"))
    parent = spark.createDataFrame([("hot",)], "k string")
    assert tuple(orphan_key_counts(child, "k", parent, "k").first()) == (1000, 0, 300, 1)


def test_fold_name(spark):
    df = spark.createDataFrame([(" São Paulo",), ("SAO PAULO ",), ("Brasília",), (None,)], "c string")
    got = [r[0] for r in df.select(fold_name("c")).collect()]
    assert got == ["sao paulo", "sao paulo", "brasilia", None]


def test_spelling_variants_keep_only_names_written_several_ways(spark):
    df = spark.createDataFrame(
        [("sao paulo",), ("sao paulo",), ("São Paulo",), (" sao paulo",), ("rio",), ("rio",), (None,), (None,)],
        "city string",
    )
    got = [tuple(r) for r in spelling_variants(df, "city").collect()]
    assert got == [("sao paulo", 3, [" sao paulo", "São Paulo", "sao paulo"], 4)]
