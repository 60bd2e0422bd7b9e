"""Operators on small inputs built by the tests, with their expected values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from souk.functions.numeric import cents_mean_rounded, round_half_even
from souk.functions.temporal import duration_parts, mean_micros
from souk.functions.text import classify, translate
from souk.operators.impute import fill_from_anchor, fill_missing
from souk.operators.rows import dedup_ignoring, dedup_rows, first_per_key
from souk.operators.stats import inside_fences, outside_fences, quantile_values, tukey_fences
from souk.plans import orders as O
from souk.sources.position import POSITION


def with_position(spark, data, schema):
    """Rows numbered in the order given, as if read from one file."""
    df = spark.createDataFrame([(*row, i) for i, row in enumerate(data)], schema + ", _i long")
    return df.withColumn(POSITION, F.struct(F.lit("f").alias("file"), F.col("_i").alias("row"))).drop("_i")


@pytest.mark.parametrize(
    "text,label",
    [
        (None, "No Comment"),
        ("", "No Comment"),
        (" \t", "No Comment"),
        (" no COMMENT ", "No Comment"),
        (" No Comment ", "No Comment"),
        ("no comments", "Other"),
        ("The BOX was late", "Packaging"),
        ("It became useless", "Packaging"),
        ("Too expensive", "Price"),
        ("good price", "Price"),
        ("still waiting", "Customer Service"),
        ("Arrived early", "Delivery"),
        ("chocolate", "Delivery"),
        ("broken", "Product Quality"),
        ("Ótimo, recomendo", "Other"),
        ('Very "sturdy",\nthanks', "Product Quality"),
    ],
)
def test_review_labels(spark, text, label):
    df = spark.createDataFrame([(text,)], "m string")
    assert df.select(classify("m")).first()[0] == label


def test_translation_is_exact_and_idempotent(spark):
    df = spark.createDataFrame([("pcs",), ("PCS",), ("sem_traducao",), (None,), ("audio",)], "c string")
    once = df.select(translate("c").alias("c"))
    assert [r[0] for r in once.collect()] == ["computers", "PCS", "sem_traducao", None, "audio"]
    twice = once.select(translate("c").alias("c"))
    assert twice.collect() == once.collect()


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.12, 0.55, 1.01]


def test_cents_mean_rounds_ties_to_even(spark):
    df = spark.createDataFrame([(1, 2), (3, 2), (5, 2), (10, 3), (0, 0)], "s long, n long")
    got = [r[0] for r in df.select(cents_mean_rounded("s", "n")).collect()]
    assert got == [0.0, 0.02, 0.02, 0.03, None]


def test_cents_mean_exact_for_negative_and_large_counts(spark):
    rows = [(-1, 2), (-3, 2), (2 * 10**12 - 1, 10**12), (29_999_999, 10_000_000), (-29_999_999, 10_000_000)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(cents_mean_rounded("s", "n")).collect()]
    assert got == [0.0, -0.02, 0.02, 0.03, -0.03]


def test_mean_micros_truncates_exactly_over_many_values(spark):
    # Ten million values whose mean is 2.9999999: a six-place decimal quotient
    # would round it up to 3 before truncation.
    values = spark.range(10_000_000).select(F.when(F.col("id") == 0, 2).otherwise(3).cast("bigint").alias("u"))
    got = values.agg(mean_micros("u"), mean_micros(-F.col("u"))).first()
    assert tuple(got) == (2, -2)


def test_duration_parts_floor_negative(spark):
    df = spark.createDataFrame([(95_415_000_000,), (-5_415_000_000,), (None,)], "u long")
    got = [tuple(r) for r in df.select(*duration_parts("u")).collect()]
    assert got == [(26, 30, 15), (-2, 29, 45), (None, None, None)]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    got = quantile_values(df, [("x", [0.25, 0.5, 0.75, 0.95])]).collect()
    assert [r.value for r in got] == pytest.approx([1.75, 2.5, 3.25, 3.85], abs=1e-9)


def test_fences_and_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (7.0,)], "x double")
    f = tukey_fences(df, ["x"]).first()
    assert (f.lower, f.upper) == (-1.0, 7.0)
    assert outside_fences(df, "x").count() == 0
    df2 = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (8.0,), (None,)], "x double")
    assert [r.x for r in outside_fences(df2, "x").collect()] == [8.0]
    assert inside_fences(df2, "x").count() == 4


def test_zero_iqr_keeps_equal_values_inside(spark):
    df = spark.createDataFrame([(5.0,)] * 4 + [(6.0,)], "x double")
    assert [r.x for r in outside_fences(df, "x").collect()] == [6.0]


def test_first_per_key_follows_input_order(spark):
    df = with_position(spark, [("a", 9), ("b", 5), ("a", 1)], "k string, v long")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"]).select("k", "v").collect())
    assert got == [("a", 9), ("b", 5)]


def test_dedup_ignoring_label_keeps_first_label(spark):
    df = with_position(spark, [("r1", "x"), ("r2", "x"), ("r1", "y")], "id string, v string")
    got = sorted(tuple(r) for r in dedup_ignoring(df, ["id"]).select("id", "v").collect())
    assert got == [("r1", "x"), ("r1", "y")]


def test_dedup_rows_null_equals_null_and_keeps_first_position(spark):
    df = with_position(spark, [("a", None), ("a", None), ("b", 1)], "k string, v long")
    got = sorted((r.k, r[POSITION].row) for r in dedup_rows(df, position=POSITION).collect())
    assert got == [("a", 0), ("b", 2)]


def _ts(hours):
    return None if hours is None else (dt.datetime(2017, 1, 1) + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")


def test_chained_imputation_golden_case(spark):
    """Six orders purchased at hour 0; means 3 h approval, 15 h hand-over, city A 36 h transit."""
    spec = [
        ("o1", "c1", "delivered", 2, 12, 36),
        ("o2", "c2", "shipped", 4, 24, None),
        ("o3", "c1", "delivered", None, None, None),
        ("o4", "c1", "delivered", 3, None, 66),
        ("o5", "c2", "delivered", 3, 18, None),
        ("o6", "c1", "canceled", None, None, None),
    ]
    purchases = spark.createDataFrame(
        [(o, c, s, _ts(0), _ts(a), _ts(b), _ts(d), _ts(480)) for o, c, s, a, b, d in spec],
        ", ".join(f"{c} string" for c in O.ORDER_COLUMNS),
    )
    buyers = with_position(spark, [("c1", "A"), ("c2", "B"), ("c1", "Z")], "customer_id string, customer_city string")
    got = {r.order_id: r for r in O.clean_orders(purchases, buyers).collect()}

    def hours(value):
        return None if value is None else (value - dt.datetime(2017, 1, 1)) / dt.timedelta(hours=1)

    def timeline(order_id):
        r = got[order_id]
        return tuple(hours(r[c]) for c in (O.APPROVED, O.CARRIER, O.DELIVERED))

    assert timeline("o1") == (2, 12, 36)
    assert timeline("o2") == (4, 24, None)
    assert timeline("o3") == (3, 18, 54)
    assert timeline("o4") == (3, 18, 66)
    assert timeline("o5") == (3, 18, None)
    assert timeline("o6") == (None, None, None)
    assert got["o3"].purchase_approved_diff is None
    assert got["o4"].customers_carrier_difference == dt.timedelta(hours=48)


def test_timestamp_that_does_not_parse_fails(spark):
    purchases = spark.createDataFrame(
        [("o1", "c1", "delivered", "2017-13-01 00:00:00", None, None, None, "2017-01-01 00:00:00")],
        ", ".join(f"{c} string" for c in O.ORDER_COLUMNS),
    )
    buyers = with_position(spark, [("c1", "A")], "customer_id string, customer_city string")
    with pytest.raises(Exception):
        O.clean_orders(purchases, buyers).collect()


def test_fill_missing_keeps_values_and_casts_the_fill(spark):
    df = spark.createDataFrame(
        [("a", None, None), (None, dt.datetime(2020, 1, 2, 3, 4, 5), 7)], "t string, ts timestamp_ntz, n bigint"
    )
    got = fill_missing(df, {"t": "none", "ts": "1999-01-01 00:00:00", "n": 0}).collect()
    assert [tuple(r) for r in got] == [
        ("a", dt.datetime(1999, 1, 1), 0),
        ("none", dt.datetime(2020, 1, 2, 3, 4, 5), 7),
    ]


def test_fill_from_anchor_touches_only_missing_rows_in_the_mask(spark):
    rows = [
        ("yes", None, 10),  # filled from its anchor
        ("yes", 5, 10),  # stored value stays
        ("no", None, 10),  # outside the mask
        ("yes", None, None),  # anchor missing: stays missing
    ]
    df = spark.createDataFrame(rows, "m string, v bigint, anchor bigint")
    got = fill_from_anchor(df, "v", F.col("m") == "yes", F.col("anchor") + 1).collect()
    assert [r.v for r in got] == [11, 5, None, None]


def test_great_circle_distance_and_bands(spark):
    from souk.plans.logistics import distance_band, great_circle_km

    rows = [(0.0, 0.0, 1.0, 0.0), (-23.55, -46.63, -22.91, -43.17), (0.0, 0.0, 0.0, 0.0), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    km = great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    got = df.select(km.alias("km"), distance_band(km).alias("band")).collect()
    assert got[0].km == pytest.approx(111.195, abs=1e-3)
    assert got[1].km == pytest.approx(360.7, abs=1.0)
    assert [r.band for r in got] == [50, 200, 0, None]
