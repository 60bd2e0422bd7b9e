"""The join that spreads crowded keys, against Spark's plain left join."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.operators.joins import left_join_spread
from tests.conftest import assert_rows_equal


def test_crowded_keys_are_spread_and_nothing_is_lost(spark):
    left = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3), ("none", 4), (None, 5), ("cold", 3)], "key string, a int")
    rows = [("hot", k) for k in range(500)] + [("hot", None), ("cold", 1), ("cold", 1), (None, 7), ("other", 8)]
    right = spark.createDataFrame(rows, "key string, `b.c` int")
    found = left_join_spread(left, right, "key", rows_per_share=40)
    expected = left.join(right, "key", "left")
    assert found.columns == expected.columns
    assert_rows_equal(found.collect(), expected.collect())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = left_join_spread(left, right, "key", rows_per_share=40).where("key = 'hot'").groupBy(F.spark_partition_id()).count()
        assert tasks.count() > 3
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_empty_sides(spark):
    none, some = spark.createDataFrame([], "key string, a int"), spark.createDataFrame([("x", 1)], "key string, b int")
    assert left_join_spread(none, some, "key").collect() == []
    assert [tuple(r) for r in left_join_spread(some, none, "key").collect()] == [("x", 1, None)]
