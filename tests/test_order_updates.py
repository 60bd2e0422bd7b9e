"""Repaired orders over several exports, against one run over all orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souk.plans import order_updates
from souk.plans.order_updates import read_store, update_clean_orders
from souk.plans.orders import APPROVED, CARRIER, DELIVERED, clean_orders
from souk.sources.position import POSITION
from souk.sources.tables import read_table
from tests.conftest import assert_rows_equal, table_roots


@pytest.mark.parametrize("root", table_roots())
def test_three_exports_give_what_one_run_gives(spark, tmp_path, root):
    orders, buyers = read_table(spark, root, "purchases").distinct(), read_table(spark, root, "buyers", position=True)
    # Earlier exports know less of some orders: their later milestones are still missing.
    early = {c: F.when(F.crc32("order_id") % 3 != 0, F.col(c)) for c in (APPROVED, CARRIER, DELIVERED)}
    part = F.crc32("order_id") % 5
    store = str(tmp_path / "store")
    update_clean_orders(spark, store, orders.where(part < 3).withColumns(early), buyers)
    update_clean_orders(spark, store, orders.where(part.isin(1, 3)), buyers)
    found = update_clean_orders(spark, store, orders.where(part != 1), buyers)
    assert_rows_equal(found.drop("change").collect(), clean_orders(orders, buyers).collect())
    assert {r.change for r in found.select("change").distinct().collect()} == {"new", "updated", "kept"}
    again = update_clean_orders(spark, store, orders.where(part == 2), buyers)
    assert [r.change for r in again.select("change").distinct().collect()] == ["kept"]


ORDERS = ", ".join(f"{c} string" for c in order_updates.ORDER_COLUMNS)
BUYERS = f"customer_id string, customer_city string, {POSITION} struct<file: string, row: long>"


def test_a_moved_mean_updates_older_orders_and_a_stopped_run_nothing(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    buyers = spark.createDataFrame([("c", "x", ("f", 0))], BUYERS)
    known = ("o1", "c", "delivered", "2017-01-01 00:00:00", "2017-01-01 02:00:00", "2017-01-02 00:00:00", "2017-01-04 00:00:00", None)
    gaps = ("o2", "c", "delivered", "2017-01-01 00:00:00", None, None, None, None)
    later = ("o3", "nobody", "shipped", "2017-02-01 00:00:00", "2017-02-01 04:00:00", None, None, None)
    first = update_clean_orders(spark, store, spark.createDataFrame([known, gaps], ORDERS), buyers)
    assert str(first.where("order_id = 'o2'").first()[APPROVED]) == "2017-01-01 02:00:00"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(order_updates, "publish", stop)
        with pytest.raises(RuntimeError):
            update_clean_orders(spark, store, spark.createDataFrame([later], ORDERS), buyers)
    assert read_store(spark, store, "orders").count() == 2
    second = update_clean_orders(spark, store, spark.createDataFrame([later], ORDERS), buyers)
    assert {r.order_id: r.change for r in second.collect()} == {"o1": "kept", "o2": "updated", "o3": "new"}
    assert str(second.where("order_id = 'o2'").first()[APPROVED]) == "2017-01-01 03:00:00"


def test_no_orders(spark, tmp_path):
    none, buyers = spark.createDataFrame([], ORDERS), spark.createDataFrame([], BUYERS)
    assert update_clean_orders(spark, str(tmp_path / "store"), none, buyers).collect() == []
    assert update_clean_orders(spark, str(tmp_path / "store"), none, buyers).collect() == []
