"""Jobs that join or merge several marketplace tables, on small rows made here."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from souk.plans.facts import order_facts
from souk.plans.imputation_error import imputation_error
from souk.plans.merges import latest_version, merge_orders, update_stored_orders
from souk.plans.orders import ORDER_COLUMNS
from souk.plans.places import plain_name, prefix_places, repair_places
from souk.sources.position import POSITION
from tests.conftest import assert_rows_equal

ORDER_TYPES = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
BUYER_TYPES = (
    "customer_id string, customer_unique_id string, customer_city string, customer_state string, "
    f"{POSITION} struct<file: string, row: bigint>"
)


def _order(order_id, customer_id="c1", status="delivered", bought="2017-01-01 00:00:00", *times):
    return (order_id, customer_id, status, bought, *times, *[None] * (4 - len(times)))


def test_lines_payments_and_reviews_do_not_multiply(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", None, None), ("o2", "gone", "created", None, None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz",
    )
    buyers = spark.createDataFrame([("c1", "late", "x", "B", ("f", 7)), ("c1", "first", "x", "A", ("f", 2))], BUYER_TYPES)
    lines = spark.createDataFrame(
        [("o1", "p1", 1.5, 1.0), ("o1", "p2", None, 2.0), ("o1", "p2", 2.0, 0.0), ("o1", "unknown", 1.0, 0.0)],
        "order_id string, product_id string, price double, freight_value double",
    )
    products = spark.createDataFrame(
        [("p1", "toys"), ("p2", "art"), ("p2", "toys")], "product_id string, product_category_name string"
    )
    payments = spark.createDataFrame([("o1", "boleto")], "order_id string, payment_type string")
    reviews = spark.createDataFrame([("o1", 5), ("o1", None), ("o1", 2)], "order_id string, review_score bigint")
    got = order_facts(orders, buyers, lines, products, payments, reviews).collect()
    assert_rows_equal(
        [(*r[:2], r.customer_state, r.n_lines, r.items_value, r.freight_value, str(r.categories), *r[10:]) for r in got],
        [
            ("o1", "first", "A", 4, 4.5, 3.0, "['art', 'toys']", "boleto", 3, 3.5),
            ("o2", None, None, 0, None, None, "[]", None, 0, None),
        ],
    )


def test_exported_rows_replace_stored_ones(spark, tmp_path):
    stored = [_order("kept"), _order("kept"), _order("updated", "c1", "shipped", "2017-01-01 00:00:00", "2017-01-02 00:00:00")]
    export = [_order("updated"), _order("new"), _order("new")]
    store = str(tmp_path / "orders")
    spark.createDataFrame(stored, ORDER_TYPES).write.parquet(f"{store}/1")
    export = spark.createDataFrame(export, ORDER_TYPES)
    expected = [(*_order(name), name) for name in ("kept", "updated", "new")]
    assert_rows_equal(update_stored_orders(spark, store, export).collect(), expected)
    # The next run starts from the merged table, and the same export changes no order.
    again = update_stored_orders(spark, store, export)
    assert latest_version(spark, store) == 3
    assert_rows_equal(again.select(*ORDER_COLUMNS).collect(), [row[:-1] for row in expected])


def test_unfinished_version_is_not_read(spark, tmp_path):
    store = tmp_path / "orders"
    assert latest_version(spark, str(store)) == 0
    with pytest.raises(ValueError, match="no complete version"):
        update_stored_orders(spark, str(store), spark.createDataFrame([], ORDER_TYPES))
    spark.createDataFrame([_order("o1")], ORDER_TYPES).write.parquet(f"{store}/1")
    (store / "2").mkdir()
    assert latest_version(spark, str(store)) == 1


def test_merge_of_empty_tables(spark):
    empty = spark.createDataFrame([], ORDER_TYPES)
    assert merge_orders(empty, empty).collect() == []


def test_plain_name():
    assert plain_name("  São  JoÃo\t") == "sao  joao"
    assert plain_name("São") == "sao"
    assert plain_name(" ́ ") is None
    assert plain_name(None) is None


def test_missing_places_come_from_the_prefix(spark):
    points = spark.createDataFrame(
        [
            ("01", 1.0, 1.0, "Assis", "SP"),
            ("01", 1.0, 1.0, "Assis", "SP"),  # a repeat counts once
            ("01", 2.0, 1.0, "bauru", "SP"),
            ("02", 1.0, 1.0, "Bélém", None),
            ("02", 2.0, 1.0, "belem ", None),
            ("02", 3.0, 1.0, "acre", None),
        ],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string",
    )
    rows = [("a", "01", None, None), ("b", "02", " ", None), ("c", "02", "Ávila", "XX"), ("d", None, None, "RJ"), ("e", "1", None, None)]
    sellers = spark.createDataFrame(rows, "id string, prefix string, city string, state string")
    assert_rows_equal(
        repair_places(sellers, prefix_places(points), "prefix", "city", "state").collect(),
        [
            ("a", "01", "assis", "SP", True, True),
            ("b", "02", "belem", None, True, False),
            ("c", "02", "avila", "XX", False, False),
            ("d", None, None, "RJ", False, False),
            ("e", "1", None, None, False, False),
        ],
    )


def test_imputation_error_against_brute_force(spark):
    day = "2017-01-{:02d} {:02d}:00:00".format
    orders = [
        _order("o1", "c1", "delivered", day(1, 0), day(1, 4), day(2, 0), day(5, 0)),
        _order("o1", "c1", "delivered", day(1, 0), day(1, 4), day(2, 0), day(5, 0)),  # a repeat counts once
        _order("o2", "c2", "delivered", day(2, 0), day(2, 1), day(2, 0), day(9, 0)),
        _order("o3", "c3", "delivered", day(3, 0), None, day(4, 0), day(5, 0)),
        _order("o4", "none", "delivered", day(3, 0), day(3, 9), day(4, 0), day(5, 0)),
        _order("o5", "c1", "shipped", day(3, 0), day(4, 9), day(5, 0), day(6, 0)),
    ]
    buyers = [("c1", "", "x", "", ("f", 1)), ("c1", "", "y", "", ("f", 2)), ("c2", "", "x", "", ("f", 3)), ("c3", "", "y", "", ("f", 4))]
    city = {"c1": "x", "c2": "x", "c3": "y"}
    expected = []
    for name, start in (("approved", 3), ("carrier", 4), ("delivery", 5)):
        known = {}
        for o in set(orders):
            if o[start] and o[start + 1]:
                gap = datetime.fromisoformat(o[start + 1]) - datetime.fromisoformat(o[start])
                known[o[0]] = (o[2], city.get(o[1]), gap.total_seconds() / 3600)
        errors, tested = [], 0
        for order_id, (status, place, hours) in known.items():
            pool = [
                h
                for other, (s, p, h) in known.items()
                if other != order_id and (name != "delivery" or (s == "delivered" and place and p == place))
            ]
            if status == "delivered":
                tested += 1
                errors += [sum(pool) / len(pool) - hours] if pool else []
        mean, rms = sum(map(abs, errors)) / len(errors), math.sqrt(sum(e * e for e in errors) / len(errors))
        expected.append((name, tested, tested - len(errors), mean, rms))
    buyers = spark.createDataFrame(buyers, BUYER_TYPES)
    assert_rows_equal(imputation_error(spark.createDataFrame(orders, ORDER_TYPES), buyers).collect(), expected)
    nothing = imputation_error(spark.createDataFrame([], ORDER_TYPES), buyers).collect()
    assert_rows_equal(nothing, [(m, 0, 0, None, None) for m in ("approved", "carrier", "delivery")])
