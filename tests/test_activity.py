"""Open orders per day and returning customers, against plain loops over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, time, timedelta

import pytest

from souk.plans.activity import cohort_value_job, daily_backlog, daily_backlog_job
from souk.plans.orders import clean_orders_job
from souk.sources.position import POSITION
from souk.sources.tables import read_table
from tests.conftest import assert_rows_equal, table_roots


@pytest.mark.parametrize("root", table_roots())
def test_backlog_counts_each_open_order_once_a_day(spark, root):
    orders = [
        (r.order_purchase_timestamp, r.order_approved_at, r.order_delivered_carrier_date, r.order_delivered_customer_date, r.order_estimated_delivery_date)
        for r in clean_orders_job(spark, root).collect()
        if r.order_status not in ("canceled", "unavailable") and r.order_purchase_timestamp
        and (r.order_status != "delivered" or r.order_delivered_customer_date)
    ]
    day, last = min(o[0] for o in orders).date(), max(o[0] for o in orders).date()
    expected = []
    while day <= last:
        end = datetime.combine(day + timedelta(1), time())
        count = [0, 0, 0, 0]
        for bought, approved, sent, delivered, due in orders:
            if bought < end and not (delivered and delivered < end):
                count[2 if sent and sent < end else 1 if approved and approved < end else 0] += 1
                count[3] += bool(due and due < end)
        expected.append((day, *count))
        day += timedelta(1)
    assert_rows_equal(daily_backlog_job(spark, root).collect(), expected)


def test_no_orders_have_no_backlog(spark):
    times = ("purchase_timestamp", "approved_at", "delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date")
    schema = "order_status string, " + ", ".join(f"order_{c} timestamp_ntz" for c in times)
    assert daily_backlog(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("root", table_roots())
def test_cohorts_match_a_plain_count(spark, root):
    person = {}
    for r in sorted(read_table(spark, root, "buyers", position=True).collect(), key=lambda r: r[POSITION]):
        person.setdefault(r.customer_id, r.customer_unique_id)
    value = defaultdict(float)
    for r in read_table(spark, root, "order_lines").distinct().collect():
        value[r.order_id] += r.price or 0
    months = defaultdict(list)
    for r in read_table(spark, root, "purchases").distinct().collect():
        if person.get(r.customer_id) and r.order_purchase_timestamp:
            year, month = map(int, str(r.order_purchase_timestamp)[:7].split("-"))
            months[person[r.customer_id]].append((year * 12 + month - 1, value[r.order_id]))
    last = max(m for orders in months.values() for m, _ in orders)
    cells, size = defaultdict(lambda: [0, 0, 0.0]), defaultdict(int)
    for orders in months.values():
        first = min(m for m, _ in orders)
        size[first] += 1
        for month in {m for m, _ in orders}:
            here = [v for m, v in orders if m == month]
            cell = cells[first, month]
            cell[0] += 1
            cell[1] += len(here)
            cell[2] += sum(here)
    expected = [
        (f"{first // 12}-{first % 12 + 1:02}", month - first, size[first], *cells[first, month])
        for first in size
        for month in range(first, last + 1)
    ]
    assert_rows_equal(cohort_value_job(spark, root).collect(), expected)
