"""Queries whose result depends on input order, against brute-force versions."""

from __future__ import annotations

import pytest

from souk.plans import items, orders, payments, reviews, tables
from tests import brute
from tests.conftest import assert_rows_equal, table_roots

CASES = [
    (orders.clean_orders_job, brute.clean_orders),
    (orders.fill_sentinel_job, brute.fill_sentinel),
    (orders.city_delivery_means_job, brute.city_delivery_means),
    (orders.delivered_orders_left_undated_job, brute.delivered_orders_left_undated),
    (orders.delivery_delay_by_state_job, brute.delivery_delay_by_state),
    (orders.late_delivery_by_seller_job, brute.late_delivery_by_seller),
    (orders.imputed_milestones_report_job, brute.imputed_milestones),
    (payments.clean_payments_job, brute.clean_payments),
    (payments.payments_dropped_by_dedup_job, brute.payments_dropped),
    (reviews.clean_reviews_job, brute.clean_reviews),
    (reviews.review_delay_by_class_job, brute.review_delay_by_class),
    (tables.row_ordinal_job, brute.row_ordinals),
    (tables.distinct_statuses_job, brute.distinct_statuses),
    (items.head_rows_job, brute.head_rows),
]


@pytest.mark.parametrize("root", table_roots())
@pytest.mark.parametrize("job,expected", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_brute_force(spark, root, job, expected):
    assert_rows_equal(job(spark, root).collect(), expected(root))
