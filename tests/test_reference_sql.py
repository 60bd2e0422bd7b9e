"""Each query against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from souk.plans import consistency, items, logistics, orders, payments, products, reviews, tables
from tests.conftest import assert_same_rows, table_roots

CASES = [
    (orders.mean_approval_time_job, orders.MEAN_APPROVAL_TIME_SQL),
    (orders.mean_carrier_time_job, orders.MEAN_CARRIER_TIME_SQL),
    (orders.orders_in_status_job, orders.SHIPPED_ORDERS_SQL),
    (orders.canceled_without_approval_job, orders.CANCELED_WITHOUT_APPROVAL_SQL),
    (orders.orders_with_observed_milestones_job, orders.ORDERS_WITH_OBSERVED_MILESTONES_SQL),
    (orders.imputation_candidates_job, orders.IMPUTATION_CANDIDATES_SQL),
    (orders.milestone_order_violations_job, orders.MILESTONE_ORDER_VIOLATIONS_SQL),
    (orders.customer_orders_join_job, orders.CUSTOMER_ORDERS_JOIN_SQL),
    (orders.customers_without_orders_job, orders.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (orders.orders_without_customer_job, orders.ORDERS_WITHOUT_CUSTOMER_SQL),
    (orders.repeat_buyers_job, orders.REPEAT_BUYERS_SQL),
    (items.clean_order_items_job, items.CLEAN_ORDER_ITEMS_SQL),
    (items.exact_quantiles_job, items.EXACT_QUANTILES_SQL),
    (items.iqr_fences_job, items.IQR_FENCES_SQL),
    (items.iqr_outliers_job, items.IQR_OUTLIERS_SQL),
    (items.iqr_inliers_job, items.IQR_INLIERS_SQL),
    (items.freight_inliers_job, items.FREIGHT_INLIERS_SQL),
    (items.product_outliers_job, items.PRODUCT_OUTLIERS_SQL),
    (items.product_outlier_counts_job, items.PRODUCT_OUTLIER_COUNTS_SQL),
    (items.seller_price_outliers_job, items.SELLER_PRICE_OUTLIERS_SQL),
    (items.describe_numeric_job, items.DESCRIBE_NUMERIC_SQL),
    (items.category_price_summary_job, items.CATEGORY_PRICE_SUMMARY_SQL),
    (items.product_size_freight_job, items.PRODUCT_SIZE_FREIGHT_SQL),
    (reviews.low_score_comments_job, reviews.LOW_SCORE_COMMENTS_SQL),
    (reviews.one_star_review_topics_job, reviews.ONE_STAR_REVIEW_TOPICS_SQL),
    (reviews.review_class_counts_job, reviews.REVIEW_CLASS_COUNTS_SQL),
    (reviews.review_class_by_score_job, reviews.REVIEW_CLASS_BY_SCORE_SQL),
    (products.clean_products_job, products.CLEAN_PRODUCTS_SQL),
    (products.drop_incomplete_rows_job, products.DROP_INCOMPLETE_ROWS_SQL),
    (products.untranslated_categories_job, products.UNTRANSLATED_CATEGORIES_SQL),
    (payments.duplicate_key_count_job, payments.DUPLICATE_KEY_COUNT_SQL),
    (payments.payment_totals_per_order_job, payments.PAYMENT_TOTALS_PER_ORDER_SQL),
    (tables.clean_customers_job, tables.CLEAN_CUSTOMERS_SQL),
    (tables.clean_geolocation_job, tables.CLEAN_GEOLOCATION_SQL),
    (tables.clean_sellers_job, tables.CLEAN_SELLERS_SQL),
    (tables.clean_category_names_job, tables.CLEAN_CATEGORY_NAMES_SQL),
    (tables.points_per_zip_prefix_job, tables.POINTS_PER_ZIP_PREFIX_SQL),
    (tables.zip_prefix_centroids_job, tables.ZIP_PREFIX_CENTROIDS_SQL),
    (tables.buyer_locations_job, tables.BUYER_LOCATIONS_SQL),
    (tables.table_shape_job, tables.TABLE_SHAPE_SQL),
    (tables.null_counts_job, tables.NULL_COUNTS_SQL),
    (tables.column_types_job, tables.COLUMN_TYPES_SQL),
    (tables.duplicate_row_count_job, tables.DUPLICATE_ROW_COUNT_SQL),
    (tables.table_quality_summary_job, tables.TABLE_QUALITY_SUMMARY_SQL),
    (tables.null_counts_by_status_job, tables.NULL_COUNTS_BY_STATUS_SQL),
    (tables.row_counts_by_status_job, tables.ROW_COUNTS_BY_STATUS_SQL),
    (logistics.seller_distance_freight_job, logistics.SELLER_DISTANCE_FREIGHT_SQL),
    (consistency.orphan_keys_job, consistency.ORPHAN_KEYS_SQL),
    (consistency.city_spelling_variants_job, consistency.CITY_SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("root", table_roots())
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_matches_reference_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), root, sql)
