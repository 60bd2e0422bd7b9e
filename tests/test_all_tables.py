"""The run of all nine cleaning jobs: counts, published tables and reruns."""

from __future__ import annotations

from souk.plans import all_tables, items, orders, payments, products, reviews, tables
from souk.sources.tables import MARKETPLACE_TABLES
from tests.conftest import assert_rows_equal, table_roots


def test_counts_and_rerun(spark, tmp_path):
    root = table_roots()[0]
    out = str(tmp_path / "cleaned")
    first = {r.table_name: (r.rows_read, r.rows_written) for r in all_tables.clean_all_tables(spark, root, out).collect()}
    assert list(first) == list(MARKETPLACE_TABLES)
    expected_written = {
        "buyers": tables.clean_customers_job,
        "purchases": orders.clean_orders_job,
        "order_lines": items.clean_order_items_job,
        "payments": payments.clean_payments_job,
        "products": products.clean_products_job,
        "reviews": reviews.clean_reviews_job,
        "geo_points": tables.clean_geolocation_job,
        "merchants": tables.clean_sellers_job,
        "category_translation": tables.clean_category_names_job,
    }
    for name, job in expected_written.items():
        assert first[name][1] == job(spark, root).count(), name
        assert first[name][0] == spark.read.parquet(f"{root}/{name}.parquet").count()
    assert_rows_equal(spark.read.parquet(f"{out}/purchases").collect(), orders.clean_orders_job(spark, root).collect())
    # A rerun finds every table published and gives the same counts.
    again = {r.table_name: (r.rows_read, r.rows_written) for r in all_tables.clean_all_tables(spark, root, out).collect()}
    assert again == first


def test_stopped_run_is_completed(spark, tmp_path):
    root = table_roots()[0]
    out = tmp_path / "cleaned"
    jobs = all_tables.cleaning_jobs(spark, root)
    # A run stopped after publishing buyers, in the middle of writing payments.
    all_tables.publish(spark, jobs["buyers"](), str(out), "buyers")
    unfinished = out / "_staging" / "payments-unfinished"
    unfinished.mkdir(parents=True)
    (unfinished / "part-00000.parquet").write_bytes(b"not a finished file")
    result = {r.table_name: r.rows_written for r in all_tables.clean_all_tables(spark, root, str(out)).collect()}
    assert sorted(p.name for p in out.iterdir() if p.name != "_staging") == sorted(MARKETPLACE_TABLES)
    assert result["payments"] == payments.clean_payments_job(spark, root).count()
    assert result["buyers"] == tables.clean_customers_job(spark, root).count()
