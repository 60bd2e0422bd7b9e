"""Files that arrive damaged or one after another, and categories with two translations."""

from __future__ import annotations

import math
import statistics

import pytest

from souk.plans.export_profiles import profile_export
from souk.plans.translations import MERGE_TRANSLATIONS_SQL, merge_translations_job, merged_translations, translate_products
from souk.sources.csv import load_damaged_csv, read_damaged_csv
from tests.conftest import assert_rows_equal, assert_same_rows, table_roots


@pytest.mark.parametrize("root", table_roots())
def test_translations_match_reference_sql(spark, root):
    assert_same_rows(merge_translations_job(spark, root), root, MERGE_TRANSLATIONS_SQL)


def test_conflicting_translations(spark, tmp_path):
    rows = [("1", "artes"), ("1", "artes"), ("2", "novo"), ("3", "toys"), ("4", "Artes"), ("5", None)]
    products = spark.createDataFrame(rows, "product_id string, product_category_name string")
    table = spark.createDataFrame(
        [("artes", "arts"), ("novo", "new"), ("novo", "new"), ("brinquedos", "toys"), ("vazio", None)],
        "product_category_name string, product_category_name_english string",
    )
    found = merged_translations(products, table)
    by_name = {r.product_category_name: tuple(r)[1:] for r in found.collect()}
    assert by_name["artes"] == ("art", "arts", "art", "conflict", 1)
    assert by_name["novo"] == (None, "new", "new", "table", 1)
    assert by_name["brinquedos"] == ("toys", "toys", "toys", "agreed", 0)
    assert by_name["toys"][3:] == ("english", 1) and by_name["Artes"][3:] == ("missing", 1) and by_name["vazio"][3:] == ("missing", 0)
    translate_products(products, found, str(tmp_path / "out"))
    written = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(written, key=str) == sorted([("1", "art"), ("1", "art"), ("2", "new"), ("3", "toys"), ("4", "Artes"), ("5", None)], key=str)


# Records damaged on purpose for this test.
DAMAGED = (
    'id,at,n\n"a","2018-02-28 10:00:00",1\n"b","2018-02-30 10:00:00",2\n"c",NA\n"d",,3,"x"\n"e ""q"", f",,\n'
    '"g","2018-02-28",4\n"h",,x\n"i,"j",5\n"k","2018-01-01 00:00:00",6\n'
)


def test_damaged_records_are_set_aside_whole(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(DAMAGED)
    types = {"at": "timestamp_ntz", "n": "bigint"}
    found = read_damaged_csv(spark, str(tmp_path / "orders.csv"), types)
    good = {r.id: (r.at and str(r.at), r.n) for r in found.where("reason IS NULL").collect()}
    assert good.pop('e "q", f') == (None, None)
    assert good["a"] == ("2018-02-28 10:00:00", 1) and good["k"] == ("2018-01-01 00:00:00", 6)
    bad = {r.bad_record: (r.reason, r.id, r.n) for r in found.where("reason IS NOT NULL").collect()}
    lines = DAMAGED.split("\n")
    assert {lines[k]: (reason, None, None) for k, reason in ((2, "time"), (3, "fields"), (4, "fields"), (6, "time"), (7, "value"))}.items() <= bad.items()
    loaded = load_damaged_csv(spark, str(tmp_path / "orders.csv"), types, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert_rows_equal(loaded.collect(), found.drop("file").collect())
    assert spark.read.parquet(str(tmp_path / "bad")).first().file.endswith("orders.csv")


def test_profiles_add_up_over_files(spark, tmp_path):
    store, schema = str(tmp_path / "store"), "k string, v double, n int"
    files = {
        "m1": [("a", 1.5, None), ("a", float("nan"), None), ("b", 2.5, None)],
        "m2": [("b", 1.5, 4), (None, 9.0, 4), ("B", None, 7)],
        "m3": [],
        "m4": [("c", 0.1, 7)],
    }
    seen: list[tuple] = []
    for name, rows in files.items():
        seen += rows
        found = {r.column_name: r for r in profile_export(spark, store, name, spark.createDataFrame(rows, schema)).collect()}
        values = [v for _, v, _ in seen if v is not None and not math.isnan(v)]
        row = found["v"]
        assert (row.n_rows, row.total_rows, row.total_null) == (len(rows), len(seen), len(seen) - len(values))
        assert math.isclose(row.total_mean, statistics.mean(values)) and math.isclose(row.total_stddev, statistics.stdev(values))
        assert found["k"].total_mean is None and found["k"].total_stddev is None
    assert found["n"].n_new == 0 and found["k"].n_new == 1
    again = profile_export(spark, store, "m2", spark.createDataFrame([("z", 1.0, 1)], schema)).where("column_name = 'k'").first()
    assert (again.n_rows, again.n_null, again.n_new, again.total_rows) == (3, 1, 1, 6)
