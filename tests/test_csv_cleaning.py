"""Column types found in CSV files, and cleaning jobs from CSV to CSV."""

from __future__ import annotations

import pytest

from souk.plans.all_tables import clean_csv_exports, cleaning_jobs
from souk.sources.csv import read_csv, read_csv_inferred, write_csv
from souk.sources.tables import MARKETPLACE_SCHEMAS, MARKETPLACE_TABLES, read_table
from tests.conftest import assert_rows_equal, table_roots


def test_every_value_bears_on_the_type(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    rows = ["1,1,1,7,NA,01 "] * 500 + ["-2,99999999999999999999,x,NA,,1"]
    path.write_text("\n".join(["whole,large,text,gap,none,padded", *rows]) + "\n")
    df = read_csv_inferred(spark, str(path))
    assert [t for _, t in df.dtypes] == ["bigint", "double", "string", "bigint", "bigint", "string"]
    assert df.count() == 501
    assert df.where("whole = -2").first()[:4] == (-2, 1e20, "x", None)
    assert df.where("whole = 1").first().padded == "01 "


def test_short_record_fails(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_inferred(spark, str(path)).count()


def test_cleaned_files_hold_the_cleaned_rows(spark, tmp_path):
    root = table_roots()[0]
    for name in MARKETPLACE_TABLES:
        write_csv(read_table(spark, root, name).coalesce(1), str(tmp_path / "raw" / name))
    # Small splits: several tasks read each file, and "first" still means first in the file.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        profile = clean_csv_exports(spark, str(tmp_path / "raw"), str(tmp_path / "clean")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    jobs = cleaning_jobs(spark, root)
    for name in ("payments", "merchants", "products"):
        written = read_csv(spark, str(tmp_path / "clean" / name), dict(MARKETPLACE_SCHEMAS[name]), missing=())
        assert_rows_equal(written.collect(), jobs[name]().collect())
    found = {(r.table_name, r.column_name): r[2:] for r in profile}
    for name in ("purchases", "reviews"):
        cleaned = jobs[name]().toPandas()
        for column in cleaned:
            values = cleaned[column]
            assert found[name, column] == (len(cleaned), values.count(), values.nunique()), (name, column)


def test_output_over_an_input_is_refused(spark, tmp_path):
    root = table_roots()[0]
    for name in MARKETPLACE_TABLES:
        write_csv(read_table(spark, root, name).limit(5).coalesce(1), str(tmp_path / name))
    with pytest.raises(ValueError, match="refusing"):
        clean_csv_exports(spark, str(tmp_path), str(tmp_path))
