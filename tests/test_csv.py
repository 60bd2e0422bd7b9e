"""CSV reading and writing on files the tests write themselves."""

from __future__ import annotations

import pytest

from souk.operators.rows import data_columns
from souk.sources.csv import read_csv, write_csv
from souk.sources.position import POSITION, dense_ordinal
from souk.sources.tables import read_table
from tests.conftest import assert_rows_equal


def test_missing_tokens_quotes_and_newlines(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('a,b,c\n1,NA,x\n2,,"he said ""hi""\nnext line"\n3,"",  sp  \n', encoding="utf-8")
    rows = read_csv(spark, str(path), types={"a": "bigint"}, multiline=True).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(1, None, "x"), (2, None, 'he said "hi"\nnext line'), (3, "", "  sp  ")]


def test_wrong_number_of_fields_fails(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b\n1,2\n3\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_csv(spark, str(path)).collect()


def test_value_that_does_not_fit_its_type_fails(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a\n1\nx\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_csv(spark, str(path), types={"a": "bigint"}).collect()


def test_row_label_is_left_out_of_data_columns(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("id,v\nr1,x\nr2,x\n", encoding="utf-8")
    df = read_csv(spark, str(path), label_first=True)
    assert data_columns(df) == ["v"]


def test_csv_position_numbers_records_in_file_order(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("v\n" + "".join(f'"line {i}\nmore"\n' for i in range(50)), encoding="utf-8")
    df = dense_ordinal(read_csv(spark, str(path), multiline=True, position=True), "n")
    got = {r.n: r.v for r in df.collect()}
    assert got == {i: f"line {i}\nmore" for i in range(50)}
    plain = tmp_path / "p.csv"
    plain.write_text("v\n" + "".join(f"{i}\n" for i in range(5000)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        df = read_csv(spark, str(plain), types={"v": "bigint"}, position=True)
        assert df.rdd.getNumPartitions() > 4
        assert all(r.v == r[POSITION].row for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_writer_refuses_a_path_holding_its_input(spark, tmp_path):
    src = tmp_path / "in"
    spark.createDataFrame([("a",)], "v string").write.parquet(str(src))
    df = spark.read.parquet(str(src))
    with pytest.raises(ValueError):
        write_csv(df, str(src))
    with pytest.raises(ValueError):
        write_csv(df, str(tmp_path))


def test_write_then_read_gives_same_rows(spark, tmp_path):
    rows = [("a", " lead", None), ("b", "", "x,y"), ("c", 'q"uote', "line\nbreak"), ("d", "Ótimo", "trail ")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), multiline=True, missing=())
    assert_rows_equal(back.collect(), rows)
