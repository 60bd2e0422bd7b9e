"""Time zones, malformed input and safe publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souk.functions.temporal import micros_between, parse_timestamp
from souk.operators.stats import tukey_fences
from souk.plans import all_tables
from souk.sources.csv import read_csv


def test_durations_do_not_depend_on_the_session_zone(spark):
    # Clocks in this zone went from 00:00 to 01:00 on that day.
    times = spark.createDataFrame([("2017-10-14 23:30:00", "2017-10-15 00:30:00")], "a string, b string")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert times.select(micros_between(parse_timestamp("a"), parse_timestamp("b"))).first()[0] == 3_600_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text", ["2017", "2017-05", "2017-05-01", "2017-05-01T10:00:00+05:00", "2017-05-01 10:00:00\n"])
def test_only_full_timestamps_parse(spark, text):
    with pytest.raises(Exception, match="does not parse"):
        spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t")).collect()


@pytest.mark.parametrize("record", ["1,2", "1,2,3,4"])
def test_wrong_number_of_fields_fails_whichever_columns_are_used(spark, tmp_path, record):
    (tmp_path / "t.csv").write_text(f"a,b,c\n1,2,3\n{record}\n")
    table = read_csv(spark, str(tmp_path / "t.csv"))
    for use in (table.count, table.select("a").collect):
        with pytest.raises(Exception, match="(?i)malformed"):
            use()


def test_fences_of_a_column_without_values(spark):
    rows = tukey_fences(spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double"), ["a", "b"]).collect()
    assert [(r.column_name, r.q25, r.upper) for r in rows] == [("a", 1.5, 4.0), ("b", None, None)]


def test_publishing_refuses_its_input_and_completes_unfinished_tables(spark, tmp_path):
    out = str(tmp_path / "out")
    spark.range(5).write.parquet(f"{out}/numbers")
    with pytest.raises(ValueError, match="refusing"):
        all_tables.publish(spark, spark.read.parquet(f"{out}/numbers").where("id > 2"), out, "numbers")
    (tmp_path / "out/numbers/_SUCCESS").unlink()
    all_tables.publish(spark, spark.range(9), out, "numbers")
    assert spark.read.parquet(f"{out}/numbers").agg(F.count("*")).first()[0] == 9
    assert len(list((tmp_path / "out/_incomplete").iterdir())) == 1
