"""CSV records with line breaks in quoted fields, read in many splits."""

from __future__ import annotations

import pytest

from souk.sources.csv import read_csv
from souk.sources.position import POSITION

# Made up for the test: line breaks, quotes, commas and stray quotes wherever a split may fall.
TEXTS = ("plain", 'a "quoted" word', "two\nlines, one comma", '"\n"\n\n"', "x" * 700 + "\n" + "y" * 2500 + "\n,end", "", None)


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def written(text: str | None) -> str:
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path, small_splits):
    path = tmp_path / "t.csv"
    texts = [TEXTS[i * i % 7] for i in range(300)]
    path.write_text("n,text,size\n" + "".join(f'{i},{written(t)},5" pipe\n' for i, t in enumerate(texts)), encoding="utf-8", newline="")
    df = read_csv(spark, str(path), {"n": "bigint"}, multiline=True, position=True)
    sizes = [len(rows) for rows in df.rdd.glom().collect()]
    assert max(sizes) < 100
    rows = sorted(df.collect())
    assert [(r.n, r.text, r.size) for r in rows] == [(i, t, '5" pipe') for i, t in enumerate(texts)]
    assert all(r[POSITION].row == r.n for r in rows)


def test_windows_line_ends_and_blank_lines(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_bytes(b'a,b\r\n1,"x\r\ny"\r\n\r\n2,z\r\n')
    assert sorted(tuple(r) for r in read_csv(spark, str(path), multiline=True).collect()) == [("1", "x\r\ny"), ("2", "z")]


def test_damaged_record_or_other_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"x\ny"\n2\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "a.csv"), multiline=True).count()
    (tmp_path / "two").mkdir()
    (tmp_path / "two/a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two/b.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="differs"):
        read_csv(spark, str(tmp_path / "two"), multiline=True).collect()
