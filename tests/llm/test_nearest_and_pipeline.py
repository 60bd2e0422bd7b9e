"""Nearest neighbours against brute force, and the corpus pipeline end to end."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm import nearest
from souk.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(9)
    points = random.normal(size=(3000, 8)).astype(np.float32)
    points[::3] = points[0]  # a third of all vectors are equal
    rows = [(k, p.tolist(), "x") for k, p in enumerate(points)]
    odd = [(5000, None, None), (5100, [0.0] * 8, None), (5200, [None, *[1.0] * 7], None), (5300, [float("nan")] * 8, None)]
    odd += [(5400, [1.0], None), (None, [1.0] * 8, None)]
    vectors = spark.createDataFrame([*rows, *odd], SCHEMA)
    found: dict = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    exact = points.astype(float)
    for query, got in found.items():
        away = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(3000), away)) if k != query][:10]
        assert sorted(got) == list(range(1, 11))
        assert all(abs(score - away[k]) < 1e-9 for k, score in got.values())
        if query % 3 == 0:
            assert [got[k][0] for k in range(1, 11)] == best
        hits += len(set(best) & {k for k, _ in got.values()})
    assert hits >= 0.9 * 10 * len(found)


def test_few_lists_are_read_of_clustered_vectors(spark, monkeypatch):
    random = np.random.default_rng(12)
    monkeypatch.setattr(nearest, "LIST_SIZE", 25)
    monkeypatch.setattr(nearest, "BEAM", 16)
    points = random.normal(size=(80, 16))[random.integers(0, 80, 6000)] + 0.5 * random.normal(size=(6000, 16))
    vectors = spark.createDataFrame([(k, p.tolist(), None) for k, p in enumerate(points)], SCHEMA)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 6000, 50):
        away = ((points - points[query]) ** 2).sum(axis=1)
        hits += len({*np.argsort(away)[1:11]} & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 1200 and hits >= 0.9 * len(found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], None), (2, [0.0, 1.0], None), (2, [0.0, 1.0], None)], SCHEMA)
    assert {(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(few, few.where("vec_id = 1")).collect()} == {(1, 1, 2)}
    assert nearest_neighbours(few.limit(0), few).collect() == []


def test_repeated_rows_count_once(spark):
    vectors = spark.createDataFrame([(k, [float(k), 1.0], None) for k in range(40)], SCHEMA)
    often = vectors.crossJoin(spark.range(12)).drop("id")
    found = [nearest_neighbours(v, v.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect() for v in (vectors, often)]
    assert found[0] == found[1] and len(found[0]) == 40


def test_lists_that_no_query_reads(spark):
    far = [(k, [float(k % 2 * 1e6), float(k), 1.0], None) for k in range(1000)]
    vectors = spark.createDataFrame(far, SCHEMA)
    found = nearest_neighbours(vectors, vectors.where("vec_id = 500")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [498, 502, 496, 504, 494, 506, 492, 508, 490, 510]
    assert nearest_neighbours(vectors, vectors.limit(0)).collect() == []


def test_lone_vectors_and_small_groups_find_all_their_neighbours(spark):
    random = np.random.default_rng(11)
    points = random.normal(size=(3000, 8))
    lone, group = range(0, 3000, 150), range(1, 3000, 600)
    points[list(lone)] *= 1000  # each far from everything, so some are drawn as centroids
    points[list(group)] = 500 + random.normal(size=(len(group), 8)) / 1000
    vectors = spark.createDataFrame([(k, p.tolist(), None) for k, p in enumerate(points)], SCHEMA)
    asked = {*lone, *group}
    found: dict = {}
    for r in nearest_neighbours(vectors, vectors.where(F.col("vec_id").isin(asked))).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert {query: len(set(got)) for query, got in found.items()} == dict.fromkeys(asked, 10)
    assert all({*group} - {query} <= {*found[query]} for query in group)


def test_pipeline_stages_take_effect(spark, tmp_path):
    random = np.random.default_rng(10)
    words = [f"{a}{b}" for a in ("ta", "re", "mi", "so") for b in ("len", "dor", "fis", "gar", "nu", "pol")]
    texts = [" ".join(random.choice(words, 90)) + "." for _ in range(40)]
    # The token is made up for this test.
    texts[1] += " token = 0123456789abcdef0123"
    texts += [texts[0], None, "", "too short"]
    rows = [(k, text, "en", f"s{k % 2}", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        seen.append(docs.select("doc_id").collect())
        assert name == "token ids" or docs.columns == columns
        if name == "secret scans":
            assert [r.text for r in docs.where("text LIKE '%token%'").collect()][0].endswith("token = [secret]")
    assert {r.doc_id for r in seen[0]} == {*range(41)}
    assert {r.doc_id for r in seen[1]} == {*range(40)}
    assert len(seen[4]) == len(seen[3]) > 40
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen[4])
