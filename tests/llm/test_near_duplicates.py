"""Near-duplicate components against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from souk.llm import near_duplicates as near_duplicates_module
from souk.llm.components import connected_components
from souk.llm.id_filter import part_by_ids
from souk.llm.near_duplicates import _cross_links, near_duplicates, shingle_hashes, without_near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def _families() -> list[tuple]:
    """Documents in groups of edited copies, some of them linked only by way of others."""
    pick = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(12):
        text = pick.choices(words, k=60)
        for _ in range(pick.choice([1, 2, 9])):
            rows.append(" ".join(text))
            text = [*text]
            text[pick.randrange(60)] = pick.choice(words)
    pick.shuffle(rows)
    odd = [(900, None, None), (901, "", "x"), (902, " \n\t", None), (903, "One", None), (904, "ONE ", None), (905, "Ünë", None)]
    return [*((k + 1, text, "x") for k, text in enumerate(rows)), *odd, (1, rows[0], "x"), (None, rows[0], None)]


def _shingles(text: str | None, words: int) -> set:
    lower = (text or "").translate({65 + k: 97 + k for k in range(26)})
    found = [w for w in lower.replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def _expected(rows: list[tuple], words: int) -> dict[int, int]:
    sets = {doc_id: _shingles(text, words) for doc_id, text, _ in rows if doc_id is not None}
    component = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return component


def test_components_match_all_pairs(spark):
    rows = _families()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    expected = _expected(rows, 2)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.n_shingles for r in found if r.doc_id in (900, 901, 902)} == {0}
    assert {r.component_id for r in found if r.doc_id in (903, 904)} == {903}


def test_one_document_of_each_group_stays(spark):
    rows = _families()
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    expected = sorted({c for c in _expected(rows, 5).values()})
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == expected


def test_texts_without_copies_are_not_moved(spark):
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(20)), None) for k in range(200)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([*rows, (200, *rows[0][1:])], 4), SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = without_near_duplicates(docs).select("doc_id", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    before = dict(docs.select("doc_id", F.spark_partition_id()).collect())
    assert {doc_id for doc_id, _ in kept} == set(range(200))
    assert sum(before[doc_id] == part for doc_id, part in kept) >= 190


def test_rows_are_parted_by_ids(spark):
    rows = spark.range(-5000, 45000).select(F.col("id").alias("doc_id"), F.lit(1).alias("page"))
    rows = rows.union(spark.createDataFrame([(None, 2)], "doc_id long, page int"))
    ids = rows.where("doc_id % 7 = 0").select("doc_id")
    maybe, others = part_by_ids(rows, ids)
    assert maybe.columns == others.columns == rows.columns
    assert others.where("doc_id % 7 = 0").isEmpty()
    assert ids.count() <= maybe.count() < 1.05 * ids.count()
    assert maybe.count() + others.count() == rows.count()
    assert part_by_ids(rows, ids.limit(0))[0].isEmpty()


def test_pages_of_one_template(spark, monkeypatch):
    pick = random.Random(6)
    template = [f"t{k}" for k in range(90)]
    rows = []
    for k in range(0, 80, 2):
        own = [f"o{k}-{j}" for j in range(pick.choice([12, 22, 30]))]
        rows.append((k, " ".join(template + own), None))
        own[pick.randrange(len(own))] = "edited"
        rows.append((k + 1, " ".join(template + own), None))
    parted = []
    whole = near_duplicates_module._parted
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates_module, "_parted", lambda *a: parted.append(whole(*a)) or parted[-1])
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == _expected(rows, 2)
    assert len(parted) == 1


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_blocks_find_links_between_components_only():
    near, far = [np.arange(100), np.arange(5, 105)], [np.arange(200, 300)]
    rows = pd.DataFrame({"shingles": near + far, "component": [1, 2, 3], "block": [0, 0, 0], "low": 0, "high": 0})
    assert _cross_links(rows, 80).to_numpy().tolist() == [[1, 2]]


def test_shingles_ignore_case_and_spacing():
    assert (shingle_hashes("A b\n c", 2) == shingle_hashes("a B c ", 2)).all()
    assert len(shingle_hashes("one two", 5)) == 1
    assert len(shingle_hashes("x " * 50_000, 5)) == 1


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(90, 80), (7, 7), (None, 3)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{k: 1 for k in range(2, 61)}, 90: 80}
