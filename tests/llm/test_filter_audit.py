"""Filter interactions against filters that are really applied, in all orders."""

from __future__ import annotations

import re
from itertools import permutations

from souk.llm.filter_audit import count_failures, filter_interactions

DOCS = "doc_id long, text string, lang string, part int, quality string"
LABELS = "doc_id long, quality int, toxic int"


def _documents() -> list[tuple]:
    long = " ".join(f"word{k}" for k in range(250))
    texts = [long, long + " #", long.upper(), "short", "short |", "a b " * 150, "A B " * 150, "SHORT $", long, long, None, "", " \n", "x y"]
    rows = [(k + 1, text, ("en", "de", None)[k % 3], k, "x") for k, text in enumerate(texts * 2)]
    return [*rows, (None, long, "en", 0, None), (400, long + " é", "", 0, None)]


def _failures(rows: list[tuple]) -> list[tuple[str, set, int]]:
    first: dict = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(text or "", doc_id)
    out = []
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] != doc_id,
        }
        out.append((lang or "", {name for name, bad in fails.items() if bad}, doc_id))
    return out


def test_every_order_matches_filters_applied_in_turn(spark):
    rows = _documents()
    labels = [(k, k % 2, k % 3 == 0) for k in range(1, 20)] + [(1, None, None), (2, 1, 0)]
    good, toxic = {2, *range(1, 20, 2)}, set(range(3, 20, 3))
    docs = spark.createDataFrame(rows, DOCS)
    found = filter_interactions(count_failures(docs, spark.createDataFrame([(a, b, int(c or 0)) for a, b, c in labels], LABELS)), "ABCDE")
    expected, shares = {}, {}
    documents = _failures(rows)
    for part in {part for part, _, _ in documents}:
        own = [(fails, doc_id) for p, fails, doc_id in documents if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in fails for fails, _ in own) - len(gone),
                    sum(fails == {name} for fails, _ in own),
                    sum(doc_id in good for _, doc_id in gone),
                    sum(doc_id in toxic for _, doc_id in gone),
                )
    got = found.collect()
    assert len(got) == len(expected) == 3 * 600
    for row in got:
        assert tuple(row[3:9]) == expected[tuple(row[:3])]
        assert row.shapley == shares[row.part, row.filter_order[row.step - 1]]


def test_no_documents(spark):
    assert filter_interactions(count_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)), "ABCDE").collect() == []
