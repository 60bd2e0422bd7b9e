"""Phrases against counts of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from souk.llm import phrases
from souk.llm.phrases import count_prefixes, mine_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def _expected(rows: list[tuple], most: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = (text or "").translate({65 + k: 97 + k for k in range(26)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= 30}
        longer = Counter()
        for p, a in often.items():
            for part in {p[k : k + n] for n in range(2, len(p)) for k in range(len(p) - n + 1)}:
                longer[part] = max(longer[part], a)
        ranked = []
        for p, a in often.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def _rows() -> list[tuple]:
    pick = random.Random(6)
    words = ["the", "The", "sea", "of", "é", "É", "a-b", "x y", "rare"] + [f"w{k}" for k in range(12)]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]
    rows = []
    for k in range(120):
        text = "".join(w + pick.choice(gaps) for w in pick.choices(words, weights=[9, 3, 6, 6, 4, 2, 2, 2, 1, *[1] * 12], k=80))
        rows.append((k, text + "over and over and over", ("en", "de", None)[k % 3], "x", 1))
    return [*rows, rows[0], (900, None, "en", None, None), (901, "", "fr", None, None), (902, " ., \n", None, None, None), (903, "one", "fr", None, None)]


def test_phrases_match_counts_of_all_runs_of_words(spark):
    rows = _rows()
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA), most=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(rows, 40)


def test_crowded_leading_words_are_sorted_in_lots(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LOT", 5)
    rows = _rows()
    assert sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, SCHEMA), most=500).collect())) == _expected(rows, 500)


def test_no_frequent_phrases(spark):
    assert mine_phrases(spark.createDataFrame([(1, "a b", "en", None, None)], SCHEMA)).collect() == []
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_prefix_counts():
    keys = np.array([[1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 6, 0], [9, 2, 3, 4]])
    found = count_prefixes(keys, np.array([2, 1, 4, 1]), 3)
    assert sorted((tuple(keys[row, 1 : words + 1]), n) for row, words, n in found) == [((2, 3), 3), ((2, 6), 4)]
