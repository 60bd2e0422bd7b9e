"""Language, quality rules and quality scores on small corpora with held-out rows."""

from __future__ import annotations

import random
from collections import Counter

from souk.llm import language, quality_rules
from souk.llm.language import identify_languages, learn_profiles
from souk.llm.line_counts import count_lines
from souk.llm.quality_model import fit_quality_model, score_documents, with_statistics
from souk.llm.quality_rules import fit_line_model, good_documents, judge_documents

WORDS = {
    "en": "the and with that from this which have were their would there about could other into than them".split(),
    "de": "der und mit dass von diese welche haben waren ihre würde dort über könnte andere hinein als ihnen".split(),
}
SCHEMA = "doc_id long, text string, lang string, kept string, score string"


def _prose(pick: random.Random, lang: str, size: int = 80) -> str:
    return " ".join(pick.choices(WORDS[lang], k=size)) + "."


def _junk(pick: random.Random) -> str:
    return " | ".join(w.upper() + "!!" for w in pick.choices(WORDS["en"], k=80))


def test_languages_of_held_out_texts(spark):
    pick = random.Random(1)
    rows = [(k, _prose(pick, lang), lang, None, None) for k, lang in enumerate(["en", "de"] * 20)]
    odd = [(100, None, "en", "x", "x"), (101, "123 !?", None, None, None), (102, "日本語", None, None, None)]
    docs = spark.createDataFrame([*rows, rows[0], *odd], SCHEMA)
    found = identify_languages(docs, learn_profiles(docs.where("doc_id < 20")), "doc_id").collect()
    assert len(found) == len(rows) + 4
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[doc_id].lang_pred == lang for doc_id, _, lang, *_ in rows)
    assert by_id[100].lang_pred == by_id[101].lang_pred == "und"
    assert by_id[102].lang_pred == "de" and by_id[102].score == 0  # all equally far: first by name
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_languages(docs, learn_profiles(docs.limit(0)), "doc_id").collect()} == {"und"}


def test_rare_languages_are_learned_beside_common_ones(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCS", 20)
    pick = random.Random(4)
    rows = [(k, _prose(pick, "en"), "en", None, None) for k in range(3000)]
    rows += [(k, _prose(pick, "de"), "de", None, None) for k in range(3000, 3003)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = identify_languages(docs.where("doc_id >= 2990"), learn_profiles(docs), "doc_id").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {k: "en" if k < 3000 else "de" for k in range(2990, 3003)}


def _repeated(words: list[str]) -> int:
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {k + d for k in range(len(words) - 2) for d in range(3) if runs[tuple(words[k : k + 3])] > 1}
    return len(inside)


def test_counts_match_their_definitions():
    pick = random.Random(2)
    for _ in range(300):
        text = "".join(pick.choices(["a", "b", "é ", " ", "\n", "\n", "a b a\n", "#", "\x0b", "|x ", "\x1c", "\xa0"], k=pick.randrange(40)))
        words = [w for w in text.translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w]
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        counts = count_lines(text)
        assert counts.words.sum() == len(words)
        assert counts.word_chars == sum(map(len, words))
        assert counts.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert counts.duplicate.sum() == len(lines) - len(set(lines))
        assert counts.repeated.sum() == _repeated(words)


def _labelled(spark, size: int = 60):
    pick = random.Random(3)
    good = [k % 3 > 0 for k in range(size)]
    texts = [_prose(pick, "en") + "\n" + _prose(pick, "en") if g else "Plain start.\n" + _junk(pick) for g in good]
    docs = spark.createDataFrame([(k, text, "en", "x", "x") for k, text in enumerate(texts)], SCHEMA)
    return docs, spark.createDataFrame([(k, int(g)) for k, g in enumerate(good)] + [(None, 1), (0, None)], "doc_id long, quality int"), good


def test_junk_lines_are_rejected(spark):
    docs, labels, good = _labelled(spark)
    model = fit_line_model(docs, labels.where("doc_id < 40"))
    judged = {r.doc_id: r for r in judge_documents(docs, model).collect()}
    assert all(judged[k].content_share > 0.9 if g else judged[k].content_share < 0.5 for k, g in enumerate(good))
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "short", None, None, None), (None, "a b c " * 60, None, "x", None)], SCHEMA)
    assert [r.base_failed for r in judge_documents(odd, model).collect()] == [True] * 3
    kept = good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in judged.items() if r.kept}


def test_very_long_documents_fit_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "TRAINING_LINES", 2000)
    docs, labels, good = _labelled(spark)
    line = _junk(random.Random(5)) + "\n"
    long = spark.createDataFrame([(1000, line * 30_000, "en", "x", "x")], SCHEMA)
    sizes = []
    fit = quality_rules._fit
    monkeypatch.setattr(quality_rules, "_fit", lambda lines, quality: sizes.extend(map(len, lines)) or fit(lines, quality))
    model = fit_line_model(docs.union(long), labels.union(spark.createDataFrame([(1000, 0)], labels.schema)))
    assert len(sizes) > len(good) and sum(sizes) <= 2000 and max(sizes) == quality_rules.STRETCH
    judged = {r.doc_id: r.content_share for r in judge_documents(docs, model).collect()}
    assert all((judged[k] > 0.5) == g for k, g in enumerate(good))


def test_no_labels_keep_all_that_pass_the_counts(spark):
    docs, labels, _ = _labelled(spark, 6)
    assert fit_line_model(docs, labels.limit(0)) is None
    assert all(r.kept != r.base_failed for r in judge_documents(docs, None).collect())


def test_quality_scores_of_held_out_texts(spark):
    docs, labels, good = _labelled(spark)
    described = with_statistics(docs.union(spark.createDataFrame([(900, None, None, None, None)], SCHEMA)), "doc_id")
    learned = described.join(labels.where("quality IS NOT NULL"), "doc_id").where("doc_id < 40")
    scores = {r.doc_id: r.score for r in score_documents(described, fit_quality_model(learned), "doc_id").collect()}
    assert all((scores[k] >= 0.5) == g for k, g in enumerate(good))
    assert all(0 <= s <= 1 for s in scores.values()) and 900 in scores
    assert fit_quality_model(learned.limit(0)) is None
    assert {r.score for r in score_documents(described, None, "doc_id").collect()} == {0.5}
