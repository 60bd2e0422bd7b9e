"""Tokens, secrets, page texts, quotations and the source mix on small rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import tiktoken

from souk.llm.byte_bpe import SPLIT, ByteBpe, decode_documents, encode_documents, rank_table, token_digests
from souk.llm.mixing import mix_sources, mixed_documents
from souk.llm.quotations import link_quotations

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _reference() -> tiktoken.Encoding:
    with open(RANK_FILE, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_token_ids_match_another_encoder():
    pick, reference = random.Random(6), _reference()
    with open(RANK_FILE, "rb") as lines:
        bpe = ByteBpe(lines.read())
    parts = ["the ", "aab", " = ", "é", "\n ", "  ", "01", "日本", "👍🏽", "'s ", "\xa0", "　x", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(3000)]
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        for offsets in (True, False):
            for text, (ids, spans) in zip(batch, bpe.encode(batch, offsets), strict=True):
                assert ids == reference.encode_ordinary(text)
                assert bpe.decode(ids) == text.encode()
                if offsets and text:
                    spans = list(spans)
                    assert len(spans) == len(ids) and spans[-1][1] == len(text)


def test_documents_survive_encoding_and_decoding(spark):
    texts = ["Plain words.", None, "", "split 👩‍👩‍👧 characters", "long " * 5000]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, ids string")
    ranks = rank_table(spark, RANK_FILE)
    encoded = encode_documents(docs, ranks, "doc_id")
    assert {r.doc_id: r.text for r in decode_documents(encoded, ranks, "doc_id").collect()} == {k: t or "" for k, t in enumerate(texts)}
    digests = {r.doc_id: r for r in token_digests(docs, ranks).collect()}
    assert digests[3].decoded_sha256 == hashlib.sha256(texts[3].encode()).hexdigest()
    assert digests[1].n_tokens == 0 and digests[1].ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_conversations_from_quotes(spark):
    # Messages made up for this test.
    rows = [
        ("a", 1, "Ann", "Shall we meet?"),
        ("b", 2, "Ben", "Ann wrote:\n> Shall we  meet?\nYes."),
        ("c", 3, "Ann", "> > Shall we meet?\n> Yes.\nGood."),
        ("d", 3, "Eve", "> YES.\nFine by me."),
        ("e", 9, "Eve", "> never said\nWhat?"),
        ("f", 5, None, None),
        ("f", 6, "Eve", "again"),
        (None, 7, "Eve", "lost"),
        ("g", 8, "Eve", "Shall we meet?"),
    ]
    messages = spark.createDataFrame(rows, "message_id string, sent long, author string, text string")
    found = {r.message_id: r for r in link_quotations(messages).collect()}
    assert {k: (r.thread_id, r.depth, r.parent_id) for k, r in found.items()} == {
        "a": ("a", 0, None),
        "b": ("a", 1, "a"),
        "c": ("a", 2, "b"),
        "d": ("a", 2, "b"),
        "e": ("e", 0, None),
        "f": ("f", 0, None),
        "g": ("g", 0, None),
    }
    assert (found["b"].text, found["c"].text, found["c"].quote_levels) == ("Yes.", "Good.", 2)
    assert link_quotations(messages.limit(0)).collect() == []


def test_conversations_from_partial_quotes(spark):
    # Messages made up for this test.
    rows = [
        ("a", 1, "Ann", "Hello all,\n\nthe hall is free\non Monday.\n\nWho brings the chairs?\nWho cooks?\n\nBye"),
        ("b", 2, "Ben", "Hello all,\n\nI have a van.\n\nBye"),
        ("c", 3, "Eve", "Ann wrote:\n> the hall is free on\n> Monday.\nGood."),
        ("d", 4, "Dan", "> Who brings the chairs?\nI do.\n> Who cooks?\nNot me."),
        ("e", 5, "Eve", "> I have a van.\nGreat.\n\n> Who cooks?\nBen does."),
        ("f", 6, "Ann", "> > Who cooks?\n> Not me.\nPity."),
        ("g", 7, "Ann", "> Hello all,\n> words of a lost message\n> Bye\nWhat?"),
        ("h", 8, "Dan", "> lost\n> > I have a van.\nWhich?"),
    ]
    messages = spark.createDataFrame(rows, "message_id string, sent long, author string, text string")
    found = {r.message_id: (r.thread_id, r.parent_id) for r in link_quotations(messages).collect()}
    assert found == {
        "a": ("a", None),
        "b": ("b", None),
        "c": ("a", "a"),
        "d": ("a", "a"),
        "e": ("b", "b"),
        "f": ("a", "d"),
        "g": ("g", None),
        "h": ("b", "b"),
    }


def _targets(sizes: dict, share: float = 1.5) -> dict:
    """Shares by weight, with what is above twice a source's size dealt out again."""
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = {s for s in sizes if s not in full}
        part = {s: (total - sum(full.values())) * weight[s] / sum(weight[t] for t in rest) for s in rest}
        above = {s: 2.0 * sizes[s] for s in rest if part[s] > 2 * sizes[s] + 1e-9}
        if not above:
            return {**part, **full}
        full |= above


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(8)
    names = ["a", "b", "b", "b", "b", "c", "d", "é", None]
    rows = [(k, "w " * pick.randrange(60), pick.choice(names), 7) for k in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, "a", 1), (5, "x y", "b", 1), (5, "x y", "b", 1)], "doc_id long, text string, source string, copies int")
    found = mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in found:
        assert r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    expected = _targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6 * r.target
    assert all(abs(taken[s] - expected[s]) < 0.05 * expected[s] for s in sizes)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mix_sources(docs.limit(0)).collect() == []


def test_threads_of_any_length_find_their_start(spark):
    # Made-up messages: one chain of 70 replies, a fork from its middle, and many replies to one message.
    parent = {0: None} | {n: n - 1 for n in range(1, 71)} | {71: 30, 72: 71, 73: None} | {n: 73 for n in range(74, 120)}
    rows = [(n, n, "a", f"> message {up}\nmessage {n}" if up is not None else f"message {n}") for n, up in parent.items()]
    messages = spark.createDataFrame(rows, "message_id int, sent int, author string, text string")

    def walk(n: int, depth: int = 0) -> tuple:
        return (n, depth) if parent[n] is None else walk(parent[n], depth + 1)

    found = {r.message_id: (r.parent_id, (r.thread_id, r.depth)) for r in link_quotations(messages).collect()}
    assert found == {n: (up, walk(n)) for n, up in parent.items()}
