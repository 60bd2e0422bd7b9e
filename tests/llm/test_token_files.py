"""Compressed token ids: exact round trips, and files against the tokenizer itself."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souk.llm import queries, token_files
from souk.llm.id_coder import BLOCK_IDS, MOST_IDS, compress, decompress
from souk.llm.token_files import BlockWriter, IdEncoder, read_blocks, read_token_files, write_token_files

TEXTS = ["Hello there, world", "", None, " two  spaces ", "tab\tand\n\nlines \n x", "a b c " * 3000, "ünï côdé 漢字 \U0001f600 \x1c x", "<|endoftext|> it's", "same", "same"]


def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        return source.read()


@pytest.mark.parametrize("count", [0, 1, 2, 255, 512, 513, 70_001])
def test_blocks_come_back_exactly(count):
    random = np.random.default_rng(count)
    for ids in (random.integers(0, MOST_IDS, count), random.zipf(1.4, count) % MOST_IDS, np.full(count, MOST_IDS - 1), np.arange(count) % 7):
        assert (decompress(compress(ids), count) == ids).all()


def test_what_repeats_takes_little_room():
    random = np.random.default_rng(1)
    passage = random.integers(0, 50_000, 300)
    assert len(compress(np.tile(passage, 300))) < 300 * 300 / 4
    with pytest.raises(ValueError, match="below"):
        compress(np.array([MOST_IDS]))


def test_a_damaged_block_is_noticed():
    out = io.BytesIO()
    writer = BlockWriter(out, 2)
    writer.add(5, np.arange(BLOCK_IDS + 10, dtype="<u4").__mod__(1000).astype("<u4").tobytes())  # runs on into a second block
    writer.add(None, b"")
    writer.finish()
    blocks = list(read_blocks(io.BytesIO(out.getvalue())))
    assert [(len(docs), len(ids)) for docs, _, ids in blocks] == [(0, BLOCK_IDS), (2, 12)]
    data = bytearray(out.getvalue())
    data[-3] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(read_blocks(io.BytesIO(bytes(data))))


def test_parts_encode_like_whole_texts():
    plain = Tokenizer.from_str(tokenizer_json())
    plain.encode_special_tokens = True
    random = np.random.default_rng(3)
    pieces = [" ", " ", " ", "\n", "\t", "\x1c", "\u00a0", "a", "'s", "é", "1", "."]
    texts = [text or "" for text in TEXTS] + ["".join(random.choice(pieces, 12)) for _ in range(3000)]
    for text, ids in zip(texts, IdEncoder(tokenizer_json()).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_files_give_back_every_document_in_order(spark, tmp_path):
    rows = [(k * 37 % 101, TEXTS[k % len(TEXTS)], "x") for k in range(100)] + [(None, "no id", None), (7, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    write_token_files(docs, str(tmp_path / "files"), spark.sparkContext.broadcast(tokenizer_json()), 2)
    plain = Tokenizer.from_str(tokenizer_json())
    plain.encode_special_tokens = True
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        expected.append((doc_id, start, ids))
        start += len(ids) // 4
    found = sorted(((r.doc_id, r.start, bytes(r.ids)) for r in read_token_files(spark, str(tmp_path / "files")).collect()), key=lambda r: r[1])
    assert found == expected


def test_an_empty_table_and_the_query(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, str(tmp_path / "none"), spark.sparkContext.broadcast(tokenizer_json()), 2)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
    spark.createDataFrame([(3, "b c"), (1, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ids = [i for i in Tokenizer.from_str(tokenizer_json()).encode("b c").ids] + [2]
    check = [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ([2], ids)]
    assert [tuple(r) for r in queries.token_files(spark, str(tmp_path)).orderBy(F.col("start")).collect()] == [(1, 0, 1, check[0]), (3, 1, len(ids), check[1])]


def test_remembered_parts_are_forgotten_without_loss(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_PARTS", 2)
    encoder = IdEncoder(tokenizer_json())
    first = encoder.encode(["one two three four"])
    assert encoder.encode(["five six seven"]) and encoder.encode(["one two three four"]) == first
