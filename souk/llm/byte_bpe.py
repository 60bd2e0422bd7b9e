"""Byte-level BPE: token ids and offsets of texts, and texts from ids."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from souk.llm.batches import map_batches

# How text is split before merging, as the rank files expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Space-separated parts whose tokens a worker remembers before it starts afresh, some 200 MB with offsets.
REMEMBERED_PARTS = 200_000
# Parts encoded in one call, which bounds what the tokenizer returns at once.
PARTS_AT_A_TIME = 4_096


def _byte_characters() -> list[str]:
    """The visible character that stands for each byte in a vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_lines: bytes) -> None:
        character = _byte_characters()
        byte_of = {c: b for b, c in enumerate(character)}
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        shown = {token: "".join(character[b] for b in token) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            halves = [(token[:k], token[k:]) for k in range(1, len(token))]
            merges += [(shown[a], shown[b]) for a, b in halves if a in ranks and b in ranks]
        vocabulary = {shown[token]: rank for token, rank in ranks.items()}
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.bytes_of = {rank: bytes(byte_of[c] for c in token) for token, rank in vocabulary.items()}
        self.decimal = {rank: str(rank) for rank in self.bytes_of}
        self.parts: dict[str, tuple] = {}
        self.with_offsets = False

    def encode(self, texts: list[str], offsets: bool = True) -> list[tuple[list[int], Iterable[tuple[int, int]] | None]]:
        """Ids and, if asked for, character offsets of each text; a token inside a character has that character's offsets.

        A single space between two visible characters always starts a token,
        so the parts between such spaces are encoded once each and remembered.
        """
        split = [text.split(" ") for text in texts]
        if len(self.parts) > REMEMBERED_PARTS or offsets > self.with_offsets:
            self.parts.clear()
            self.with_offsets = offsets
        run = self.tokenizer.encode_batch if offsets else self.tokenizer.encode_batch_fast
        new = list({part for parts in split for part in parts[1:]} - self.parts.keys())
        for start in range(0, len(new), PARTS_AT_A_TIME):
            some = new[start : start + PARTS_AT_A_TIME]
            for part, found in zip(some, run([f" {p}" for p in some], add_special_tokens=False), strict=True):
                alone = part and not part[0].isspace() and not part[-1].isspace()
                spans = array("i", chain.from_iterable(found.offsets)) if offsets else None
                self.parts[part] = (array("i", found.ids), spans) if alone else None
        out = []
        for text, parts in zip(texts, split, strict=True):
            rest = [self.parts[part] for part in parts[1:]]
            if None in rest or not parts[0] or parts[0][-1].isspace():
                whole = self.tokenizer.encode(text, add_special_tokens=False)
                out.append((whole.ids, whole.offsets if offsets else None))
                continue
            first = self.tokenizer.encode(parts[0], add_special_tokens=False)
            ids = list(chain(first.ids, *[ids for ids, _ in rest]))
            out.append((ids, _Offsets(parts, first.offsets, rest) if offsets else None))
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of a sequence of ids. They are joined before anything reads them as
        text, so a character split over tokens comes back whole."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


class _Offsets:
    """Offsets of a text put together from its parts, worked out only if they are read."""

    def __init__(self, parts: list[str], first: list, rest: list) -> None:
        self.parts, self.first, self.rest = parts, first, rest

    def __iter__(self):
        yield from self.first
        start = len(self.parts[0])
        for part, (_, spans) in zip(self.parts[1:], self.rest, strict=True):
            for a, b in zip(spans[::2], spans[1::2], strict=True):
                yield start + a, start + b
            start += len(part) + 1


_codecs: dict[int, ByteBpe] = {}


def rank_table(spark: SparkSession, path: str) -> Broadcast:
    """A rank file of the driver's machine for all tasks; such files hold a megabyte or so."""
    with open(path, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def codec(ranks: Broadcast) -> ByteBpe:
    """The encoder for ``ranks``, built once in each Python worker."""
    key = hash(ranks.value)
    if key not in _codecs:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        _codecs[key] = ByteBpe(ranks.value)
    return _codecs[key]


def encode_documents(docs: DataFrame, ranks: Broadcast, *keep: str) -> DataFrame:
    """``keep`` columns, then ``ids`` and the ``starts`` and ``ends`` of each token in characters.

    A NULL or empty text has no tokens.
    """

    def run(batch: pa.RecordBatch) -> dict:
        found = codec(ranks).encode([text or "" for text in batch["text"].to_pylist()])
        spans = [np.fromiter(chain.from_iterable(offsets), np.int32).reshape(-1, 2) for _, offsets in found]
        return {
            **{c: batch[c] for c in keep},
            "ids": pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
            "starts": pa.array([s[:, 0] for s in spans], pa.list_(pa.int32())),
            "ends": pa.array([s[:, 1] for s in spans], pa.list_(pa.int32())),
        }

    types = dict(docs.dtypes)
    columns = [*(f"`{c}` {types[c]}" for c in keep), "ids array<int>", "starts array<int>", "ends array<int>"]
    return map_batches(docs.select(*keep, "text"), run, ", ".join(columns))


def decode_documents(encoded: DataFrame, ranks: Broadcast, *keep: str) -> DataFrame:
    """``keep`` columns and the ``text`` of each row of ``ids``; bytes that are no text become U+FFFD."""

    def run(batch: pa.RecordBatch) -> dict:
        decode = codec(ranks).decode
        texts = [decode(ids or []).decode("utf-8", "replace") for ids in batch["ids"].to_pylist()]
        return {**{c: batch[c] for c in keep}, "text": pa.array(texts, pa.string())}

    types = dict(encoded.dtypes)
    return map_batches(encoded.select(*keep, "ids"), run, ", ".join([*(f"`{c}` {types[c]}" for c in keep), "text string"]))


def token_digests(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text, encoded and decoded in one pass.

    The first digest is of the decimal ids joined by commas, the second of the
    bytes that the ids decode to. A NULL text counts as empty.
    """

    def run(batch: pa.RecordBatch) -> dict:
        bpe = codec(ranks)
        out = {"doc_id": batch["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for ids, _ in bpe.encode([text or "" for text in batch["text"].to_pylist()], offsets=False):
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(",".join(map(bpe.decimal.__getitem__, ids)).encode()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(bpe.decode(ids)).hexdigest())
        return out

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select("doc_id", "text"), run, schema)
