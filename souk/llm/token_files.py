"""Token ids of a corpus in compressed files that can be read one block at a time.

A file holds its vocabulary's end id and then blocks. Each block is a header of
five numbers (ids, documents, bytes of the document table, bytes of the coded
ids, checksum of both), the documents that end in the block with the number of
ids up to each end, and the ids as `id_coder` compresses them. A long document
runs on over several blocks. All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souk.llm.id_coder import BLOCK_IDS, compress, decompress

MAGIC = b"TOKENIDS"
HEADER = struct.Struct("<5I")
# Parts of texts whose ids a worker remembers, some 150 MB. Beyond that it keeps the first half, in which frequent ones are.
REMEMBERED_PARTS = 800_000
# Parts encoded in one call, and texts joined before they are written.
PARTS_AT_A_TIME, TEXTS_AT_A_TIME = 4_096, 256
# Bytes of ids returned at a time when files are read.
BYTES_AT_A_TIME = 8 << 20
# A NULL doc_id as it stands in a file.
NO_ID = -(2**63)

# White space on both sides of a space belongs together; any other space starts a token.
_RUN = re.compile(r"\s \s")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


class IdEncoder:
    """Ids of texts as little-endian 32-bit numbers. Each part between two spaces is encoded once and remembered."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # in a text they are ordinary characters
        self.known: dict[str, bytes] = {}
        self.edged: set[str] = set()  # parts that are empty, start with white space or hold a space
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts[[number for token, number in self.tokenizer.get_vocab().items() if token.startswith(space)]] = True

    def _encode(self, parts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(parts), PARTS_AT_A_TIME):
            for found in self.tokenizer.encode_batch_fast(parts[start : start + PARTS_AT_A_TIME], add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self.known = dict(islice(self.known.items(), REMEMBERED_PARTS // 2))
        self._learn(split)
        for k, parts in enumerate(split):
            if not self.edged.isdisjoint(parts) and _RUN.search(texts[k]):
                split[k] = _BETWEEN.split(texts[k])
                self._learn([split[k]])
        firsts = self._encode([parts[0] for parts in split])
        return [b"".join([first, *map(self.known.__getitem__, parts[1:])]) for first, parts in zip(firsts, split, strict=True)]

    def _learn(self, split: list[list[str]]) -> None:
        new = set(chain.from_iterable(parts[1:] for parts in split)).difference(self.known)
        edged = [part for part in new if not part or part[0].isspace() or " " in part]
        self.edged.update(edged)
        self.known.update(zip(edged, self._encode([f" {part}" for part in edged]), strict=True))
        plain = list(new.difference(edged))
        for start in range(0, len(plain), PARTS_AT_A_TIME):
            # Encoded as one text; only the first token of a part has a space.
            some = plain[start : start + PARTS_AT_A_TIME]
            (ids,) = self._encode([" " + " ".join(some)])
            first = 4 * np.flatnonzero(self.starts[np.frombuffer(ids, "<u4")])
            ends = [*first[1:].tolist(), len(ids)]
            self.known.update((part, ids[a:b]) for part, a, b in zip(some, first.tolist(), ends, strict=True))


_encoders: dict[int, IdEncoder] = {}


def encoder_for(tokenizer: Broadcast) -> IdEncoder:
    """The encoder for a tokenizer, built once in each Python worker."""
    key = hash(tokenizer.value)
    if key not in _encoders:
        _encoders[key] = IdEncoder(tokenizer.value)
    return _encoders[key]


def _open(path: str, how: str):
    """A file of the shared folder, which can lie on any file system that Arrow knows."""
    if "://" in path and not path.startswith("file:"):
        system, place = fs.FileSystem.from_uri(path)
    else:
        system, place = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if how == "read":
        return system.open_input_stream(place)
    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(place)


class BlockWriter:
    """Writes documents one after another, a block whenever enough ids have come together."""

    def __init__(self, out, end_id: int) -> None:
        self.out, self.end = out, np.array([end_id], "<u4").tobytes()
        self.waiting, self.ids = bytearray(), 0
        self.docs: list[tuple[int, int]] = []
        out.write(MAGIC + self.end)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting += ids + self.end
        self.docs.append((NO_ID if doc_id is None else doc_id, len(self.waiting) // 4))
        while len(self.waiting) >= 4 * BLOCK_IDS:
            self._write(BLOCK_IDS)

    def _write(self, count: int) -> None:
        inside = [doc for doc in self.docs if doc[1] <= count]
        self.docs = [(doc_id, end - count) for doc_id, end in self.docs[len(inside) :]]
        table = np.array([d for d, _ in inside], "<i8").tobytes() + np.array([e for _, e in inside], "<u4").tobytes()
        coded = compress(np.frombuffer(self.waiting[: 4 * count], "<u4").astype(np.int64))
        del self.waiting[: 4 * count]
        self.out.write(HEADER.pack(count, len(inside), len(table), len(coded), zlib.crc32(coded, zlib.crc32(table))))
        self.out.write(table + coded)
        self.ids += count

    def finish(self) -> None:
        if self.waiting:
            self._write(len(self.waiting) // 4)


def read_blocks(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's documents, the ends of their ids in it, and all its ids."""
    if source.read(len(MAGIC) + 4)[: len(MAGIC)] != MAGIC:
        raise ValueError("not a file of token ids")
    while header := source.read(HEADER.size):
        count, docs, table_bytes, coded_bytes, check = HEADER.unpack(header)
        table, coded = source.read(table_bytes), source.read(coded_bytes)
        if zlib.crc32(coded, zlib.crc32(table)) != check:
            raise ValueError("a block of token ids is damaged")
        yield np.frombuffer(table, "<i8", docs), np.frombuffer(table, "<u4", docs, 8 * docs), decompress(coded, count)


def write_token_files(docs: DataFrame, folder: str, tokenizer: Broadcast, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``doc_id``.

    ``tokenizer`` holds a tokenizer's JSON. Documents are dealt over tasks by
    ranges of ``doc_id``; each task writes one file under ``folder``, which must be
    shared, and ``folder/index`` lists the files in order. A file that a lost task
    left behind is in no index. A NULL text has only its end id. A NULL ``doc_id``
    comes first, and rows that share one come in the order of their texts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(tokenizer), TaskContext.get().partitionId()
        path, writer, rows = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}.ids", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                some = batch.slice(start, TEXTS_AT_A_TIME)
                writer = writer or BlockWriter(_open(path, "write"), end_id)
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode([t or "" for t in some["text"].to_pylist()]), strict=True):
                    writer.add(doc_id, ids)
                rows += some.num_rows
        if writer:
            writer.finish()
            writer.out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [rows], "ids": [writer.ids]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    placed.mapInArrow(write, "part long, path string, documents long, ids long").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document under ``folder``.

    ``ids`` are little-endian 32-bit numbers. Each file is read by a task of its
    own, a block at a time; a damaged block fails the read.
    """
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = index.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["first"].to_pylist(), strict=True):
                with _open(path, "read") as source:
                    yield from _documents(source, start)

    return files.repartition(max(1, index.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(source, start: int) -> Iterator[pa.RecordBatch]:
    begun = b""
    out: list[tuple] = []
    size = 0
    for docs, ends, ids in read_blocks(source):
        data, last = ids.astype("<u4").tobytes(), 0
        for doc_id, end in zip(docs.tolist(), ends.tolist(), strict=True):
            found = begun + data[4 * last : 4 * end]
            out.append((None if doc_id == NO_ID else doc_id, start, found))
            start += len(found) // 4
            size += len(found)
            begun, last = b"", end
            if size >= BYTES_AT_A_TIME:
                yield _batch(out)
                out, size = [], 0
        begun += data[4 * last :]
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_pydict({n: pa.array(c, t) for (n, t), c in zip(types.items(), zip(*rows, strict=True), strict=True)})
