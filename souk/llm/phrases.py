"""Phrases whose words occur together more often than their parts suggest, for each language.

Every place in the corpus starts a suffix. Suffixes are routed by their leading
words, so that a phrase's occurrences meet in one task, and sorted there by
multikey quicksort: it splits them by one word at a time into smaller, equal and
larger ones, and the size of an equal part is the count of the phrase so far.

Few suffixes are worth routing. A phrase is frequent only if each of its words
and each pair of neighbours is, so both are counted first. Bit tables of bounded
size tell the tasks which are frequent. Such a table can take a rare word for a
frequent one, which costs some work but changes no count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.batches import written
from souk.llm.word_hashes import mix, word_hashes

# Bits of a table of frequent words or pairs: sixteen for each of them, at most 32 MB in all.
MOST_BITS = 28
# Characters of text looked at together, and different counts held at a time by a task.
TEXT_AT_A_TIME, COUNTS_AT_A_TIME = 2_000_000, 500_000
# Suffixes sorted together. Where more start with the same two words, they are sorted in several lots.
LOT = 100_000

_UPPER, _BREAKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?\n\x0b\x0c\r"
# Lower case, a line feed for everything that ends a piece of text, and spaces between words.
_PLAIN = bytes.maketrans(_UPPER + _BREAKS + b"\t", _UPPER.lower() + b"\n" * len(_BREAKS) + b" ")


def _plain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined and in plain form."""
    for batch in batches:
        waiting: dict[str, list[str]] = {}
        size = 0
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > TEXT_AT_A_TIME:
                yield from ((k, "\n".join(v).encode().translate(_PLAIN)) for k, v in waiting.items())
                waiting, size = {}, 0
        yield from ((k, "\n".join(v).encode().translate(_PLAIN)) for k, v in waiting.items())


def _counted(docs: DataFrame, phrases: Callable[[str, bytes], Iterator[bytes | None]]) -> DataFrame:
    """``lang, phrase, n`` summed over all texts, each task's own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for lang, text in _plain_texts(batches):
            counts.setdefault(lang, Counter()).update(phrases(lang, text))
            if sum(map(len, counts.values())) > COUNTS_AT_A_TIME:
                yield from map(_count_batch, counts, counts.values())
                counts = {}
        yield from map(_count_batch, counts, counts.values())

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _count_batch(lang: str, counts: Counter) -> pa.RecordBatch:
    phrase = pa.array(counts.keys(), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(counts), pa.string()), "phrase": phrase, "n": pa.array(counts.values(), pa.int64())})


class _Words:
    """Hashes of a text's words, apart for each language, and which of them stand together in a piece."""

    def __init__(self, lang: str, text: bytes) -> None:
        data = np.frombuffer(text, np.uint8)
        start, _, word = word_hashes(data, (data == 32) | (data == 10))
        name = np.frombuffer(lang.encode() + b"\0", np.uint8)
        self.hashes = mix(word + word_hashes(name, np.zeros(len(name), bool))[2])
        piece = np.cumsum(data == 10)[start]
        self.together = piece[1:] == piece[:-1]

    def pairs(self) -> np.ndarray:
        return mix(self.hashes[:-1] * np.uint64(3) + self.hashes[1:])


class _Table:
    """Bits set for the hashes of what is frequent."""

    def __init__(self, bits: int, words: Broadcast) -> None:
        self.bits, self.words = bits, words

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.bits)
        return (self.words.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_table(hashes: DataFrame) -> _Table:
    """A table of the column ``hash``. Its size follows from the number of rows, up to ``MOST_BITS``."""
    bits = min(MOST_BITS, max(16, (16 * hashes.count()).bit_length()))
    at = F.shiftrightunsigned("hash", 64 - bits)
    word = F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 AS int))"))
    rows = hashes.groupBy(F.shiftrightunsigned(at, 6).alias("at")).agg(word.alias("word")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[rows["at"].to_numpy()] = rows["word"].to_numpy().view(np.uint64)
    return _Table(bits, hashes.sparkSession.sparkContext.broadcast(table))


def _frequent_words(words: DataFrame) -> _Table:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True)
            grouped: dict[str, list[str]] = {}
            for lang, word in rows:
                grouped.setdefault(lang, []).append(word)
            for lang, some in grouped.items():
                yield pa.RecordBatch.from_pydict({"hash": _Words(lang, " ".join(some).encode()).hashes.view(np.int64)})

    return _bit_table(words.select("lang", "phrase").mapInArrow(run, "hash long"))


def _frequent_pairs(docs: DataFrame, words: _Table, least: int) -> _Table:
    """Pairs of neighbours that occur ``least`` times, counted by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counts() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "n": n})

        for lang, text in _plain_texts(batches):
            found = _Words(lang, text)
            often = words.holds(found.hashes)
            waiting.append(found.pairs()[often[1:] & often[:-1] & found.together])
            size += len(waiting[-1])
            if size > 4 * COUNTS_AT_A_TIME:
                yield counts()
                waiting, size = [], 0
        if size:
            yield counts()

    counted = docs.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return _bit_table(written(counted.where(F.col("n") >= least).select("hash"), "frequent-pairs"))


def _suffixes(docs: DataFrame, pairs: _Table, longest: int) -> DataFrame:
    """Suffixes that start with a frequent pair, cut after ``longest`` words or where neighbours are a rare pair."""

    def phrases(lang: str, text: bytes) -> Iterator[bytes]:
        found = _Words(lang, text)
        frequent = pairs.holds(found.pairs()) & found.together
        length = np.zeros(len(frequent), np.int64)
        for _ in range(longest - 1):  # one word longer than the suffix that starts with the next word
            length = np.where(frequent, np.minimum(np.append(length[1:], 0) + 1, longest - 1), 0)
        start = np.flatnonzero(length)
        words = text.split()
        return (b" ".join(words[k:end]) for k, end in zip(start.tolist(), (start + length[start] + 1).tolist(), strict=True))

    return _counted(docs, phrases)


def count_prefixes(keys: np.ndarray, weight: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Prefixes of at least two words whose rows weigh ``least`` or more, by multikey quicksort.

    Each row of ``keys`` has the number of a language, then those of its words,
    then zeros. Returns a row that has the prefix, its number of words and its
    weight. Parts that weigh less are abandoned unsorted.
    """
    found = []
    parts = [(np.arange(len(keys)), 0)]
    while parts:
        rows, depth = parts.pop()
        key = keys[rows, depth]
        pivot = key[len(key) // 2]
        smaller, equal, larger = rows[key < pivot], rows[key == pivot], rows[key > pivot]
        parts += [(part, depth) for part in (smaller, larger) if len(part) and weight[part].sum() >= least]
        total = int(weight[equal].sum())
        if pivot and total >= least:
            if depth >= 2:
                found.append((int(equal[0]), depth, total))
            if depth + 1 < keys.shape[1]:
                parts.append((equal, depth + 1))
    return found


def count_phrases(suffixes: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of two to ``longest`` words that start ``least`` suffixes."""
    suffixes = written(suffixes.withColumn("lead", F.substring_index("phrase", " ", 2)), "suffixes")
    lots = suffixes.count() // LOT + 1
    # At most one lead for every LOT suffixes is crowded.
    crowded = suffixes.groupBy("lang", "lead").count().where(F.col("count") > LOT)
    crowded = crowded.select("lang", "lead", F.ceil(F.col("count") / LOT).alias("shares"))
    placed = suffixes.join(F.broadcast(crowded), ["lang", "lead"], "left")
    share = F.when(F.col("shares").isNotNull(), F.pmod(F.xxhash64("phrase"), "shares")).otherwise(0)
    placed = placed.withColumn("lot", F.pmod(F.xxhash64("lang", "lead", share), F.lit(lots)))

    def sort(rows: pa.Table) -> pa.Table:
        langs, phrases = rows["lang"].to_pylist(), rows["phrase"].to_pylist()
        number: dict[str, int] = {}
        keys = np.zeros((len(phrases), longest + 1), np.int64)
        for k, (lang, phrase) in enumerate(zip(langs, phrases, strict=True)):
            words = [number.setdefault(word, len(number) + 1) for word in (f" {lang}", *phrase.split(" "))]
            keys[k, : len(words)] = words
        weight, whole = rows["n"].to_numpy(), rows["shares"].is_null().to_numpy(zero_copy_only=False)
        out = []
        for some, enough in ((np.flatnonzero(whole), least), (np.flatnonzero(~whole), 1)):
            if len(some):
                out += [(some[row], words, n) for row, words, n in count_prefixes(keys[some], weight[some], enough)]
        return pa.table(
            {
                "lang": pa.array([langs[row] for row, _, _ in out], pa.string()),
                "phrase": pa.array([" ".join(phrases[row].split(" ")[:words]) for row, words, _ in out], pa.string()),
                "n": pa.array([n for _, _, n in out], pa.int64()),
            }
        )

    sorted_lots = placed.select("lot", "lang", "phrase", "n", "shares").groupBy("lot").applyInArrow(sort, "lang string, phrase string, n long")
    return sorted_lots.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, contained: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are in lower case (A-Z only) and stand in one piece of text, between
    two of ``.,;:!?`` or line ends. A phrase has two to ``longest`` words and occurs
    ``a`` times, ``least`` or more. It is cut in two where that gives the lowest score,
    ``2000000 * a / (l + r)`` without its fraction; ``l`` and ``r`` count the occurrences
    of its parts and ``n`` all words of the language. A phrase is left out if one longer
    phrase that contains it has ``contained`` percent of its occurrences.

    A NULL text has no words, and a NULL language is ``und``. Equal scores are ordered
    by occurrences, then by the phrase's bytes. Repeated rows count each time.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def words(lang: str, text: bytes) -> Iterator[bytes | None]:
        return text.split()

    every = written(_counted(texts, words), "words")
    total = every.groupBy("lang").agg(F.sum("n").alias("total"))
    often = every.where(F.col("n") >= least)
    pairs = _frequent_pairs(texts, _frequent_words(often), least)
    phrases = written(count_phrases(_suffixes(texts, pairs, longest), longest, least), "phrases")

    split = phrases.withColumn("words", F.split("phrase", " "))
    cuts = split.select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        F.expr("""inline(transform(sequence(1, size(words) - 1), k -> struct(k AS cut,
            array_join(slice(words, 1, k), ' ') AS head, array_join(slice(words, k + 1, size(words)), ' ') AS tail)))"""),
    )
    known = often.unionByName(phrases)
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    score = F.expr("(cast(a AS decimal(20,0)) * 2000000) div (cast(l AS decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inside = split.where("size(words) > 2").select(
        "lang",
        F.col("n").alias("longer"),
        F.expr("""explode(flatten(transform(sequence(2, size(words) - 1), long ->
            transform(sequence(1, size(words) - long + 1), k -> array_join(slice(words, k, long), ' '))))) AS phrase"""),
    )
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {contained} * a"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    return (
        kept.withColumn("rank", rank)
        .where(F.col("rank") <= most)
        .join(total, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")
    )
