"""Near-duplicate documents: MinHash signatures, banding, checked links and their components."""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.batches import map_batches, written
from souk.llm.components import connected_components
from souk.llm.id_filter import part_by_ids

# 32 bands of 5 minima each: two sets with a similarity of 0.8 share no band
# with a probability of (1 - 0.8^5)^32, about 3 in a million.
BANDS, ROWS_PER_BAND = 32, 5
# An estimate from 160 minima has a standard deviation of 0.032 at 0.8. Pairs
# whose estimate is more than five of them short are not checked on full sets.
SIGNATURE_MARGIN = 0.16
# Documents compared at once when the rest of a crowded bucket is checked.
BLOCK = 256

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(2024)
_BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64)
_MULTIPLIERS = _random.integers(0, 2**31, (BANDS * ROWS_PER_BAND, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (BANDS * ROWS_PER_BAND, 1), dtype=np.uint32)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of every document.

    Two documents are linked when ``100 * shared shingles >= percent * all
    shingles`` of both. A shingle is a run of ``shingle_words`` words, with
    A-Z in lower case; a shorter text is one shingle. Returns one row per row
    of ``docs``: ``doc_id, n_shingles, component_id, kept``. The component is
    named by its smallest ``doc_id``, and only that document is kept.

    A NULL text or one without words has no shingles and links to nothing. Rows
    that share a ``doc_id`` are one document. A row with a NULL ``doc_id`` is
    linked with nothing, has a NULL component and is kept.

    The first member of each bucket is checked against all others, which is
    linear in the bucket's size and links nearly all of it. Only buckets whose
    members are then still in several components are compared in full, in
    blocks, so that no link is lost and no pair is written out needlessly. Large
    families of such buckets, as pages of one template form them, are first
    parted by the rare shingles that similar sets must share.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = written(
        map_batches(
            texts,
            partial(_features, shingle_words),
            "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>",
        ),
        "shingles",
    )
    named = features.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one class, found without comparing any two documents.
    classes = named.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("first_id"))
    named = named.join(classes, ["set_high", "set_low"])
    copies = named.where("doc_id != first_id").select("doc_id", "first_id")
    rows = named.where("doc_id = first_id").select("doc_id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = written(rows.join(shared.drop("last"), "bucket"), "buckets")

    # A few texts that share no bucket come along; no pair names them.
    sets = written(
        map_batches(
            part_by_ids(texts, members)[0],
            partial(_sets, shingle_words),
            "doc_id long, minima array<int>, shingles array<long>",
        ),
        "sets",
    )
    links = _checked(members.where("doc_id != hub").select("hub", "doc_id").distinct(), sets, percent)
    labels = connected_components(copies.union(links))
    labels = _join_rest(members, sets, labels, percent)

    component = F.coalesce("component", "doc_id")
    return features.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of near-duplicates, columns unchanged.

    Of rows that repeat a ``doc_id``, the one with the smallest text stays.
    Rows with a NULL ``doc_id`` all stay.
    """
    found = written(near_duplicates(docs, shingle_words, percent), "near-duplicates")
    dropped = found.where("NOT kept").select("doc_id").distinct()
    unsure, rest = part_by_ids(docs, dropped)
    rest = rest.union(unsure.join(dropped, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns)))
    repeated = found.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = written(repeated, "repeated")
    if repeated.isEmpty():
        return rest  # one pass over the texts is enough
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    again = rest.join(repeated, "doc_id", "left_semi").select("doc_id", "text", row.alias("row"))
    again = again.withColumn("rank", first).where("rank = 1").select("row.*")
    once = rest.join(repeated, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
    return once.union(again)


def _checked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(hub, doc_id)`` whose signatures, and then full sets, are similar enough."""
    one = sets.select(F.col("doc_id").alias("hub"), F.col("minima").alias("m1"), F.col("shingles").alias("s1"))
    two = sets.select("doc_id", F.col("minima").alias("m2"), F.col("shingles").alias("s2"))
    least = (percent / 100 - SIGNATURE_MARGIN) * BANDS * ROWS_PER_BAND
    alike = F.size(F.filter(F.zip_with("m1", "m2", lambda a, b: a == b), lambda same: same)) >= least
    return (
        pairs.join(one, "hub")
        .join(two, "doc_id")
        .where(alike)
        .withColumn("common", F.size(F.array_intersect("s1", "s2")))
        .where(F.expr(f"100 * common >= {percent} * (size(s1) + size(s2) - common)"))
        .select("doc_id", "hub")
    )


def _join_rest(members: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Compare in full what shares a bucket but no component, and join the components so linked."""
    own = labels.withColumnRenamed("node", "doc_id")
    placed = members.join(own, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    family = connected_components(members.join(split, "bucket", "left_semi").select("doc_id", "hub"))
    family = written(family.union(family.select("component", "component").distinct()), "families")
    large = written(family.groupBy("component").count().where(F.col("count") > BLOCK).select("component"), "large-families")
    if not large.isEmpty():
        parted = _parted(family.join(large, "component"), own, sets, percent)
        family = written(family.join(large, "component", "left_anti").select("node", "component").union(parted), "families")
    blocks = family.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    parts = (
        family.join(blocks, "component")
        .select(
            F.col("node").alias("doc_id"),
            F.col("component").alias("family"),
            F.expr("cast(pmod(xxhash64(node), blocks) AS int)").alias("block"),
            F.expr("explode(sequence(0, blocks - 1))").alias("other"),
        )
        .join(own, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _cross_links(rows, percent)

    more = written(parts.groupBy("family", "low", "high").applyInPandas(compare, "a long, b long"), "links")
    if more.isEmpty():
        return labels
    return connected_components(labels.union(more))


def _parted(family: DataFrame, own: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Smaller families that still hold every link between components: ``node, component``.

    Order the shingles of a family from rare to frequent. Two similar sets then
    share one within the first few of both, and the smaller set has it even
    earlier. So documents that have only their template in common part, as that
    comes last. Documents without such a shingle can't be linked and are left out.
    """
    held = (
        family.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
        .join(own, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .select("doc_id", "family", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    )
    # Shingles within one component link nothing new; they count as the rarest.
    common = held.groupBy("family", "shingle").agg(
        F.count("*").alias("holders"), F.min("component").alias("a"), F.max("component").alias("b")
    )
    common = common.where("a < b").drop("a", "b")
    ranked = (
        held.join(common, ["family", "shingle"])
        .groupBy("doc_id", "family", "component", "size")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
        .select("doc_id", "family", "component", "size", (F.col("size") - F.size("common")).alias("alone"), F.posexplode("common"))
        .withColumn("place", F.col("alone") + F.col("pos") + 1)
        .where(F.expr(f"place <= size - ceil({percent} * size / 100) + 1"))
        .select(
            "doc_id",
            "component",
            F.xxhash64("family", "col.shingle").alias("key"),
            F.expr(f"place <= size - ceil({2 * percent} * size / {100 + percent}) + 1").alias("early"),
        )
    )
    ranked = written(ranked, "rare-shingles")
    hubs = ranked.groupBy("key").agg(
        F.min("doc_id").alias("hub"), F.min("component").alias("a"), F.max("component").alias("b"), F.max("early").alias("early")
    )
    hubs = hubs.where("a < b AND early").select("key", "hub")
    parted = written(connected_components(ranked.join(hubs, "key").select("doc_id", "hub")), "parted")
    return parted.union(parted.select("component", "component").distinct())


def _cross_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the components of two blocks of documents, one for each pair of components.

    Shared shingles of all pairs are counted by a matrix product, over some
    thousand shingles at a time.
    """
    size = rows["shingles"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), size)
    _, column, count = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True, return_counts=True)
    owner, column = owner[count[column] > 1], column[count[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(rows), len(rows)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(rows), width), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present @ present.T
    component, block = rows["component"].to_numpy(), rows["block"].to_numpy()
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    linked &= component[:, None] < component[None, :]
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        linked &= block[:, None] != block[None, :]
    a, b = np.nonzero(linked)
    return pd.DataFrame({"a": component[a], "b": component[b]}, dtype="int64").drop_duplicates()


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    factors = np.full((2, length), _BASE, np.uint64)
    factors[1] = pow(_BASE, -1, 2**64)
    factors[:, 0] = 1
    up, down = np.cumprod(factors, axis=1, dtype=np.uint64)
    return up, down


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Word hashes come from one running polynomial hash of the bytes, so that
    no step loops over words in Python.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    space = _SPACE[data]
    edges = np.concatenate(([0], np.flatnonzero(space[1:] != space[:-1]) + 1, [len(data)]))
    start, end = edges[:-1][int(space[0]) :: 2], edges[1:][int(space[0]) :: 2]
    up, down = _powers(1 << len(data).bit_length())
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=running[1:])
    word = _mix((running[end] - running[start]) * down[start])
    shingle = word[: max(1, len(word) - words + 1)]
    for k in range(1, min(words, len(word))):
        shingle = _mix(shingle * np.uint64(3) + word[k : k + len(shingle)])
    return np.unique(shingle)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over a set of shingles."""
    low = np.full(BANDS * ROWS_PER_BAND, 2**32 - 1, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), 512):
        np.minimum(low, (_MULTIPLIERS * folded[start : start + 512] + _SHIFTS).min(axis=1), out=low)
    return low


def _features(words: int, batch: pa.RecordBatch) -> dict:
    out = {"doc_id": batch["doc_id"], "n_shingles": [], "set_high": [], "set_low": [], "bands": []}
    for text in batch["text"].to_pylist():
        shingles = shingle_hashes(text, words)
        high, low = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
        bands = []
        if len(shingles):
            for band, part in enumerate(minima(shingles).reshape(BANDS, ROWS_PER_BAND)):
                bands.append(xxhash.xxh3_64_intdigest(part.tobytes(), seed=band) - 2**63)
        for name, value in (("n_shingles", len(shingles)), ("set_high", high), ("set_low", low), ("bands", bands)):
            out[name].append(value)
    out["bands"] = pa.array(out["bands"], pa.list_(pa.int64()))
    return out


def _sets(words: int, batch: pa.RecordBatch) -> dict:
    sets = [shingle_hashes(text, words) for text in batch["text"].to_pylist()]
    return {
        "doc_id": batch["doc_id"],
        "minima": pa.array([minima(s).view(np.int32) for s in sets], pa.list_(pa.int32())),
        "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
    }
