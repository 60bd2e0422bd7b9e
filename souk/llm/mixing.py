"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.batches import written

# Coins tried for each source. Each gives every document its fair chance of one
# more copy; the one whose total comes nearest to the source's target is used.
COINS = 32
# A source is used at most so many times over.
MOST_REPEATS = 2.0


def n_words(text: str = "text") -> Column:
    """Words of a text, as runs of anything but the six ASCII white-space characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``share`` times all words are split by weight. Sources are ordered by name,
    NULL last, and get ``weights`` in turn. A source whose part is above
    ``MOST_REPEATS`` times its size stops there, and the others share the rest
    by weight, until none is above. That is one common level per unit of
    weight: sources fill up in the order of size over weight, so a running sum
    over one row per source finds it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    fills_up = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    return (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("most", F.col("source_size") * MOST_REPEATS)
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("full", F.coalesce(F.sum("most").over(fills_up), F.lit(0.0)))
        .withColumn("left", share * F.sum("source_size").over(all_rows) - F.col("full"))
        .withColumn("open", F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(fills_up), F.lit(0)))
        .withColumn("common", F.col("left") / F.col("open"))
        # Filled sources have more left per weight than their level. The first that doesn't fill up has the highest
        # level of the rest, which holds for all of them.
        .withColumn("common", F.max(F.when(F.col("common") <= F.col("level"), F.col("common"))).over(all_rows))
        .withColumn("target", F.least("most", F.coalesce(F.col("common") * F.col("weight"), "most")))
        .select("source", "source_size", "target")
    )


def _doc_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _coin(seed: Column) -> Column:
    """A number from 0 up to 1 for a document and a seed, alike on every run."""
    return F.pmod(F.xxhash64("doc_hash", seed), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _copies() -> Column:
    return (F.floor("rate") + (_coin(F.col("seed")) < F.col("extra")).cast("int")).cast("int")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """Each source's target, its rate and the seed of its coins.

    ``sizes`` has ``source``, ``size`` and ``doc_hash``. Returns ``name,
    source_size, target, rate, extra, seed``, one row per source.
    """
    rates = (
        source_targets(sizes, weights, share)
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("extra", F.col("rate") - F.floor("rate"))
        .withColumnRenamed("source", "name")
    )
    rates = written(rates, "rates")
    seeds = range(COINS)
    # The words that each seed would add, then the seed that comes nearest to what is wanted.
    added = (
        sizes.join(rates, F.col("source").eqNullSafe(F.col("name")))
        .groupBy("name")
        .agg(
            F.max(F.col("extra") * F.col("source_size")).alias("wanted"),
            *(F.sum(F.when(_coin(F.lit(k)) < F.col("extra"), F.col("size")).otherwise(0)).alias(f"add{k}") for k in seeds),
        )
    )
    miss = F.array(*(F.struct(F.abs(F.col(f"add{k}") - F.col("wanted")), F.lit(k).alias("seed")) for k in seeds))
    best = added.select(F.col("name").alias("of"), F.array_min(miss)["seed"].alias("seed"))
    return written(rates.join(best, F.col("name").eqNullSafe(F.col("of"))).drop("of"), "rates")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How often the mix takes each document.

    A source's rate is its target over its size. Each of its documents is taken
    ``floor(rate)`` times, and once more if a coin seeded by the document's hash
    falls within the rest. Returns one row per row of ``docs``: ``doc_id,
    source, size, source_size, target, copies``. Reruns agree.

    A NULL text has size 0. A source without words has target 0, and its
    documents are taken 0 times. NULL is a source of its own. Rows equal in
    ``doc_id``, ``source`` and text share their coin.
    """
    sizes = written(docs.select("doc_id", "source", _doc_hash().alias("doc_hash"), n_words().alias("size")), "sizes")
    rates = source_rates(sizes, weights, share)
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies().alias("copies")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it, columns unchanged."""
    sizes = written(docs.select("source", _doc_hash().alias("doc_hash"), n_words().alias("size")), "sizes")
    rates = source_rates(sizes, weights, share)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return (
        docs.select(row, F.col("source").alias("of"), _doc_hash().alias("doc_hash"))
        .join(rates, F.col("of").eqNullSafe(F.col("name")))
        .withColumn("copies", _copies())
        .where("copies > 0")
        .select("row", F.expr("explode(sequence(1, copies))").alias("copy"))
        .select("row.*")
    )
