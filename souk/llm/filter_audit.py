"""What each of several document filters does, alone and after the others, in every order.

Documents matter only by the set of filters that they fail, so all figures come
from one small table of counts by that set. Removing documents by a coalition of
filters is a game whose value is the number removed. Hart and Mas-Colell's
potential of a coalition is its value plus the potentials of all coalitions with
one filter less, divided by its size. A filter's Shapley value is the potential
of all filters minus that of all others.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("documents", "good", "toxic")


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short (under 200 words), repetitive, in capitals, or holds symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their language) and ``failed``, the set of filters they fail as bits.

    The bits stand for the filters of `text_failures` and, last, for repeating the
    text of a smaller ``doc_id`` anywhere in the table. Beside ``documents`` it counts
    those labelled ``good`` and ``toxic``. A NULL text is an empty one, a NULL language
    the empty string. Of rows that share a ``doc_id`` and a text, all but one repeat
    it; a NULL ``doc_id`` counts as the largest.

    Copies are counted by text, language and labels before their first is looked
    for, so a text that fills a third of the table is a few rows in one task.
    """
    label = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(text))]
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"), sum(bits[1:], bits[0]).alias("failed")
    )
    rows = rows.join(label, "doc_id", "left").na.fill(0, ["good", "toxic"])
    kinds = ["part", "failed", "good", "toxic"]
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    copies = rows.groupBy("digest", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    # Of each text's few kinds of rows, the one with the smallest id holds the one document that repeats nothing.
    texts = copies.groupBy("digest").agg(F.min(F.struct("first", *kinds)).alias("original"), F.collect_list(F.struct("n", *kinds)).alias("rows"))
    original = texts.select("original.*", F.lit(1).alias("n"))
    repeated = 1 << len(bits)
    every = texts.select("original", F.inline("rows"))
    same = F.struct(*kinds).eqNullSafe(F.struct(*(F.col(f"original.{k}") for k in kinds)))
    late = every.withColumn("n", F.col("n") - same.cast("long")).withColumn("failed", F.col("failed") + repeated)
    counted = original.select("n", *kinds).unionByName(late.select("n", *kinds))
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def filter_interactions(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter removes at each step of every order of ``filters``, for each part.

    ``counts`` has ``part``, ``failed`` (bit k is set if the k-th filter fails) and the
    ``MEASURES``. ``shapley`` is the filter's Shapley value times the number of orders,
    a whole number: what it removes, summed over all orders. The table grows with the
    factorial of the number of filters. An empty table has no parts.
    """
    coalitions = range(1 << len(filters))

    def removed(measure: str) -> Column:
        """By coalition, what fails at least one of its filters."""
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(measure)).otherwise(0)) for s in coalitions]).alias(measure)

    orders = factorial(len(filters))
    bits = f"array({', '.join(f'{1 << k}' for k in range(len(filters)))})"
    # Coalitions in numerical order: those with one filter less always come before.
    potentials = F.expr(
        f"""aggregate(sequence(1, {len(coalitions) - 1}), array(0L), (known, s) -> array_append(known,
            ({orders} * documents[s] + aggregate({bits}, 0L, (sum, b) -> sum + if((s & b) = 0, 0L, known[s - b]))) div bit_count(s)))"""
    )
    games = counts.groupBy("part").agg(F.sum("documents").alias("total"), *map(removed, MEASURES)).withColumn("potential", potentials)
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[j] for j in order), "step": step, "own": 1 << k, "before": before})
            before |= 1 << k
    schedule = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    everyone = len(coalitions) - 1

    def at(measure: str, coalition: Column) -> Column:
        return F.element_at(measure, coalition + 1)

    own, before = F.col("own"), F.col("before")
    after = own + before
    here = at("documents", after) - at("documents", before)
    return games.select("*", F.inline(schedule)).select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - at("documents", after)).alias("kept"),
        here.alias("removed"),
        (at("documents", own) - here).alias("redundant"),
        (at("documents", F.lit(everyone)) - at("documents", everyone - own)).alias("unique_fails"),
        (at("good", after) - at("good", before)).alias("good_lost"),
        (at("toxic", after) - at("toxic", before)).alias("toxic_lost"),
        (at("potential", F.lit(everyone)) - at("potential", everyone - own)).alias("shapley"),
    )
