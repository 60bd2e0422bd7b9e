"""Approximate nearest neighbours over balanced posting lists."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.batches import hash_share, written

# Vectors in a posting list, about. The number of lists follows from the number of vectors up to MOST_LISTS, whose
# centroids every task holds in memory; beyond that, lists grow.
LIST_SIZE = 200
MOST_LISTS = 50_000
# Sampled vectors for each list that centroids are fitted to.
SAMPLE_PER_LIST = 40
# A vector near a border is also filed under other lists whose centroid is at most this many times as far as the nearest.
BORDER_RATIO, MOST_COPIES = 1.1, 4
# A query reads the nearest lists that together hold enough vectors, and all whose centroid is at most so many times as
# far as the last of them that TRIALS vectors of the table find this share of their true neighbours.
RECALL, TRIALS = 0.95, 200
# Links of a centroid in the graph, and how many centroids a search keeps in view at least.
LINKS, BEAM = 16, 128
# Vectors of a list that one task compares at a time; longer lists are split.
BLOCK = 4096


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class CentroidGraph:
    """Centroids, each linked both ways to its nearest ones and to a few far ones, searched from some entry points.

    The links of centroid ``c`` are ``links[starts[c] : starts[c + 1]]``.
    """

    centroids: np.ndarray
    starts: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, spark: SparkSession, centroids: np.ndarray) -> CentroidGraph:
        """Find the links of all centroids in Spark tasks."""
        n = len(centroids)
        shared = spark.sparkContext.broadcast(centroids)

        def link(parts):
            for part in parts:
                for start in range(0, len(part), 256):
                    ids = part["id"].to_numpy()[start : start + 256]
                    away = _distances(shared.value[ids], shared.value)
                    near = np.argpartition(away, min(n, LINKS) - 1, axis=1)[:, : min(n, LINKS)]
                    yield pd.DataFrame({"id": ids, "near": list(near)})

        rows = spark.range(n, numPartitions=-(-n // 2048)).mapInPandas(link, "id long, near array<long>").toPandas()
        random = np.random.default_rng(3)
        near = np.stack(rows.sort_values("id")["near"])
        links = np.hstack([near, random.integers(0, n, (n, 2))])
        one, two = np.repeat(np.arange(n), links.shape[1]), links.ravel()
        one, two = np.divmod(np.unique(np.concatenate([one * n + two, two * n + one])), n)
        return cls(centroids, np.searchsorted(one, np.arange(n + 1)), two, random.choice(n, min(n, BEAM), replace=False))

    def search(self, query: np.ndarray, reach: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``BEAM`` centroids nearest to a vector and all others within ``reach``, with their distances, nearest first.

        This is a best-first search over the links, so it can miss a few.
        """

        def away(ids: np.ndarray) -> np.ndarray:
            return np.sqrt(((self.centroids[ids] - query) ** 2).sum(axis=1))

        seen = np.zeros(len(self.centroids), bool)
        opened = np.zeros(len(self.centroids), bool)
        ids = self.entries
        seen[ids] = True
        far = away(ids)
        while True:
            order = np.lexsort((ids, far))
            order = order[: max(BEAM, np.searchsorted(far[order], reach, side="right"))]
            ids, far = ids[order], far[order]
            closed = ids[~opened[ids]]
            closed = closed[: max(8, len(closed) // 4)]
            if not len(closed):
                return ids, far
            opened[closed] = True
            new = np.unique(np.concatenate([self.links[self.starts[c] : self.starts[c + 1]] for c in closed]))
            new = new[~seen[new]]
            seen[new] = True
            ids, far = np.concatenate([ids, new]), np.concatenate([far, away(new)])

    def needed(self, query: np.ndarray, least: int, held: np.ndarray) -> float:
        """Distance of the last of the nearest lists that together hold ``least`` ids.

        Search ratios count from there: a lone vector or a small group can have a
        centroid of its own, whose distance says nothing about the others.
        """
        near, far = self.search(query)
        if held[near].sum() < least:
            far = _distances(query[None], self.centroids)[0]
            near = np.argsort(far, kind="stable")
            far = far[near]
        return far[min(int(np.searchsorted(held[near].cumsum(), least)), len(near) - 1)]

    def lists_within(self, query: np.ndarray, reach: float) -> np.ndarray:
        near, far = self.search(query, reach)
        return near[far <= reach]


def balanced_centroids(sample: DataFrame, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``point`` by k-means in which a list that is too long looks farther away, so that lists stay alike in size.

    Tasks assign the sampled vectors and add them up; only one sum for each list comes back.
    """
    context = sample.sparkSession.sparkContext
    first = sample.orderBy(F.xxhash64(F.lit(1), "point"), "point").limit(lists).toPandas()
    centroids = np.stack(first["point"])
    burden = np.zeros(len(centroids))
    for _ in range(rounds):
        shared = context.broadcast((centroids, burden))

        def assign(parts, shared=shared):
            centroids, burden = shared.value
            size, away = np.zeros((2, len(centroids)))
            total = np.zeros_like(centroids)
            for part in parts:
                points = np.stack(part["point"]) if len(part) else centroids[:0]
                for start in range(0, len(points), 1024):
                    some = points[start : start + 1024]
                    nearest = (_distances(some, centroids) + burden).argmin(axis=1)
                    np.add.at(total, nearest, some)
                    np.add.at(size, nearest, 1)
                    np.add.at(away, nearest, np.linalg.norm(some - centroids[nearest], axis=1))
            used = np.flatnonzero(size)
            yield pd.DataFrame({"list": used, "size": size[used], "away": away[used], "total": list(total[used])})

        sums = sample.select("point").mapInPandas(assign, "list long, size double, away double, total array<double>")
        # Sorted, so that sums come out alike on every run.
        parts = F.sort_array(F.collect_list(F.struct("total", "size", "away")))
        none = F.struct(F.array_repeat(F.lit(0.0), centroids.shape[1]).alias("total"), F.lit(0.0).alias("size"), F.lit(0.0).alias("away"))
        added = F.aggregate(
            parts,
            none,
            lambda a, b: F.struct(
                F.zip_with(a["total"], b["total"], lambda x, y: x + y).alias("total"),
                (a["size"] + b["size"]).alias("size"),
                (a["away"] + b["away"]).alias("away"),
            ),
        )
        sums = sums.groupBy("list").agg(added.alias("sum")).select("list", "sum.*").toPandas().sort_values("list")
        size = np.zeros(len(centroids))
        size[sums["list"]] = sums["size"]
        centroids = centroids.copy()
        centroids[sums["list"]] = np.stack(sums["total"]) / sums["size"].to_numpy()[:, None]
        spread = sums["away"].sum() / size.sum()
        burden = np.maximum(burden + 0.05 * spread * np.clip(size / size.mean() - 1, -1, 2), 0)
        shared.unpersist()
    return centroids


def _true_neighbours(filed: DataFrame, trials: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest other points of each trial vector, by comparison with all: ``trial, score, list``."""
    shared = filed.sparkSession.sparkContext.broadcast(trials)

    def compare(parts):
        best = pd.DataFrame({"trial": [], "score": [], "list": []})
        for part in parts:
            if len(part):
                away = np.sqrt(np.stack([((np.stack(part["point"]) - trial) ** 2).sum(axis=1) for trial in shared.value]))
                near = np.argsort(away, axis=1, kind="stable")[:, : k + 1]
                trial = np.repeat(np.arange(len(near)), near.shape[1])
                new = {"trial": trial, "score": away[trial, near.ravel()], "list": part["list"].to_numpy()[near.ravel()]}
                best = pd.concat([best, pd.DataFrame(new)]) if len(best) else pd.DataFrame(new)
                best = best.sort_values("score", kind="stable").groupby("trial").head(k + 1)
        if len(best):
            yield best

    found = filed.select("point", "list").mapInPandas(compare, "trial long, score double, list array<long>")
    place = F.row_number().over(Window.partitionBy("trial").orderBy("score", "list"))
    # The nearest is the trial vector itself.
    return found.withColumn("place", place).where((F.col("place") > 1) & (F.col("place") <= k + 1)).toPandas()


def _search_ratio(graph: CentroidGraph, filed: DataFrame, held: np.ndarray, k: int) -> float:
    """A ratio with which sampled vectors find the share ``RECALL`` of their true neighbours, searching as queries do."""
    trials = np.stack(filed.orderBy(F.xxhash64(F.lit(2), "point"), "point").limit(TRIALS).toPandas()["point"])
    needed = [graph.needed(trial, k + 1, held) for trial in trials]
    truth = _true_neighbours(filed, trials, k)
    ratios = [1.0]
    for trial, lists in zip(truth["trial"], truth["list"]):
        away = _distances(trials[trial][None], graph.centroids[np.asarray(lists)]).min()
        ratios.append(away / needed[trial] if needed[trial] > 0 else 1.0)
    ratio = max(1.0, float(np.quantile(ratios, RECALL, method="higher")) * (1 + 1e-9))
    while len(truth):
        read = [set(graph.lists_within(trial, ratio * reach)) for trial, reach in zip(trials, needed)]
        found = np.mean([not read[trial].isdisjoint(lists) for trial, lists in zip(truth["trial"], truth["list"])])
        if found >= RECALL or min(map(len, read)) == len(graph.centroids):
            break
        ratio *= 1.05  # the graph missed some lists
    return ratio


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both have ``vec_id`` and ``embedding``. The score is the Euclidean distance
    in double precision; ties go to the smaller ``vec_id``, and a query never
    finds its own id. Vectors that are NULL, zero, or hold a NULL, NaN or
    infinite component take no part, nor do those without a ``vec_id`` or with
    another length than most. Rows that repeat count once. Without valid vectors the result is empty.

    Centroids are fitted to a sample, and every vector is filed. Equal vectors are
    filed once, with their ``k + 1`` smallest ids: by the rule for ties no query can
    find another of them. Queries with equal vectors are searched once, in as many
    lists as it takes to find ``k`` others, so a query gets fewer only if there are no more.
    """
    valid = _valid(vectors)
    ids = F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))
    filed = valid.withColumn("copy", ids).where(F.col("copy") <= k + 1)
    filed = filed.groupBy("point").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    filed = written(filed.withColumn("length", F.size("point")), "vectors")
    usual = filed.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    filed = filed.where(F.col("length") == usual["length"])
    asked = _valid(queries).where(F.size("point") == usual["length"])

    spark = vectors.sparkSession
    lists = min(MOST_LISTS, max(1, usual["count"] // LIST_SIZE))
    sample = written(filed.where(hash_share(lists * SAMPLE_PER_LIST / usual["count"], "point")).select("point"), "sample")
    centroids = balanced_centroids(filed if sample.isEmpty() else sample, lists)
    graph = spark.sparkContext.broadcast(CentroidGraph.build(spark, centroids))

    def file(parts):
        for part in parts:
            for start in range(0, len(part), 256):
                some = part.iloc[start : start + 256]
                away = _distances(np.stack(some["point"]), graph.value.centroids)
                near = np.argpartition(away, min(MOST_COPIES, away.shape[1]) - 1, axis=1)[:, :MOST_COPIES]
                near = np.take_along_axis(near, np.take_along_axis(away, near, axis=1).argsort(axis=1, kind="stable"), axis=1)
                far = np.take_along_axis(away, near, axis=1)
                chosen = [ids[f <= BORDER_RATIO * f[0]] for ids, f in zip(near, far)]
                yield some.assign(list=pd.Series(chosen, index=some.index, dtype=object))

    filed = filed.select("point", "ids").mapInPandas(file, "point array<double>, ids array<long>, list array<long>")
    filed = written(filed, "lists")
    entries = filed.select("point", "ids", F.posexplode("list").alias("copy", "list"))
    # Ids count only in the first list of their vector, so that those of several lists can be added up.
    own = F.sum(F.when(F.col("copy") == 0, F.size("ids")).otherwise(0)).alias("own")
    sizes = written(entries.groupBy("list").agg(F.count("*").alias("size"), own), "sizes")
    held = np.zeros(len(centroids), np.int64)
    for row in sizes.select("list", "own").toLocalIterator():
        held[row.list] = row.own
    ratio = _search_ratio(graph.value, filed, held, k)
    held = spark.sparkContext.broadcast(held)
    part = F.pmod(F.xxhash64("point"), F.greatest(F.lit(1), F.ceil(F.col("size") / BLOCK)))
    entries = entries.join(sizes, "list").withColumn("part", part)

    def choose_lists(parts):
        for part in parts:
            chosen = []
            for point in part["point"]:
                chosen.append(graph.value.lists_within(point, ratio * graph.value.needed(point, k + 1, held.value)))
            yield part.assign(list=pd.Series(chosen, index=part.index, dtype=object))

    # Equal queries go by the smallest of their ids.
    asked = written(asked.withColumn("asker", F.min("vec_id").over(Window.partitionBy("point"))), "queries")
    wanted = asked.where("vec_id = asker").select("asker", "point")
    wanted = wanted.mapInPandas(choose_lists, "asker long, point array<double>, list array<long>")
    wanted = wanted.withColumn("list", F.explode("list")).join(sizes, "list")
    wanted = wanted.withColumn("part", F.explode(F.expr(f"sequence(0L, greatest(1L, ceil(size / {BLOCK})) - 1)")))

    def compare(points: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = {"asker": [], "vec_id": [], "score": []}
        if len(points) and len(asking):
            stored = np.stack(points["point"])
            owner = np.repeat(np.arange(len(points)), points["ids"].map(len))
            vec_id = np.concatenate(points["ids"].to_list())
            for asker, point in zip(asking["asker"], asking["point"]):
                score = np.sqrt(((stored - point) ** 2).sum(axis=1))[owner]
                best = np.lexsort((vec_id, score))[: k + 1]
                out["asker"] += [asker] * len(best)
                out["vec_id"] += vec_id[best].tolist()
                out["score"] += score[best].tolist()
        return pd.DataFrame(out)

    near = (
        entries.select("list", "part", "point", "ids")
        .groupBy("list", "part")
        .cogroup(wanted.select("list", "part", "asker", "point").groupBy("list", "part"))
        .applyInPandas(compare, "asker long, vec_id long, score double")
        .distinct()
    )
    best = F.row_number().over(Window.partitionBy("asker").orderBy("score", "vec_id"))
    near = near.withColumn("place", best).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    found = asked.select(F.col("vec_id").alias("query_id"), "asker").join(near, "asker").where("query_id != vec_id")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _valid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``point`` (in double precision) of the vectors that take part."""
    finite = F.forall("point", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("point"))
    return points.where(F.col("vec_id").isNotNull() & finite & F.exists("point", lambda x: x != 0)).distinct()
