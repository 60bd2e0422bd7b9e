"""Quality scores: random Fourier features, ridge regression and isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import map_batches
from souk.llm.line_counts import SPACE, count_lines
from souk.llm.quality_rules import line_features

FEATURES = 256
# Width of the Gaussian kernel, for statistics scaled to a deviation of 1.
BANDWIDTH = 4.0
RIDGE = 1e-3
# Raw scores are counted in steps of this size before calibration.
SCORE_STEP = 0.002


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    score: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        scaled = np.clip((statistics - self.mean) / self.scale, -10, 10)
        waves = np.cos(scaled @ self.frequency + self.phase) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.score)


def document_statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a whole text; an empty one has them too."""
    counts = count_lines(text)
    shown = counts.kinds.sum(axis=1) - counts.kinds[:, SPACE]
    lines = line_features(counts)[:, :-1]
    words = counts.words.sum()
    overall = [np.log1p(words), np.log1p(len(shown)), counts.n_symbols / max(counts.word_chars, 1)]
    return np.concatenate([(lines * shown[:, None]).sum(axis=0) / max(shown.sum(), 1), lines.std(axis=0), overall])


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the ``statistics`` of every text."""

    def run(batch: pa.RecordBatch) -> dict:
        rows = [document_statistics(text) for text in batch["text"].to_pylist()]
        return {**{c: batch[c] for c in keep}, "statistics": pa.array(rows, pa.list_(pa.float64()))}

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), "statistics array<double>"])
    return map_batches(docs.select(*keep, "text"), run, schema)


def fit_quality_model(labelled: DataFrame) -> QualityModel | None:
    """Fit to rows of ``statistics`` and ``quality`` (0 or 1); None without any.

    All rows count. Each partition adds up its part of the normal equations,
    Spark sums the parts by cell, and the driver solves for one weight per
    feature. A second pass counts labels by raw score for the calibration.
    """
    size = len(document_statistics(""))
    moments = labelled.select(
        *(f(F.col("statistics")[k]).alias(f"{name}{k}") for k in range(size) for name, f in (("mean", F.avg), ("scale", F.stddev_pop)))
    ).first()
    if moments["mean0"] is None:
        return None
    random = np.random.default_rng(11)
    model = QualityModel(
        mean=np.array([moments[f"mean{k}"] for k in range(size)]),
        scale=np.array([max(moments[f"scale{k}"], 1e-6) for k in range(size)]),
        frequency=random.normal(size=(size, FEATURES)) / BANDWIDTH,
        phase=random.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        raw=np.zeros(1),
        score=np.zeros(1),
    )
    upper = np.triu_indices(FEATURES + 2)

    def normal_equations(parts):
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for part in parts:
            rows = np.column_stack([model.features(np.stack(part["statistics"])), part["quality"]])
            total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "value": total[upper]})

    cells = labelled.select("statistics", "quality").mapInPandas(normal_equations, "cell int, value double")
    summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    total[upper[0][summed["cell"]], upper[1][summed["cell"]]] = summed["value"]
    total = np.triu(total) + np.triu(total, 1).T
    rows = total[-2, -2]  # the constant times itself, summed
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * rows * np.eye(FEATURES + 1) / FEATURES, total[:-1, -1])

    def raw_scores(parts):
        for part in parts:
            raw = model.features(np.stack(part["statistics"])) @ model.weights
            yield pd.DataFrame({"step": np.round(np.clip(raw, -1, 2) / SCORE_STEP).astype(int), "quality": part["quality"]})

    steps = labelled.select("statistics", "quality").mapInPandas(raw_scores, "step int, quality int")
    steps = steps.groupBy("step").agg(F.count("*").alias("n"), F.sum("quality").alias("good")).orderBy("step").toPandas()
    model.raw, model.score = _isotonic(steps["step"].to_numpy() * SCORE_STEP, steps["good"].to_numpy(), steps["n"].to_numpy())
    return model


def _isotonic(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of good rows along x: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for at, g, k in zip(x.tolist(), good.tolist(), n.tolist(), strict=True):
        pools.append([at * k, g, k])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def score_documents(described: DataFrame, model: QualityModel | None, *keep: str) -> DataFrame:
    """``keep`` columns and the ``score`` of each row of ``statistics``, 0 to 1; 0.5 without a model."""

    def run(batch: pa.RecordBatch) -> dict:
        rows = np.array(batch["statistics"].to_pylist()) if batch.num_rows else np.zeros((0, 1))
        scores = model.predict(rows) if model and len(rows) else np.full(len(rows), 0.5)
        return {**{c: batch[c] for c in keep}, "score": pa.array(scores, pa.float64())}

    types = dict(described.dtypes)
    return map_batches(described, run, ", ".join([*(f"`{c}` {types[c]}" for c in keep), "score double"]))
