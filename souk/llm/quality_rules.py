"""Quality rules: a linear-chain model marks each line as content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import hash_share, map_batches, written
from souk.llm.line_counts import DIGIT, LOWER, OTHER, SPACE, SYMBOL, UPPER, LineCounts, count_lines

# About so many labelled documents are read to fit the line model.
TRAINING_DOCS = 4_000
# Longer documents are learned from in stretches of so many lines. The first stretch of every document is used, and
# further ones as long as there are no more than TRAINING_LINES lines in all.
STRETCH = 250
TRAINING_LINES = TRAINING_DOCS * STRETCH
# A document stays if at least this share of its characters is in content lines.
CONTENT_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass
class LineModel:
    """Conditional random field over lines with two labels, 0 boilerplate and 1 content.

    ``weights`` score a line as content, ``moves[a, b]`` a step from label a to b.
    """

    weights: np.ndarray
    moves: np.ndarray


def line_features(counts: LineCounts) -> np.ndarray:
    """One row of features per line, each about 0 to 1, with a constant last.

    Shares enter as square roots, so that a few marks between words already count.
    """
    kinds = counts.kinds.astype(float)
    shown = np.maximum(kinds.sum(axis=1) - kinds[:, SPACE], 1)
    letters = np.maximum(kinds[:, LOWER] + kinds[:, UPPER], 1)
    words = np.maximum(counts.words, 1)
    return np.column_stack(
        [
            np.sqrt(kinds[:, UPPER] / letters),
            np.sqrt(kinds[:, DIGIT] / shown),
            np.sqrt(kinds[:, SYMBOL] / shown),
            np.sqrt(kinds[:, OTHER] / shown),
            np.sqrt(1 - counts.distinct / words),
            np.sqrt(counts.repeated / words),
            counts.duplicate,
            np.log1p(counts.words) / 5,
            np.minimum(shown / words, 20) / 20,
            np.ones(len(words)),
        ]
    )


def fit_line_model(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """Fit the line model to documents labelled as a whole in ``labels.quality``.

    Every line of a good document counts as content and of a bad one as
    boilerplate; the model finds what tells them apart. Of more than
    ``TRAINING_DOCS`` labelled documents about that many are used, chosen by a
    hash. Very long documents add at most about ``TRAINING_LINES`` lines in all, so
    that the sample fits in memory. Without documents of both kinds there is no model.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = labels.where(hash_share(TRAINING_DOCS / max(labels.count(), 1), "doc_id"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, quality, text in zip(*(batch[c] for c in ("doc_id", "quality", "text")), strict=True):
                lines = line_features(count_lines(text.as_py()))[:TRAINING_LINES]
                parts = [lines[k : k + STRETCH] for k in range(0, len(lines), STRETCH)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([doc_id.as_py()] * len(parts), pa.int64()),
                        "quality": pa.array([quality.as_py()] * len(parts), pa.int32()),
                        "part": pa.array(range(len(parts)), pa.int32()),
                        "size": pa.array(map(len, parts), pa.int32()),
                        "lines": pa.array([p.ravel() for p in parts], pa.list_(pa.float64())),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")
    rows = texts.select("doc_id", "quality", "text").mapInArrow(stretches, "doc_id long, quality int, part int, size int, lines array<double>")
    rows = written(rows, "lines")
    sizes = [r.size for r in rows.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").select("size").collect()]
    parts = max(1, int(np.searchsorted(np.cumsum(sizes), TRAINING_LINES, side="right")))
    rows = rows.where(F.col("part") < parts).toPandas()
    if rows["quality"].nunique() < 2:
        return None
    rows = rows.sort_values(["size", "doc_id", "part"], ascending=[False, True, True])
    width = line_features(count_lines("")).shape[1]
    return _fit([np.reshape(lines, (-1, width)) for lines in rows["lines"]], rows["quality"].to_numpy())


def _fit(docs: list[np.ndarray], quality: np.ndarray, steps: int = 120) -> LineModel:
    """Raise the likelihood of all label sequences, longest first in ``docs``.

    Lines are held without padding: the first line of every sequence, then every second line, and so on.
    """
    size = np.array([len(d) for d in docs])
    order = np.argsort(np.concatenate([np.arange(n) for n in size]), kind="stable")
    flat, label = np.concatenate(docs)[order], np.repeat(quality, size).astype(float)[order]
    true_moves = np.diag([(size - 1)[quality == 0].sum(), (size - 1)[quality == 1].sum()]).astype(float)
    alive = [int((size > t).sum()) for t in range(size[0])]
    at = [slice(end - n, end) for n, end in zip(alive, np.cumsum(alive).tolist(), strict=True)]
    theta = np.zeros(flat.shape[1] + 4)
    # Steps between labels are held back: whole documents have one label, but lines must speak for themselves.
    decay = np.concatenate([np.full(flat.shape[1], 1e-4), np.full(4, 0.05)])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        moves = np.exp(theta[-4:].reshape(2, 2))
        score = np.ones((len(flat), 2))
        score[:, 1] = np.exp(np.clip(flat @ theta[:-4], -30, 30))
        ahead, back = score / score.sum(axis=1, keepdims=True), np.ones_like(score)
        for t in range(1, size[0]):
            now = (ahead[at[t - 1]][: alive[t]] @ moves) * score[at[t]]
            ahead[at[t]] = now / now.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(size[0] - 1, 0, -1):
            now = score[at[t]] * back[at[t]]
            both = ahead[at[t - 1]][: alive[t], :, None] * moves * now[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            before = now @ moves.T
            back[at[t - 1]][: alive[t]] = before / before.sum(axis=1, keepdims=True)
        content = ahead * back
        content = content[:, 1] / content.sum(axis=1)
        slope = np.concatenate([flat.T @ (label - content), (true_moves - expected).ravel()]) / len(flat) - decay * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def content_lines(model: LineModel, counts: LineCounts) -> np.ndarray:
    """Most likely labels of all lines together (Viterbi), true for content."""
    score = (line_features(counts) @ model.weights).tolist()
    (stay0, to1), (to0, stay1) = model.moves.tolist()
    best0, best1, steps = 0.0, score[0], []
    for s in score[1:]:
        from1, into1 = best1 + to0 > best0 + stay0, best1 + stay1 >= best0 + to1
        steps.append((from1, into1))
        best0, best1 = max(best0 + stay0, best1 + to0), s + max(best0 + to1, best1 + stay1)
    label = best1 >= best0
    labels = [label]
    for step in reversed(steps):
        label = step[label]
        labels.append(label)
    return np.array(labels[::-1])


def judge(model: LineModel | None, text: str | None) -> dict:
    """Counts and verdict of one text."""
    counts = count_lines(text)
    n_words, n_repeated = int(counts.words.sum()), int(counts.repeated.sum())
    failed = n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    share = 1.0
    if model and n_words:
        shown = counts.kinds.sum(axis=1) - counts.kinds[:, SPACE]
        share = float(shown[content_lines(model, counts)].sum() / shown.sum())
    return {
        "n_words": n_words,
        "word_chars": counts.word_chars,
        "n_symbols": counts.n_symbols,
        "n_dup_lines": int(counts.duplicate.sum()),
        "n_repeat_words": n_repeated,
        "content_share": share,
        "base_failed": failed,
        "kept": not failed and share >= CONTENT_SHARE,
    }


def judge_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """``doc_id`` and the counts, content share and verdict of every text.

    A text fails outright with fewer than 50 words, or if over half of its words
    lie in repeated runs of three. Of the others those stay whose lines are
    mostly content; without a model all do. A NULL text has no words.
    """

    def run(batch: pa.RecordBatch) -> dict:
        rows = [judge(model, text) for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], **{k: [r[k] for r in rows] for k in rows[0]}}

    schema = (
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, content_share double, base_failed boolean, kept boolean"
    )
    return map_batches(docs.select("doc_id", "text"), run, schema)


def good_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, columns unchanged."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([judge(model, text)["kept"] for text in batch["text"].to_pylist()], pa.bool_()))

    return map_batches(docs, run, docs.schema)
