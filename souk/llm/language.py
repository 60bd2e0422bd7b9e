"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.batches import hash_share, map_batches

# N-grams kept in each profile, most frequent first.
PROFILE_SIZE = 400
# About so many labelled documents are read to learn the profile of a language.
TRAINING_DOCS = 20_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def frequent_ngrams(text: str | None, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Letter n-grams of one to three characters with their counts, most frequent first.

    Text is lower-cased, and every run of other characters is one word border
    (0). Equally frequent n-grams are ordered by their code: three code points
    of 21 bits each.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[points]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate(([0], np.where(letters, points, 0), [0])).astype(np.int64)
    points = points[np.concatenate(([True], (points[1:] > 0) | (points[:-1] > 0)))]
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    triples = triples[points[1:-1] > 0]  # none that spans two words
    codes, counts = np.unique(np.concatenate((points[points > 0], pairs, triples)), return_counts=True)
    order = np.argsort(-counts, kind="stable")[:size]
    return codes[order], counts[order]


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language in ``lang``, from documents with a label.

    Of a language with more than ``TRAINING_DOCS`` documents about that many are
    used, chosen by a hash of their text; rarer ones are read whole, however large
    the table. The driver gets ``PROFILE_SIZE`` n-grams per language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    chosen = labelled.join(F.broadcast(totals), "lang").where(hash_share(TRAINING_DOCS / F.col("total"), "text"))

    def count(batch: pa.RecordBatch) -> dict:
        found: dict[str, list] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found.setdefault(lang, []).append(frequent_ngrams(text))
        out = {"lang": [], "ngram": [], "n": []}
        for lang, parts in found.items():
            codes, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            out["lang"] += [lang] * len(codes)
            out["ngram"] += codes.tolist()
            out["n"] += np.bincount(at, np.concatenate([n for _, n in parts]), len(codes)).astype(int).tolist()
        return {
            "lang": pa.array(out["lang"], pa.string()),
            "ngram": pa.array(out["ngram"], pa.int64()),
            "n": pa.array(out["n"], pa.int64()),
        }

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = (
        map_batches(chosen, count, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= PROFILE_SIZE)
    )
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.ngram)
    return {lang: np.array(codes, np.int64) for lang, codes in profiles.items()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], *keep: str) -> DataFrame:
    """Nearest language of every text: ``keep`` columns, then ``lang_pred`` and ``score``.

    The distance to a profile is the sum, over the document's most frequent
    n-grams, of how far each is out of place there; one that the profile lacks
    counts ``PROFILE_SIZE``. The score is 1 for a perfect match and 0 if every
    n-gram is missing. Ties go to the first language by name. A NULL text, one
    without letters, or any text when no profile was learned, is ``und`` with
    score 0.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.int64), *(profiles[lang] for lang in langs)]))
    # One row per known n-gram and a last one for all others.
    place = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for k, lang in enumerate(langs):
        place[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(batch: pa.RecordBatch) -> dict:
        found, scores = [], []
        for text in batch["text"].to_pylist():
            codes, _ = frequent_ngrams(text, PROFILE_SIZE)
            if not len(codes) or not langs:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(known, codes)
            at[known[np.minimum(at, len(known) - 1)] != codes] = len(known)
            out = np.abs(place[at] - np.arange(len(codes))[:, None])
            out[place[at] < 0] = PROFILE_SIZE
            distance = out.sum(axis=0)
            best = int(distance.argmin())
            found.append(langs[best])
            scores.append(1 - float(distance[best]) / (PROFILE_SIZE * len(codes)))
        return {**{c: batch[c] for c in keep}, "lang_pred": found, "score": pa.array(scores, pa.float64())}

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), "lang_pred string", "score double"])
    return map_batches(docs.select(*keep, "text"), predict, schema)
