"""Toxicity grades by ordinal regression on the words of a text.

A cumulative-link model: one weight per word is shared by all grades, and
ordered thresholds on the summed weights separate one grade from the next.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import text_slices

_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

_STEM = 6  # bytes


def words(text: bytes) -> set[bytes]:
    """The distinct words of a text, runs of letters and digits with A-Z as a-z, and how longer ones begin."""
    found = set(text.lower().translate(_LETTERS).split())
    return found | {w[:_STEM] + b"*" for w in found if len(w) > _STEM}


@dataclass
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, texts: list[bytes]) -> np.ndarray:
        """For each text and threshold, the probability of a grade above it."""
        known = self.weights.keys()
        totals = np.array([sum(map(self.weights.__getitem__, words(t) & known)) for t in texts])
        return 1 / (1 + np.exp(self.thresholds - totals[:, None]))


def learn_severity(graded: DataFrame, sample: int = 20_000, least_texts: int = 4, least_errors: float = 4.0, steps: int = 300) -> SeverityModel:
    """Fit on at most ``sample`` rows of ``doc_id, text, grade``, those with the smallest hash of their id.

    Grades are whole numbers from 0; rows with a null grade or id are left out.
    A word carries weight if at least ``least_texts`` of the texts have it and
    their mean grade departs from that of all by ``least_errors`` standard
    errors.  With fewer than two grades every text gets the lowest.
    """
    graded = graded.where("grade is not null and doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"), F.col("grade").cast("int").alias("grade"))
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id", "grade", F.xxhash64("text")).limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [b" ".join(sorted(words(t))) for _, texts in text_slices(batch, "text") for t in texts]
            if held:
                yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(held, pa.binary())], ["grade", "words"])

    rows = sorted((g, bytes(w)) for g, w in chosen.mapInArrow(run, "grade int, words binary").collect())
    grades = np.array([g for g, _ in rows], np.int64)
    top = int(grades.max()) if len(grades) else 0
    if len(set(grades.tolist())) < 2:
        return SeverityModel({}, np.full(max(1, top), 30.0))
    seen, summed = Counter(), Counter()
    for grade, text in rows:
        seen.update(held := text.split())
        if grade:
            summed.update(dict.fromkeys(held, grade))
    mean, spread = grades.mean(), grades.std()
    telling = (w for w, n in seen.items() if n >= least_texts and abs(summed[w] - n * mean) >= least_errors * spread * n**0.5)
    number = {w: k for k, w in enumerate(telling)}
    held = [[number[w] for w in text.split() if w in number] for _, text in rows]
    row = np.repeat(np.arange(len(rows)), [len(h) for h in held])
    word = np.array([w for h in held for w in h], np.int64)
    weights, thresholds = _fit(row, word, len(number), grades, top, steps)
    return SeverityModel({w: float(weights[k]) for w, k in number.items() if abs(weights[k]) > 1e-3}, thresholds)


def _fit(row: np.ndarray, word: np.ndarray, width: int, grades: np.ndarray, top: int, steps: int, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with a small penalty on the weights; thresholds grow by positive gaps, so they stay in order."""
    count = len(grades)
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1 / count, 1 - 1 / count)
    start = np.log(1 - share) - np.log(share)
    state = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    first = second = np.zeros(len(state))
    padded = np.arange(count)
    for step in range(1, steps + 1):
        weights, gaps = state[:width], np.exp(state[width + 1:])
        thresholds = state[width] + np.concatenate([[0], np.cumsum(gaps)])
        total = np.bincount(row, weights[word], minlength=count)
        above = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -30, 30)))
        edges = np.column_stack([np.ones(count), above, np.zeros(count)])
        chance = np.maximum(edges[padded, grades] - edges[padded, grades + 1], 1e-12)
        slopes = edges * (1 - edges)
        lower, upper = slopes[padded, grades] / chance, slopes[padded, grades + 1] / chance
        of_total = (upper - lower) / count
        of_threshold = np.bincount(grades, lower, minlength=top + 1)[1:] - np.bincount(grades, upper, minlength=top + 1)[:top]
        of_threshold = of_threshold / count
        later = np.cumsum(of_threshold[::-1])[::-1]
        slope = np.concatenate([np.bincount(word, of_total[row], minlength=width) + decay * weights, later[:1], later[1:] * gaps])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        state = state - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return state[:width], state[width] + np.concatenate([[0], np.cumsum(np.exp(state[width + 1:]))])


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, severity, grade, toxic`` of every row, from its whole text.

    ``severity`` is the expected grade, ``grade`` the median one, and ``toxic``
    tells whether that is above 0.  Null texts count as empty; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [model.above(texts) for _, texts in text_slices(batch, "text")]
            if above:
                chances = np.concatenate(above)
                grade = (chances > 0.5).sum(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chances.sum(1)), pa.array(grade), pa.array(grade > 0)], ["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, severity double, grade int, toxic boolean")
