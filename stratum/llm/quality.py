"""Document quality learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: a linear model minimises the non-negative,
unbiased estimate of the risk, which needs no bad examples, only good ones,
unlabelled ones and the share of good documents among the latter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.tables import text_slices

# Kinds of bytes, by the characters in each; anything else is a byte of a longer character.
_KINDS = [" \t\r\f\v", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",;:", "!?", "|", "'\"`", "()[]{}<>", "*#$%&@^~", "+-=/\\_"]
_KIND = np.full(256, len(_KINDS), np.int64)
for _k, _characters in enumerate(_KINDS):
    _KIND[[ord(c) for c in _characters]] = _k
_PAIRS = len(_KINDS) + 1
WIDTH = _PAIRS**2 + 5


def features(text: bytes) -> np.ndarray:
    """What a text looks like: how kinds of characters follow each other, and how often words and lines repeat."""
    out = np.zeros(WIDTH, np.float32)
    if len(text) > 1:
        kinds = _KIND[np.frombuffer(text, np.uint8)]
        out[: _PAIRS**2] = np.sqrt(np.bincount(kinds[:-1] * _PAIRS + kinds[1:], minlength=_PAIRS**2) / (len(text) - 1))
    words, lines = text.split(), text.split(b"\n")
    out[-5:] = (
        1,
        np.log1p(len(words)) / 10,
        sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words) - 1),
        1 - len(set(words)) / max(1, len(words)),
        1 - len(set(lines)) / len(lines),
    )
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    good_share: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))


def learn_quality(docs: DataFrame, good: DataFrame, sample: int = 20_000, good_share: float | None = None) -> QualityModel:
    """Fit on ``docs`` as unlabelled text and on those whose ``doc_id`` is in ``good``.

    At most ``sample`` documents of each kind are used, those with the smallest
    hash of their id.  The share of good documents among all is estimated unless
    given.  Null ids are left out.  Without good documents every text scores one
    half.
    """
    ids = docs.select("doc_id")
    positive, mixed = (_sampled_features(docs, of, sample) for of in (ids.join(good.select("doc_id"), "doc_id", "left_semi"), ids))
    if not len(positive) or not len(mixed):
        return QualityModel(np.zeros(WIDTH), 0.5)
    if good_share is None:
        # tell the two tables apart first: where only good documents lie, their ratio is the share
        apart = _descend(positive, mixed, lambda p, u: ((p - 1) / len(p), u / len(u)))
        good_share = _share(positive @ apart, mixed @ apart)

    def risk(p: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the logistic risk; where the part for bad documents falls below zero it is climbed instead."""
        bad = np.logaddexp(0, _logit(u)).mean() - good_share * np.logaddexp(0, _logit(p)).mean()
        if bad < 0:
            return good_share * p / len(p), -u / len(u)
        return good_share * (p - 1) / len(p) - good_share * p / len(p), u / len(u)

    return QualityModel(_descend(positive, mixed, risk), good_share)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher for good documents; null texts count as empty.

    All rows and columns are kept; a column called ``score`` is replaced.
    """
    names = docs.columns
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(np.stack([features(t) for t in texts])) for _, texts in text_slices(batch, "text")]
            if scores:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores).astype(np.float64))], [*batch.schema.names, "score"])

    scored = docs.mapInArrow(run, schema)
    return scored.select(*[F.col(f"`{n}`") for n in names if n != "score"], "score")


def _sampled_features(docs: DataFrame, ids: DataFrame, sample: int) -> np.ndarray:
    chosen = ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t).tobytes() for _, texts in text_slices(batch, "text") for t in texts]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "features"])

    rows = sorted(map(tuple, texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, features binary").collect()))
    return np.frombuffer(b"".join(bytes(f) for _, f in rows), np.float32).reshape(-1, WIDTH)


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p) - np.log1p(-p)


def _descend(positive: np.ndarray, mixed: np.ndarray, slopes, steps: int = 400, rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Weights after ``steps`` of gradient descent with per-weight step sizes (Adam)."""
    weights = first = second = np.zeros(WIDTH)
    for step in range(1, steps + 1):
        p, u = (np.clip(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))), 1e-9, 1 - 1e-9) for rows in (positive, mixed))
        of_p, of_u = slopes(p, u)
        slope = of_p @ positive + of_u @ mixed + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def _share(positive: np.ndarray, mixed: np.ndarray) -> float:
    """The smallest ratio, with its standard error, of unlabelled to good documents above any score."""
    bounds = np.quantile(positive, np.linspace(0, 0.9, 91))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), bounds) / len(scores)
    p, u = above(positive), above(mixed)
    error = np.sqrt(np.maximum(u * (1 - u), 1e-6) / len(mixed)) + np.sqrt(np.maximum(p * (1 - p), 1e-6) / len(positive))
    return float(np.clip(((u + error) / p).min(), 0.01, 0.99))
