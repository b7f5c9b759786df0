"""Expected quality grades of documents by ordinal regression on rated ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a feature's number.
FEATURE_BITS = 18

_LETTERS = bytes(range(128, 256)) + b"0123456789abcdefghijklmnopqrstuvwxyz"
_MARKS_TO_SPACES = bytes(c if c in _LETTERS else 32 for c in range(256))


def features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a text: its words, its marks, and how much it repeats itself."""
    plain = (text or "").lower().encode(errors="replace")
    words = plain.split()
    length, variety = len(words).bit_length(), 10 * len(set(words)) // max(1, len(words))
    kinds = set(plain.translate(_MARKS_TO_SPACES).split())
    kinds.update(b"\0mark " + m for m in plain.translate(None, _LETTERS).split())
    kinds.add(b"\0length %d variety %d" % (length, variety))
    hashes = np.frombuffer(b"".join([xxhash.xxh3_64_digest(k) for k in kinds]), np.uint64)
    return np.unique(hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class GradeModel:
    """P(grade <= grades[k]) = sigmoid(thresholds[k] - score), score being the sum of a text's weights."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the probability of each grade or a higher one."""
        if not len(self.thresholds):
            return np.ones((len(texts), 1))
        scores = np.array([self.weights[features(t)].sum() for t in texts], np.float64).reshape(-1, 1)
        return np.hstack([np.ones_like(scores), _sigmoid(scores - self.thresholds)])


def fit(texts: list[np.ndarray], grades: np.ndarray, min_score: float = 4.0, steps: int = 400, rate: float = 0.05,
        shrink: float = 1e-4) -> GradeModel:
    """Fit weights and ordered thresholds to rated texts, given as their features.

    Only features whose texts' mean grade is ``min_score`` standard errors away
    from the overall mean get a weight: a long text has thousands of features
    that say nothing, which would drown the few that do. ``shrink`` pulls the
    weights to zero.
    """
    kinds, grade = np.unique(grades, return_inverse=True)
    if len(kinds) < 2:
        return GradeModel(kinds, np.zeros(0, np.float32), np.zeros(0))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = np.concatenate(texts)
    size = 1 << FEATURE_BITS
    known, column = np.unique(column, return_inverse=True)
    count = np.bincount(column)
    gap = np.bincount(column, grade[row]) / count - grade.mean()
    often = (np.abs(gap) * np.sqrt(count) >= min_score * grade.std()) & (count > 2)
    row, column = row[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    known = known[often]

    share = np.cumsum(np.bincount(grade))[:-1] / len(grade)
    first = np.log(share / (1 - share))
    # Thresholds are a first one and the logarithms of the gaps above it, which keeps them in order.
    state = np.concatenate([np.zeros(len(known)), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, free = state[:len(known)], state[len(known):]
        limits = np.cumsum(np.r_[free[:1], np.exp(free[1:])])
        score = np.bincount(row, weights[column], len(grade))
        bounds = np.r_[-np.inf, limits, np.inf]
        low, high = _sigmoid(bounds[grade] - score), _sigmoid(bounds[grade + 1] - score)
        likely = np.maximum(high - low, 1e-9)
        by_limit = (np.bincount(grade, low * (1 - low) / likely, len(kinds))[1:]
                    - np.bincount(grade, high * (1 - high) / likely, len(kinds))[:-1])
        above = np.cumsum(by_limit[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, (1 - low - high)[row], len(known)), above[:1],
                                above[1:] * np.exp(free[1:])]) / len(grade)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights = state[:len(known)]
        state[:len(known)] = np.sign(weights) * np.maximum(np.abs(weights) - rate * shrink, 0)
    out = np.zeros(size, np.float32)
    out[known] = state[:len(known)]
    return GradeModel(kinds, out, np.cumsum(np.r_[state[len(known)], np.exp(state[len(known) + 1:])]))


def train(docs: DataFrame, ratings: DataFrame, max_ratings: int = 8000, seed: int = 0) -> GradeModel | None:
    """Fit a model to the ratings (doc_id, grade) of documents (doc_id, text, ...).

    Takes at most ``max_ratings`` ratings, those with the least seeded hashes
    of their doc_id, so the same tables give the same model. A rating counts
    once, however many rows have its doc_id; if their texts differ, one of them
    is taken. Null grades and ratings of unknown documents are ignored. None if
    nothing is rated. With one grade only, every text is expected to have it.
    """
    chosen = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "grade").limit(max_ratings))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())

    # The ratings are bounded, and so are a text's features; repeated documents are brought down to one before they leave Spark.
    votes = chosen.groupBy("doc_id", "grade").agg(F.count("*").alias("votes"))
    rated = (docs.select("doc_id", "text").join(F.broadcast(votes), "doc_id")
             .select("doc_id", "grade", "votes", packed("text").alias("features"))
             .groupBy("doc_id", "grade", "votes").agg(F.min("features").alias("features")).toPandas())
    if rated.empty:
        return None
    rated = rated.sort_values(["doc_id", "grade"])
    rated = rated.loc[rated.index.repeat(rated["votes"])]
    return fit([np.frombuffer(f, np.int32) for f in rated["features"]], rated["grade"].to_numpy())


def with_grades(docs: DataFrame, model: GradeModel | None, grade: int) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability`` to every row of ``docs`` (text, ...).

    The second is the probability of ``grade`` or a higher one. Both are null
    without a model. A null text is graded like an empty one. Rows are judged
    one by one, repeated rows alike. Columns with the added names are replaced.
    """
    if model is None:
        return docs.withColumns({c: F.lit(None).cast("double") for c in ("expected_grade", "tail_probability")})

    @F.pandas_udf("struct<expected_grade:double,tail_probability:double>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        place = int(np.searchsorted(model.grades, grade))
        gaps = np.diff(model.grades, prepend=0)
        for texts in batches:
            tails = model.at_least(texts.tolist())
            yield pd.DataFrame({"expected_grade": tails @ gaps,
                                "tail_probability": tails[:, place] if place < len(gaps) else 0.0})

    # Marked as changing so that a filter on the result doesn't make Spark run it twice.
    return (docs.withColumn("_judged", judge.asNondeterministic()("text"))
            .withColumns({c: F.col(f"_judged.{c}") for c in ("expected_grade", "tail_probability")}).drop("_judged"))
