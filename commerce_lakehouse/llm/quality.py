"""Grade documents with ordinal regression on rated ones.

One weight per hashed feature of the text gives a document's standing; ordered
thresholds on it give the chance of each grade (a cumulative-link model).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.words import ALPHANUMERIC, VISIBLE, Words, small_batches

FEATURES = 1 << 18
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


class GradeModel:
    """Feature weights and ascending thresholds between grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def above(self, standing: np.ndarray) -> np.ndarray:
        """The chance of a grade above each threshold, by document."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - standing[:, None], -30, 30)))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct features and their values, and where each row's begin.

    Words count as present or not. Runs of signs, words in capitals and repeated
    words count by their share, since any text has a few.
    """
    words = Words(column)
    signs = Words(column, VISIBLE & ~ALPHANUMERIC)
    capitals = Words(column, _UPPER)
    places, values, first = [], [], [0]
    for row in range(len(column)):
        a, b = words.first[row], words.first[row + 1]
        c, d = signs.first[row], signs.first[row + 1]
        e, f = capitals.first[row], capitals.first[row + 1]
        n = max(1, b - a)
        own = np.unique(words.hashes[a:b] % np.uint64(FEATURES - 1000)).astype(np.int64) + 1000
        sign, times = np.unique(signs.hashes[c:d] % np.uint64(998), return_counts=True)
        loud = np.count_nonzero(capitals.ends[e:f] - capitals.starts[e:f] > 1)
        again = np.count_nonzero(words.hashes[a + 1 : b] == words.hashes[a : b - 1]) if b > a else 0
        places.append(np.r_[sign.astype(np.int64) + 2, 0, 1, own])
        values.append(np.r_[np.minimum(4, 10 * times / n), min(4, 10 * loud / n), min(4, 10 * again / n), np.ones(len(own))])
        first.append(first[-1] + len(places[-1]))
    return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*values, np.zeros(0)]), np.array(first)


def fit_grades(rated: DataFrame, sample: int = 10_000, rounds: int = 150, penalty: float = 1.0) -> GradeModel:
    """Fit on whole texts with an integer ``grade`` from 0 up; at most about ``sample`` rows, chosen by hash."""
    rated = rated.filter("grade IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "grade")
    n = rated.count()
    chosen = rated.filter(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(1e6 * sample / max(1, n)) + 1)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            places, values, first = text_features(batch.column("text"))
            offsets = pa.array(first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.ListArray.from_arrays(offsets, pa.array(places, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(values, pa.float32()))], names=["grade", "places", "values"],
            )

    rows = chosen.mapInArrow(features, "grade int, places array<int>, values array<float>").toArrow().combine_chunks()
    if not rows.num_rows:
        return GradeModel(np.zeros(FEATURES), np.zeros(1))
    grades, lists = rows["grade"].to_numpy(), rows["places"].combine_chunks()
    places, values = lists.flatten().to_numpy(), rows["values"].combine_chunks().flatten().to_numpy().astype(np.float64)
    first = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
    return _fit(grades, places, values, first, rounds, penalty / len(grades))


def _fit(grades: np.ndarray, places: np.ndarray, values: np.ndarray, first: np.ndarray, rounds: int, decay: float) -> GradeModel:
    """Maximum likelihood with squared weights as penalty, by Adam over all rows."""
    top = max(1, int(grades.max()))
    row = np.repeat(np.arange(len(grades)), np.diff(first))
    kept = np.bincount(places, minlength=FEATURES) >= 5  # a feature of fewer rated texts says nothing about others
    some = kept[places]
    places, values, row = places[some], values[some], row[some]
    shares = np.clip([np.mean(grades > k) for k in range(top)], 1e-3, 1 - 1e-3)
    steps = np.log((1 - shares) / shares)
    theta = np.r_[steps[0], np.log(np.maximum(np.diff(steps), 0.1))]
    x = np.r_[np.zeros(FEATURES), theta]
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for k in range(1, rounds + 1):
        thresholds = np.cumsum(np.r_[x[FEATURES], np.exp(x[FEATURES + 1 :])])
        standing = np.bincount(row, values * x[places], len(grades))
        above = np.c_[np.ones(len(grades)), GradeModel(x, thresholds).above(standing), np.zeros(len(grades))]
        at = np.arange(len(grades))
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-9)
        slope = above * (1 - above)
        pull = (slope[at, grades] - slope[at, grades + 1]) / chance
        part = np.zeros((len(grades), top + 2))
        part[at, grades] -= slope[at, grades] / chance
        part[at, grades + 1] += slope[at, grades + 1] / chance
        moved = part[:, 1:-1].mean(0)
        gradient = np.r_[
            -np.bincount(places, values * pull[row], FEATURES) / len(grades) + decay * x[:FEATURES],
            -moved.sum(), -np.cumsum(moved[::-1])[::-1][1:] * np.exp(x[FEATURES + 1 :]),
        ]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x -= 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return GradeModel(x[:FEATURES] * kept, np.cumsum(np.r_[x[FEATURES], np.exp(x[FEATURES + 1 :])]))


def grade_documents(documents: DataFrame, model: GradeModel, least: int = 2, chance: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, kept`` of every whole text.

    ``tail_probability`` is the chance of grade ``least`` or better; ``kept`` says it is at
    least ``chance``. A null text is graded as an empty one.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            places, values, first = text_features(batch.column("text"))
            row = np.repeat(np.arange(len(batch)), np.diff(first))
            above = model.above(np.bincount(row, values * model.weights[places], len(batch)))
            tail = above[:, min(least, above.shape[1]) - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(1)), pa.array(tail), pa.array(tail >= chance)],
                names=["doc_id", "expected_grade", "tail_probability", "kept"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        grade, "doc_id long, expected_grade double, tail_probability double, kept boolean"
    )
