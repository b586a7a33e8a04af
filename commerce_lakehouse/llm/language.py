"""Identify the language of texts in two steps: the language family, then the language within it.

Both steps decide between classes with one linear support vector machine per pair,
over the shares of hashed three-byte sequences in a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.words import ALPHANUMERIC, LOWER, small_batches, text_bytes

#: Closely related languages; one that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
UNKNOWN = "und"
FEATURES = 2048

_LETTER = ALPHANUMERIC & ~((np.arange(256) >= 48) & (np.arange(256) <= 57))
_CODES = np.where(_LETTER, LOWER, 32).astype(np.int64)


class LanguageModel:
    """Weights of the pairwise machines of each step, as fitted by ``fit_languages``."""

    def __init__(self, languages: list[str]):
        self.steps: dict[str, list[str]] = {"": []}
        for language in sorted(languages):
            family = next((f for f, some in FAMILIES.items() if language in some), language)
            self.steps.setdefault(family, []).append(language)
        self.steps[""] = sorted(set(self.steps) - {""})
        self.machines: dict[tuple[str, str], tuple[np.ndarray, float]] = {}

    def pairs(self) -> Iterator[tuple[str, str, tuple[str, ...], tuple[str, ...]]]:
        """Each machine's two classes and the languages that belong to them."""
        for step, classes in self.steps.items():
            for a, b in combinations(classes, 2):
                yield a, b, *((tuple(self.steps[x]) if not step else (x,)) for x in (a, b))

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure its weakest decision is, from 0 to 1."""
        codes, letters, rows, starts = _codes(column)
        n = len(column)
        if not self.steps[""]:  # nothing was learned
            return [UNKNOWN] * n, np.zeros(n)
        margins = {}
        for pair, (weights, bias) in self.machines.items():
            total = np.zeros(n)
            if len(starts):
                total[rows] = np.add.reduceat(weights[codes], starts) / np.maximum(letters[rows], 1)
            margins[pair] = total + bias
        family, sure = self._decide(self.steps[""], margins, n)
        names, score = np.full(n, UNKNOWN, object), np.zeros(n)
        for k, step in enumerate(self.steps[""]):
            language, within = self._decide(self.steps[step], margins, n)
            here = (family == k) & (letters > 0)
            names[here] = np.array(self.steps[step], object)[language[here]]
            score[here] = np.minimum(sure, within)[here]
        return names.tolist(), score

    @staticmethod
    def _decide(classes: list[str], margins: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most pairs, by margin where equal; and the sigmoid of its smallest margin."""
        wins, least = np.zeros((len(classes), n)), np.full((len(classes), n), 10.0)
        for (i, a), (j, b) in combinations(enumerate(classes), 2):
            margin = margins[a, b]
            for k, own in ((i, -margin), (j, margin)):
                wins[k] += (own > 0) + np.tanh(own) / (4 * len(classes))
                least[k] = np.minimum(least[k], own)
        best = wins.argmax(0)
        return best, 1 / (1 + np.exp(-4 * np.clip(least[best, np.arange(n)], -10, 10)))


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed sequences around each byte of a letter, letters per row, and the rows with letters and their first code."""
    data, offsets = text_bytes(column)
    low = offsets[0]
    inner = _CODES[data[low : offsets[-1]]]
    before, after = np.empty_like(inner), np.empty_like(inner)
    before[1:], after[:-1] = inner[:-1], inner[1:]
    edges = np.unique(offsets - low)
    before[edges[edges < len(inner)]] = 32
    after[edges[edges > 0] - 1] = 32
    at = np.flatnonzero(inner != 32)
    codes = (((before * 257 + inner) * 263 + after) * 2654435761 >> 12) % FEATURES
    first = np.searchsorted(at, offsets - low)
    letters = np.diff(first)
    ascii_letters = np.diff(np.searchsorted(np.flatnonzero((inner != 32) & (inner < 128)), offsets - low))
    for row in np.flatnonzero((letters > 0) & (ascii_letters == 0)).tolist():  # non-ASCII bytes may be symbols
        if not any(c.isalpha() for c in column[row].as_py()):
            letters[row] = 0
    rows = np.flatnonzero(np.diff(first) > 0)
    return codes[at], letters, rows, first[:-1][rows]


def fit_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit on whole texts with a ``lang``; at most about ``per_language`` texts each, chosen by hash.

    The machines are fitted on the driver, which holds 8 KB for each chosen text.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    model = LanguageModel(list(counts))
    if len(counts) < 2:
        return model
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, int(1e6 * per_language / n) + 1)))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < share[F.col("lang")])

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            codes, letters, rows, starts = _codes(batch.column("text"))
            stops, some = np.r_[starts[1:], len(codes)], letters[rows] > 0
            rows, starts, stops = rows[some], starts[some], stops[some]
            found = [np.bincount(codes[a:b], minlength=FEATURES) / letters[r] for r, a, b in zip(rows, starts, stops, strict=True)]
            found = pa.array([x.astype(np.float32).tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows)), found], names=["lang", "shares"])

    rows = chosen.mapInArrow(shares, "lang string, shares binary").toArrow()
    langs = np.array(rows["lang"].to_pylist(), object)
    matrix = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float32).reshape(-1, FEATURES)
    for a, b, left, right in model.pairs():
        some = np.isin(langs, left + right)
        model.machines[a, b] = _machine(matrix[some], np.where(np.isin(langs[some], right), 1, -1))
    return model


def _machine(matrix: np.ndarray, side: np.ndarray, penalty: float = 0.01, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss, by accelerated gradient descent."""
    scale = 1 / np.maximum(matrix.std(0), 1e-6)
    centre = matrix.mean(0) * scale
    x = np.c_[matrix * scale - centre, np.ones(len(matrix))].astype(np.float32)
    weigh = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        v = x.T @ (weigh * (x @ v))
        steepest = np.linalg.norm(v)
        v /= max(steepest, 1e-12)
    w = last = np.zeros(x.shape[1], np.float32)
    weigh, side = weigh.astype(np.float32), side.astype(np.float32)
    for k in range(rounds):
        ahead = w + np.float32(k / (k + 3)) * (w - last)
        slack = np.maximum(0, 1 - side * (x @ ahead))
        gradient = penalty * ahead - 2 * (x.T @ (weigh * side * slack))
        last, w = w, (ahead - gradient / np.float32(2.2 * steepest + penalty)).astype(np.float32)
    return w[:-1] * scale, float(w[-1] - w[:-1] @ centre)


def in_a_language(text: Column, model: LanguageModel) -> Column:
    """Whether the model finds a language in the text; a filter that moves no other column.

    A model that has learned no language names none, so any text with a letter counts.
    """

    def names_one(column: pa.Array) -> list[bool]:
        if not model.steps[""]:
            return (_codes(column)[1] > 0).tolist()
        return [name != UNKNOWN for name in model.predict(column)[0]]

    @F.arrow_udf("boolean")
    def known(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = small_batches(iter([pa.RecordBatch.from_arrays([column], names=["text"])]))
            yield pa.array([known for part in parts for known in names_one(part.column("text"))], pa.bool_())

    return known(text)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; ``und`` and 0 where it is null or has no letter."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
