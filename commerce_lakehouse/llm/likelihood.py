"""Score texts with a word-pair language model by deleted interpolation.

The chance of a word after another mixes the shares counted for the pair, for the word
alone and for any word. How much each weighs depends on how often the first word was
seen, and is learned by expectation-maximisation on texts whose counts are left out.

Counting goes by slices: a slice is the documents of one hash value, about 12 MB of text.
Each slice asks for the counts of its distinct words and pairs, by sorted hash. Ranges
of hashes are summed over all slices, and every slice gets its counts back in the order
it asked. So nothing but sums over the whole corpus decides, and no task holds its vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lakehouse.llm.tables import sorted_groups, written
from commerce_lakehouse.llm.words import VISIBLE, Words, mix

SLICE_BYTES = 12_000_000
#: Distinct words or pairs of all slices that one range of hashes should hold.
RANGE_ENTRIES = 1_500_000
#: One slice in so many is left out to learn the mixture weights.
LEFT_OUT = 10
_CLASSES = 40
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


class SliceText:
    """A slice's tokens (words, then one end per text), its distinct words and pairs, and where each stands."""

    def __init__(self, column: pa.ChunkedArray):
        words = Words(pc.fill_null(column, "").combine_chunks(), VISIBLE)
        sizes = np.diff(words.first) + 1
        self.stops = np.cumsum(sizes)
        tokens = np.insert(words.hashes, words.first[1:], _END)
        before = np.r_[_START, tokens[:-1]]
        before[self.stops[:-1]] = _START
        self.rows = np.repeat(np.arange(len(sizes)), sizes)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before * np.uint64(31) + tokens), return_inverse=True)
        self.starts = np.r_[0, self.stops[:-1]]

    def context(self, counts: np.ndarray) -> np.ndarray:
        """How often the word before each token was seen; a text begins as often as one ends."""
        seen = np.r_[0, counts[self.word[:-1]]]
        seen[self.starts] = counts[np.searchsorted(self.words, _END)]
        return seen


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in four bytes each, or eight where one needs them; all lowest bytes come first, which compresses well."""
    width = 4 if numbers.max(initial=0) < 1 << 32 else 8
    return bytes([width]) + numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _unpacked(content: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(content.as_buffer(), np.uint8)
    width = int(data[0])
    return np.ascontiguousarray(data[1:].reshape(width, -1).T).view(f"<u{width}").ravel()


def score_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every text, learning from those with ``learn``.

    Tokens are runs without ASCII white space, ``A-Z`` lower-cased, and one end per
    text; a null text has only the end. ``n_known`` counts tokens seen in learning,
    of ``train_tokens`` in all. Scores are sums of log10 chances: ``base_score`` by
    single words with half a count added to each, ``score`` by the mixed model.

    Words are told apart by at least 41 bits of their hash, and by one more
    whenever the corpus doubles.
    """
    texts = documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(LEFT_OUT, -(-size // SLICE_BYTES))
    bits = max(1, int(np.ceil(np.log2(max(1, size / 6 / RANGE_ENTRIES)))))
    sliced = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "slice"):
            text = SliceText(group["text"])
            learn = group["learn"].to_numpy()[text.rows].astype(np.float64)
            for kind, entries, place in ((1, text.words, text.word), (2, text.pairs, text.pair)):
                seen = np.bincount(place, learn, len(entries))
                cuts = np.searchsorted(entries >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
                inner = (entries << np.uint64(bits)) >> np.uint64(24)
                spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(kind << 32) + k for k in range(2**bits)], pa.int64()), pa.array([group["slice"][0].as_py()] * 2**bits, pa.int64()),
                     pa.array([_packed(np.bincount((inner[a:b] >> np.uint64(32)).astype(np.int64), minlength=256)) for a, b in spans], pa.binary()),
                     pa.array([inner[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary()),
                     pa.array([_packed(seen[a:b]) for a, b in spans], pa.binary())],
                    names=["range", "slice", "high", "low", "seen"],
                )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "range"):
            number = group["range"][0].as_py()
            asked = [np.frombuffer(x.as_buffer(), "<u4") for x in group["low"]]
            high = [np.repeat(np.arange(256, dtype=np.uint64), _unpacked(x)) for x in group["high"]]
            entries = (np.concatenate(high) << np.uint64(32)) | np.concatenate(asked)
            seen = np.concatenate([_unpacked(x) for x in group["seen"]]).astype(np.float64)
            sizes = np.array([len(x) for x in asked])
            left_out = group["slice"].to_numpy() % LEFT_OUT == LEFT_OUT - 1
            _, place = np.unique(entries, return_inverse=True)
            total = np.bincount(place, seen)
            rest = total - np.bincount(place, seen * np.repeat(left_out, sizes), len(total))
            stops = np.cumsum(sizes)
            spans = [place[b - n : b] for b, n in zip(stops, sizes, strict=True)]
            first = np.arange(len(sizes)) == 0
            sums = [(total > 0).sum(), total.sum(), rest.sum()] if number >> 32 == 1 else [0, 0, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sizes), number)), group["slice"].combine_chunks(),
                 pa.array([_packed(total[x]) for x in spans], pa.binary()),
                 pa.array([_packed(rest[x]) if out else None for x, out in zip(spans, left_out, strict=True)], pa.binary()),
                 *(pa.array(np.where(first, int(x), 0)) for x in sums)],
                names=["range", "slice", "total", "rest", "n_words", "n_tokens", "n_rest"],
            )

    answers = written(
        sliced.repartition("slice").sortWithinPartitions("slice")
        .mapInArrow(ask, "range long, slice long, high binary, low binary, seen binary")
        .repartition("range").sortWithinPartitions("range")
        .mapInArrow(answer, "range long, slice long, total binary, rest binary, n_words long, n_tokens long, n_rest long")
    )
    words, tokens, rest = (int(x or 0) for x in answers.agg(F.sum("n_words"), F.sum("n_tokens"), F.sum("n_rest")).first())
    none = F.lit(None)
    both = sliced.select(
        "slice", F.lit(0).cast("long").alias("range"), "doc_id", "text", "learn", none.cast("binary").alias("total"), none.cast("binary").alias("rest")
    ).unionAll(answers.select("slice", "range", none.cast("long"), none.cast("string"), none.cast("boolean"), "total", "rest"))

    def together(frame: DataFrame) -> DataFrame:
        return frame.repartition("slice").sortWithinPartitions("slice", "range")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "slice"):
            docs, text, single, pair = _with_counts(group, "rest")
            chances = _chances(text, single, pair, rest, words)
            some = docs["learn"].to_numpy()[text.rows]
            with np.errstate(divide="ignore"):
                steps = [np.maximum(-1, np.rint(4 * np.log2(p * (words + 1)))).astype(np.int64)[some] for p in chances[1:]]
            cells, n = np.unique(np.c_[chances[0][some], steps[0], steps[1]], axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, cells.T.copy()), pa.array(n)], names=["class", "pair", "single", "n"])

    tuning = together(both.filter(F.col("slice") % LEFT_OUT == LEFT_OUT - 1))
    cells = tuning.mapInArrow(compare, "class long, pair long, single long, n long").groupBy("class", "pair", "single").agg(F.sum("n").alias("n"))
    weights = mixture_weights(np.array(cells.collect(), np.float64).reshape(-1, 4))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "slice"):
            docs, text, single, pair = _with_counts(group, "total")
            if not len(docs):
                continue
            own = single[text.word]
            kind, by_pair, by_word = _chances(text, single, pair, tokens, words)
            mixed = weights[kind, 0] * by_pair + weights[kind, 1] * by_word + weights[kind, 2] / (words + 1)
            base = np.log10((own + 0.5) / (tokens + 0.5 * (words + 1)))
            yield pa.RecordBatch.from_arrays(
                [docs["doc_id"].combine_chunks(), pa.array(text.stops - text.starts), pa.array(np.add.reduceat((own > 0).astype(np.int64), text.starts)),
                 pa.array(np.full(len(docs), tokens)), pa.array(np.add.reduceat(base, text.starts)), pa.array(np.add.reduceat(np.log10(mixed), text.starts))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return together(both).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def _with_counts(group: pa.Table, column: str) -> tuple[pa.Table, SliceText, np.ndarray, np.ndarray]:
    """A slice's documents, tokens, and the counts of its words and pairs."""
    ranges = group["range"].to_numpy()
    docs = group.slice(0, int(np.searchsorted(ranges, 1)))
    middle = int(np.searchsorted(ranges, 2 << 32))
    counts = [np.concatenate([np.zeros(0), *map(_unpacked, some)]) for some in (group[column][len(docs) : middle], group[column][middle:])]
    return docs, SliceText(docs["text"]), counts[0], counts[1]


def _chances(text: SliceText, single: np.ndarray, pair: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's context class, and its share after that context and among all tokens."""
    context = text.context(single)
    kind = np.minimum(_CLASSES - 1, np.ceil(np.log2(context + 1))).astype(np.int64)
    return kind, pair[text.pair] / np.maximum(context, 1), single[text.word] / max(1, tokens)


def mixture_weights(cells: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The weights of pair, word and uniform shares by context class, by expectation-maximisation.

    ``cells`` counts left-out tokens by class and by their two shares over the
    uniform one, in quarter steps of log2; -1 stands for no share. A class leans on
    all classes' weights with the strength of 20 tokens.
    """
    ratios = np.c_[np.where(cells[:, 1:3] < 0, 0, 2 ** (cells[:, 1:3] / 4)), np.ones(len(cells))]

    def fit(some: np.ndarray, prior: np.ndarray) -> np.ndarray:
        weights, n = prior / prior.sum(), cells[some, 3]
        for _ in range(rounds):
            parts = ratios[some] * weights
            weights = prior + (n[:, None] * parts / parts.sum(1, keepdims=True)).sum(0)
            weights /= weights.sum()
        return weights

    shared = fit(np.ones(len(cells), bool), np.array([0.4, 0.5, 0.1]))
    return np.array([fit(cells[:, 0] == k, 20 * shared) for k in range(_CLASSES)])
