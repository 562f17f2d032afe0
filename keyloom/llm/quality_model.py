"""Quality scores from an additive model that a reader can check table by table.

The score of a text is a sum of table entries: one table for each measure of
the text, and one for each of a few pairs of measures that matter together.
Shallow trees are boosted in turn over the measures, each on what the others
leave unexplained, and every tree is added into its measure's table, so that
no tree remains.  Scoring looks up bins and adds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What :func:`measure` returns, in this order.
MEASURES = [
    "words", "word_bytes", "longest_word", "capitals", "digits", "symbols", "stops", "exclamations", "commas",
    "other_letters", "distinct_words", "frequent_word", "distinct_pairs", "stutters", "repeated_lines", "line_words",
]
BINS = 32
PAIRS = 8
#: Weight that a leaf of a tree must have, and that is added to every leaf.
LEAST_WEIGHT = 2.0


def _bytes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


_CAPITALS, _DIGITS = np.arange(65, 91), np.arange(48, 58)
_SYMBOLS, _STOPS = _bytes("#$%&*+/<=>@[\\]^_`{|}~"), _bytes(".?:;")


class Model(NamedTuple):
    """Borders of the bins of each measure, a table for each measure and each pair, and the score of a typical text."""

    borders: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    typical: float


def measure(text: bytes) -> list[float]:
    """The :data:`MEASURES` of a whole text in UTF-8; most are shares of its words or letters."""
    words, lines = text.split(), text.split(b"\n")
    n, counts = max(len(words), 1), Counter(words)
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(len(text), 1)
    return [
        len(words),
        sum(map(len, words)) / n,
        max(map(len, counts), default=0),
        letters[_CAPITALS].sum() / size,
        letters[_DIGITS].sum() / size,
        letters[_SYMBOLS].sum() / n,
        letters[_STOPS].sum() / n,
        letters[33] / n,
        letters[44] / n,
        letters[128:].sum() / size,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        len(set(zip(words, words[1:]))) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        len(words) / len(lines),
    ]


def sampled_labels(labels: DataFrame, examples: int) -> DataFrame:
    """At most ``examples`` rows of each label of ``labels (doc_id, quality)``, by a hash of the id."""
    by_label = [labels.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for label in (0, 1)]
    return by_label[0].unionByName(by_label[1]).select("doc_id", "quality")


def fit(docs: DataFrame, labels: DataFrame, examples: int = 20_000, rounds: int = 200) -> Model:
    """Learn ``labels (doc_id, quality)`` of 0 or 1 from ``docs (doc_id, text)``.

    The tables are fitted on the driver to the measures of at most
    ``examples`` documents of each label, so the sample is bounded however
    large the corpus is; rows are weighted so that labels keep their shares.
    Every sixth of them decides how many rounds are best.  Null labels are left
    out and a null text is empty.  Without examples every score is 0.5.
    """
    labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    # Ids of the sample are few enough to go to every task; only their texts are measured.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sampled_labels(labels, examples)), "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py() or b"") for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["quality", "measures"])

    found = chosen.select(F.col("quality").cast("int"), "text").mapInArrow(run, "quality int, measures array<double>").toArrow()
    values = np.array(found["measures"].to_pylist(), float).reshape(-1, len(MEASURES))
    truth = found["quality"].to_numpy().astype(float)
    # Rows arrive in any order; sorted ones give the same model every time.
    order = np.lexsort((*values.T, truth))
    values, truth = values[order], truth[order]
    weights = np.array([sizes.get(c, 0) / max((truth == c).sum(), 1) for c in (0, 1)])[truth.astype(int)]
    return boosted(values, truth, weights / max(weights.mean(), 1e-12) if len(weights) else weights, rounds)


def boosted(values: np.ndarray, truth: np.ndarray, weights: np.ndarray, rounds: int, rate: float = 0.15, patience: int = 15) -> Model:
    """Boost tables of single measures in turn, then tables of the pairs that explain most of the rest."""
    typical_values = [np.unique(np.quantile(v, np.linspace(0, 1, BINS))) if len(v) else np.zeros(1) for v in values.T]
    borders = [(v[1:] + v[:-1]) / 2 for v in typical_values]
    bins = binned(values, borders)
    held = np.random.default_rng(0).permutation(len(truth)) % 6 == 0
    share = (truth @ weights + 1) / (weights.sum() + 2)
    typical = float(np.log(share / (1 - share)))
    logits = np.full(len(truth), typical)

    def boost(cells: list[np.ndarray], shape: tuple[int, ...], tree) -> list[np.ndarray]:
        """Tables after the round with the least loss on the rows held out; ``logits`` follows them."""
        nonlocal logits
        tables = [np.zeros(shape) for _ in cells]
        best, best_loss, since = [t.copy() for t in tables], loss(logits[held], truth[held], weights[held]), 0
        now = logits.copy()
        for _ in range(rounds):
            for cell, table in zip(cells, tables):
                step = -rate * tree(*slopes(cell, shape, now))[1]
                table += step
                now += step.ravel()[cell]
            reached = loss(now[held], truth[held], weights[held])
            since += 1
            if reached < best_loss - 1e-6:
                best, best_loss, since = [t.copy() for t in tables], reached, 0
            if since == patience:
                break
        logits = logits + sum((t.ravel()[c] for c, t in zip(cells, best)), np.zeros(len(truth)))
        return best

    def slopes(cell: np.ndarray, shape: tuple[int, ...], now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-now[~held]))
        size = int(np.prod(shape))
        first = np.bincount(cell[~held], weights[~held] * (chance - truth[~held]), size)
        second = np.bincount(cell[~held], weights[~held] * chance * (1 - chance), size)
        return first.reshape(shape), second.reshape(shape)

    tables = boost(list(bins.T), (BINS,), shallow_tree)
    cells = {(i, j): bins[:, i] * BINS + bins[:, j] for i, j in combinations(range(len(MEASURES)), 2)}
    gains = {pair: quadrants(*slopes(cell, (BINS, BINS), logits))[0] for pair, cell in cells.items()}
    pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    return Model(borders, tables, pairs, boost([cells[p] for p in pairs], (BINS, BINS), quadrants), typical)


def loss(logits: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> float:
    """Weighted mean of the negative logarithm of the chance given to the true label."""
    return float(weights @ np.logaddexp(0, np.where(truth > 0, -logits, logits)) / max(weights.sum(), 1e-12))


def _gain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.where(second >= LEAST_WEIGHT, first**2 / (second + LEAST_WEIGHT), 0)


def shallow_tree(first: np.ndarray, second: np.ndarray, depth: int = 2) -> tuple[float, np.ndarray]:
    """The gain and the leaf values, for each bin, of a tree that cuts a row of bins up to ``depth`` times in a row."""
    whole = float(_gain(first.sum(), second.sum()))
    leaf = whole, np.full(len(first), first.sum() / (second.sum() + LEAST_WEIGHT))
    if not depth or len(first) < 2:
        return leaf
    left, weight = np.cumsum(first)[:-1], np.cumsum(second)[:-1]
    gains = _gain(left, weight) + _gain(first.sum() - left, second.sum() - weight)
    cut = int(np.argmax(gains)) + 1
    if gains[cut - 1] <= whole:
        return leaf
    sides = [shallow_tree(first[s], second[s], depth - 1) for s in (slice(cut), slice(cut, None))]
    return sides[0][0] + sides[1][0], np.concatenate([sides[0][1], sides[1][1]])


def quadrants(first: np.ndarray, second: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the leaf values of the tree that best cuts a square of bins once on each side."""

    def corners(cells: np.ndarray) -> list[np.ndarray]:
        upper = cells.cumsum(0).cumsum(1)
        a, rows, columns = upper[:-1, :-1], upper[:-1, -1:], upper[-1:, :-1]
        return [a, rows - a, columns - a, upper[-1, -1] - rows - columns + a]

    sums, weights = corners(first), corners(second)
    gains = sum(_gain(s, w) for s, w in zip(sums, weights))
    at = np.unravel_index(np.argmax(gains), gains.shape)
    values = [s[at] / (w[at] + LEAST_WEIGHT) for s, w in zip(sums, weights)]
    low = [np.arange(BINS) <= cut for cut in at]
    return float(gains[at]), np.where(low[0][:, None], np.where(low[1], values[0], values[1]), np.where(low[1], values[2], values[3]))


def binned(values: np.ndarray, borders: list[np.ndarray]) -> np.ndarray:
    """The bin of every value of every measure."""
    return np.stack([np.searchsorted(b, v, side="right") for b, v in zip(borders, values.T)], axis=1)


def scores(values: np.ndarray, model: Model) -> np.ndarray:
    """The chance of label 1 for each row of measures."""
    bins = binned(values, model.borders)
    logits = np.full(len(values), model.typical)
    for i, table in enumerate(model.tables):
        logits += table[bins[:, i]]
    for (i, j), table in zip(model.pairs, model.pair_tables):
        logits += table[bins[:, i], bins[:, j]]
    return 1 / (1 + np.exp(-logits))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, from 0 to 1, to ``docs (text, ...)``, replacing a column of that name.

    The whole text counts; a null text is empty, and empty texts have a score too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py() or b"") for t in texts.cast(pa.binary())]
        return pa.array(scores(np.array(rows, float).reshape(-1, len(MEASURES)), shared.value))

    return docs.withColumn("score", judge("text"))
