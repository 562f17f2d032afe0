"""Language identification by a sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  Weights are learned
with follow-the-regularised-leader, whose L1 part leaves most of them zero and
whose L2 part keeps the rest small.  A temperature fitted on held-out examples
makes the scores probabilities.

These scores only compare the learned languages with each other.  Whether a
text is in any of them is told by how likely its n-grams are in the learned
texts of all languages together, so texts that mix languages are known too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
UNDETERMINED = "und"
#: Every text counts as if it had this many typical n-grams more, since a short one says little.
TYPICAL_NGRAMS = 300
#: A text is in no learned language if it is this many times further below the median than the lowest twentieth of held-out texts.
FURTHER_BELOW = 4
_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


class Model(NamedTuple):
    """Weights per feature and language, inverse document frequencies, the temperature, and what tells known texts.

    That is the logarithm of each feature's chance in the learned texts, its
    typical mean in a text, and the least mean of a known text.
    """

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float
    chances: np.ndarray
    typical: float
    least: float


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 1 to 3 characters of the whole text, and how often each occurs.

    Case is ignored and every ASCII character that is no letter counts as a space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    one = codes * _FACTORS[0]
    two = (one[:-1] ^ (codes[1:] + np.uint32(1))) * _FACTORS[1]
    three = (two[:-1] ^ (codes[2:] + np.uint32(2))) * _FACTORS[2]
    counts = np.bincount(np.concatenate([one, two, three]) >> np.uint32(16), minlength=FEATURES)
    found = counts.nonzero()[0]
    return found, counts[found]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their weights, which have length 1."""
    found, counts = ngram_features(text)
    return found, tf_idf_weights(found, counts, idf)


def tf_idf_weights(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[found]
    return values / max(np.sqrt(values @ values), 1e-12)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of all texts each feature occurs; tasks send at most one row per feature."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[ngram_features(text.as_py())[0]] += 1
        found = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["feature", "texts"])

    rows = docs.filter("text IS NOT NULL").select("text").mapInArrow(run, "feature long, texts long")
    summed = rows.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    total = np.zeros(FEATURES, np.int64)
    total[summed["feature"].to_numpy()] = summed["texts"].to_numpy()
    return total


def fit(labelled: DataFrame, examples: int = 1500, passes: int = 2, l1: float = 1e-3, l2: float = 1e-3, rate: float = 2.0) -> Model:
    """Learn the languages in ``labelled (text, lang)``; rows without text or language are left out.

    Document frequencies come from all rows.  The weights are fitted on about
    ``examples`` texts of each language, spread over all of its rows by a hash
    of the text; every sixth of them is held out to fit the temperature.
    """
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((FEATURES, 0)), np.ones(FEATURES), 1.0, np.zeros(FEATURES), 0.0, 0.0)
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(rows))) + 1
    share = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, examples / sizes[lang])))), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    weights = rows.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [tf_idf(t.as_py(), weights.value) for t in batch.column(0)]
            counts = [ngram_features(t.as_py())[1].astype(np.uint32).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([f.astype(np.uint32).tobytes() for f, _ in pairs], pa.binary()), pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary()), pa.array(counts, pa.binary())],
                ["lang", "draw", "features", "values", "counts"],
            )

    # Copies of one text have one hash, so a text that is repeated very often is taken once.
    sample = rows.withColumn("draw", draw).filter(F.col("draw") < share).dropDuplicates(["draw", "lang"]).select("text", "lang", "draw")
    table = sample.mapInArrow(run, "lang string, draw double, features binary, values binary, counts binary").toArrow().sort_by([("draw", "ascending"), ("lang", "ascending")])
    order = np.random.default_rng(0).permutation(table.num_rows)
    found = [np.frombuffer(x, np.uint32) for x in table["features"].to_pylist()]
    values = [np.frombuffer(x, np.float32) for x in table["values"].to_pylist()]
    labels = np.array([languages.index(x) for x in table["lang"].to_pylist()], np.int64)
    held = order[: len(order) // 6]
    learned = follow_the_regularised_leader(found, values, labels, order[len(held) :], len(languages), passes, l1, l2, rate)
    logits = np.array([values[i] @ learned[found[i]] for i in held]).reshape(-1, len(languages))
    counts = [np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()]
    chances = ngram_chances(found, counts, labels, order[len(held) :], len(languages))
    typical, least = fitted_familiarity([found[i] for i in held], [counts[i] for i in held], chances)
    return Model(languages, learned.astype(np.float32), idf, fitted_temperature(logits, labels[held]), chances, typical, least)


def ngram_chances(found, counts, labels: np.ndarray, order, classes: int) -> np.ndarray:
    """The logarithm of each feature's chance, as the mean over the languages."""
    total = np.full((classes, FEATURES), 0.5)
    for i in order:
        total[labels[i], found[i]] += counts[i]
    return np.log((total / total.sum(axis=1, keepdims=True)).mean(axis=0))


def familiarity(found: np.ndarray, counts: np.ndarray, chances: np.ndarray, typical: float) -> float:
    """How likely the n-grams of a text are in the learned languages, as a mean of logarithms."""
    return float((chances[found] @ counts + TYPICAL_NGRAMS * typical) / (counts.sum() + TYPICAL_NGRAMS))


def fitted_familiarity(found, counts, chances: np.ndarray) -> tuple[float, float]:
    """The typical mean of held-out texts, and a least one that keeps them but for rare outliers."""
    if not found:
        return 0.0, -np.inf
    typical = float(np.median([chances[f] @ c / max(c.sum(), 1) for f, c in zip(found, counts)]))
    means = [familiarity(f, c, chances, typical) for f, c in zip(found, counts)]
    return typical, typical - FURTHER_BELOW * (typical - float(np.quantile(means, 0.05)))


def follow_the_regularised_leader(found, values, labels, order, classes: int, passes: int, l1: float, l2: float, rate: float) -> np.ndarray:
    """Per-coordinate FTRL-proximal updates over the examples in ``order``."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(rows) -> np.ndarray:
        kept = np.abs(z[rows]) > l1
        return np.where(kept, (np.sign(z[rows]) * l1 - z[rows]) / ((1 + np.sqrt(n[rows])) / rate + l2), 0.0)

    for _ in range(passes):
        for i in order:
            rows = found[i]
            now = weights(rows)
            off = softmax(values[i] @ now)
            off[labels[i]] -= 1
            slope = np.outer(values[i], off)
            grown = n[rows] + slope**2
            z[rows] += slope - (np.sqrt(grown) - np.sqrt(n[rows])) / rate * now
            n[rows] = grown
    return weights(slice(None))


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fitted_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the held-out labels are most likely."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def keep_known(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs (text, lang, ...)`` with a letter and in the learned languages.

    ``lang`` becomes the language that the text is written in, whatever it was labelled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def known(texts: pa.Array) -> pa.Array:
        m = shared.value

        def judge(text: str | None) -> str | None:
            if not text or not m.languages or not _LETTER.search(text):
                return None
            found, counts = ngram_features(text)
            if familiarity(found, counts, m.chances, m.typical) < m.least:
                return None
            return m.languages[int((tf_idf_weights(found, counts, m.idf) @ m.weights[found]).argmax())]

        return pa.array([judge(t.as_py()) for t in texts], pa.string())

    # A generator, since a filter would be pushed below the column and judge every text again.
    row = F.struct(*[F.col("_known").alias(c) if c == "lang" else F.col(c) for c in docs.columns])
    return docs.withColumn("_known", known("text")).select(F.inline(F.when(F.col("_known").isNotNull(), F.array(row))))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs (text, ...)``, replacing columns of these names.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        m = shared.value
        names, scores = [], []
        for text in texts:
            text = text.as_py()
            if not text or not m.languages or not _LETTER.search(text):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            found, values = tf_idf(text, m.idf)
            chances = softmax(values @ m.weights[found] / m.temperature)
            names.append(m.languages[int(chances.argmax())])
            scores.append(float(chances.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    found = docs.withColumn("_found", classify("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
