"""The additive quality model: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from keyloom.llm import quality_model as model


def made_up(rng, good):
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
    kind = None if good else rng.choice(["symbols", "stutter", "capitals"])
    if kind == "symbols":
        words = [w + "$$" for w in words]
    if kind == "stutter":
        words = [w for w in words[:20] for _ in range(8)]
    text = " ".join(words)
    return text.upper() if kind == "capitals" else text


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 3 > 0), 1) for i in range(900)] + [(900, None, 1), (901, "", 1), (901, "", 1), (902, "word " * 200_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([*((i, int(i % 3 > 0)) for i in range(900) if i % 5), (900, 0), (901, None), (None, 1), (7777, 1)], "doc_id long, quality int")
    learned = model.fit(docs, labels)
    found = model.score(docs, learned).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id < 900 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    bounded = model.fit(docs, labels, examples=100)
    assert bounded.typical > 0  # rows stand for all rows of their label, so two thirds are still good
    assert [r.score for r in model.score(docs, model.fit(docs, labels.limit(0))).collect()] == [0.5] * len(rows)
    assert model.score(docs.limit(0), learned).count() == 0


def test_pairs_explain_what_single_measures_cannot():
    values = np.random.default_rng(3).random((6000, len(model.MEASURES)))
    truth = ((values[:, 2] > 0.5) ^ (values[:, 7] > 0.5)).astype(float)
    learned = model.boosted(values[:5000], truth[:5000], np.ones(5000), 200)
    assert learned.pairs[0] == (2, 7)
    assert ((model.scores(values[5000:], learned) > 0.5) == truth[5000:]).mean() > 0.95
