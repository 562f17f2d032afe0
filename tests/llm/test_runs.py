"""Periodic runs, against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np

from keyloom.llm import queries, runs


def brute_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            if len(run) >= max(6, 4 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def test_runs_equal_a_search_of_every_period():
    rng, total = random.Random(5), 0
    for _ in range(1500):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 70))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(words) + 1), rng.randint(1, 12)
            for i in range(at + period, min(len(words), at + rng.randint(3, 6) * period)):
                words[i] = words[i - period]
        expected = brute_runs(words)
        total += len(expected)
        assert runs.periodic_runs(np.array(words, np.int64), len(words)) == expected
    assert total > 500


def test_find_runs(spark, monkeypatch):
    long = "x y z " * 20_000
    texts = [None, "", " \n", "a a a a a", " a a\ta\n a a a", "the cat " * 4 + "sat", "q " + "b c d " * 5 + "b e", "a a a a a a b b b b b b b", "é é " * 6, long, long]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for at_once in (runs.WORDS_AT_ONCE, 3):
        monkeypatch.setattr(runs, "WORDS_AT_ONCE", at_once)
        found = runs.find_runs(docs).collect()
        assert [r.text for r in found] == texts
        assert [[tuple(x) for x in r.runs] for r in found] == [
            [], [], [], [], [(0, 6, 1)], [(0, 8, 2)], [(1, 16, 3)], [(0, 6, 1), (6, 7, 1)], [(0, 6, 1)], [(0, 60_000, 3)], [(0, 60_000, 3)]
        ]
        assert [r.collapsed for r in found] == ["", "", "", "a a a a a", "a", "the cat sat", "q b c d e", "a b", "é é", "x y z", "x y z"]
    assert runs.find_runs(docs.limit(0)).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 7 + "d e " * 5), (2, "a b " * 4 + "x y " * 4), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert found[1][1:6] == (3, 8, 7, 1, 7000) and found[2][1:6] == (2, 0, 8, 2, 4000)
    assert found[3][1:6] == (0, None, None, None, None) and found[3].runs_sha256 == found[3].collapsed_sha256
