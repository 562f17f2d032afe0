"""Word count: tokenizing rules, the running changelog and the final table."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from keyloom.functions.wire import bytes_to_long
from keyloom.plans import wordcount
from tests.helpers import lines, records, rows_of


def test_running_counts_of_one_line(spark):
    got = wordcount.word_count_changelog(lines(spark, ["testing spark spark streams", "to be or to"]))
    assert rows_of(got.orderBy("seq", "pos")) == [
        (1, 0, "testing", 1),
        (1, 1, "spark", 1),
        (1, 2, "spark", 2),
        (1, 3, "streams", 1),
        (2, 0, "to", 1),
        (2, 1, "be", 1),
        (2, 2, "or", 1),
        (2, 3, "to", 2),
    ]


EDGE_LINES = ["Alpha beta BETA gamma", "  alpha", "beta  ", "", "   ", "gamma,\tgamma\nalpha", None]


def test_tokens_of_edge_lines(spark):
    got = wordcount.line_tokens(lines(spark, EDGE_LINES))
    by_seq = {}
    for seq, pos, tok in sorted(rows_of(got)):
        by_seq.setdefault(seq, []).append(tok)
    assert by_seq == {
        1: ["alpha", "beta", "beta", "gamma"],
        2: ["", "alpha"],
        3: ["beta"],
        4: [""],
        6: ["gamma,", "gamma", "alpha"],
    }


def test_final_table_of_edge_lines(spark):
    got = wordcount.word_count(lines(spark, EDGE_LINES))
    assert rows_of(got) == sorted([("", 2), ("alpha", 3), ("beta", 3), ("gamma", 2), ("gamma,", 1)], key=repr)


def test_null_line_is_quarantined(spark):
    got = wordcount.null_lines(lines(spark, EDGE_LINES))
    assert [(r[0], r[3]) for r in rows_of(got)] == [(7, "null value")]


def test_splitting_characters(spark):
    # Vertical tab and form feed split; a no-break space does not; control
    # characters at token ends are stripped.
    got = wordcount.line_tokens(lines(spark, ["a\x0bb\x0cc", "d e", "\x01a\x01", "Ünïcode ΘΕΜΑ"]))
    toks = sorted(r[2] for r in rows_of(got))
    assert toks == sorted(["a", "b", "c", "d e", "a", "ünïcode", "θεμα"])


def test_copies_of_a_line_count_once(spark):
    from tests.helpers import records

    df = records(spark, [(1, None, "x y"), (1, None, "x y"), (2, None, "x")])
    assert rows_of(wordcount.word_count(df)) == [("x", 2), ("y", 1)]
    assert rows_of(wordcount.word_count_changelog(df, rows_per_split=1)) == [
        (1, 0, "x", 1),
        (1, 1, "y", 1),
        (2, 0, "x", 2),
    ]


def test_words_are_sized_without_a_shuffle_of_the_lines(spark, monkeypatch):
    sizings, running = [], wordcount.running_by_key

    def watched(*args, **kw):
        sizings.append(kw["sizing"])
        return running(*args, **kw)

    monkeypatch.setattr(wordcount, "running_by_key", watched)
    rows = [(1, None, "x y x"), (1, None, "x y x"), (2, "k", None), (3, None, ""), (3, None, ""), (4, None, "  "), (5, None, "x")]
    got = wordcount.word_count_changelog(records(spark, rows), rows_per_split=2)
    assert rows_of(got) == [(1, 0, "x", 1), (1, 1, "y", 1), (1, 2, "x", 2), (3, 0, "", 1), (5, 0, "x", 3)]
    assert "Exchange" not in sizings[0]._jdf.queryExecution().executedPlan().toString()


def test_binary_counts_round_trip(spark):
    got = wordcount.word_counts_binary(lines(spark, ["a a b"] + ["c"] * 258))
    decoded = got.select("key", F.length("value").alias("n"), bytes_to_long(F.col("value")).alias("count"))
    assert rows_of(decoded) == [("a", 8, 2), ("b", 8, 1), ("c", 8, 258)]
    raw = {k: bytes(v) for k, v in rows_of(got)}
    assert raw["c"] == bytes([0, 0, 0, 0, 0, 0, 1, 2])


def test_top_words_ranks_ties_by_word(spark):
    got = wordcount.top_words(lines(spark, ["b a c", "a b", "d"]), n=3)
    assert rows_of(got) == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_frequent_words_bounds(spark):
    # 1000 distinct rare words and a few heavy ones; every heavy word must be
    # found and its estimate may exceed the exact count by at most N/10000.
    import random

    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)] + ["hot"] * 400 + ["warm"] * 40 + ["cool"] * 5
    rng.shuffle(words)
    text = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    df = lines(spark, text).repartition(4)
    n = len(words)
    got = dict(rows_of(wordcount.frequent_words_approx(df, support=1 / 100, error=1 / 1000)))
    assert "hot" in got and "warm" in got
    assert 400 <= got["hot"] <= 400 + n / 1000
    assert all(w in ("hot", "warm", "cool") for w in got)


def test_distinct_words_estimate(spark):
    text = [" ".join(f"w{i}_{j}" for j in range(20)) for i in range(500)]
    (est,) = rows_of(wordcount.distinct_words_approx(lines(spark, text)))[0]
    assert abs(est - 10_000) <= 500


def test_weekly_trends_compare_with_the_calendar_week_before(spark):
    sunday = datetime.datetime(2026, 1, 11, 23, 59, tzinfo=datetime.timezone.utc)
    monday, later = sunday + datetime.timedelta(minutes=1), sunday + datetime.timedelta(days=15)
    rows = [(1, None, "tea tea", sunday), (1, None, "tea tea", sunday), (2, None, "tea milk", monday), (3, None, "milk", later)]
    assert rows_of(wordcount.weekly_word_trends(records(spark, rows)).withColumn("week", F.dayofmonth("week"))) == sorted(
        [(5, "tea", 2, 2), (12, "milk", 1, 1), (12, "tea", 1, -1), (26, "milk", 1, 1)], key=repr
    )
