"""Colour votes: parsing, the allow-list, retraction and the zero row."""

from __future__ import annotations

from keyloom.plans import colours
from tests.helpers import records, rows_of

VOTES = [
    (1, None, "u1,blue"),
    (2, None, "u2,green"),
    (3, None, "u1,red"),
    (4, None, "u3,red"),
    (5, None, "u2,yellow"),
    (6, None, "nocomma"),
    (7, None, "u4,Red"),
    (8, None, "u4, red"),
    (9, None, "u5,green,x"),
    (10, None, ",red"),
    (11, None, "u3,red"),
]


def test_changelog(spark):
    for split in (None, 2):
        got = colours.colour_counts_changelog(records(spark, VOTES), rows_per_split=split)
        assert sorted(rows_of(got)) == [
            (1, 1, "blue", 1),
            (2, 1, "green", 1),
            (3, 0, "blue", 0),
            (3, 1, "red", 1),
            (4, 1, "red", 2),
            (9, 1, "green", 2),
            (10, 1, "red", 3),
        ]


def test_final_table_keeps_emptied_colour(spark):
    got = colours.colour_counts(records(spark, VOTES))
    assert rows_of(got) == [("blue", 0), ("green", 2), ("red", 3)]


def test_errors_are_quarantined(spark):
    bad = [(1, "k", "a,"), (2, None, "a,,"), (3, None, ","), (4, None, None), (5, None, "a,,x"), (6, None, ",,")]
    got = colours.invalid_votes(records(spark, bad))
    assert [(r[0], r[3]) for r in rows_of(got)] == [
        (1, "too few fields"),
        (2, "too few fields"),
        (3, "too few fields"),
        (4, "null value"),
        (6, "too few fields"),
    ]
    assert rows_of(colours.vote_fields(records(spark, bad))) == [(5, "a", "")]


def test_deltas_alternate_and_sum_to_counts(spark):
    got = rows_of(colours.vote_deltas(records(spark, VOTES)))
    assert got == sorted(
        [
            (1, "u1", "blue", 1),
            (2, "u2", "green", 1),
            (3, "u1", "blue", -1),
            (3, "u1", "red", 1),
            (4, "u3", "red", 1),
            (9, "u5", "green", 1),
            (10, "", "red", 1),
        ],
        key=repr,
    )


def test_latest_vote_and_as_of(spark):
    df = records(spark, VOTES)
    assert rows_of(colours.latest_vote_per_user(df)) == sorted(
        [("u1", "red", 3), ("u2", "green", 2), ("u3", "red", 11), ("u5", "green", 9), ("", "red", 10)], key=repr
    )
    assert rows_of(colours.colour_counts_as_of(df, 3)) == [("blue", 0), ("green", 1), ("red", 1)]
    assert rows_of(colours.colour_counts_as_of(df, 0)) == []
