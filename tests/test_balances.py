"""Account balances: lenient amounts, strict times, late and repeated records."""

from __future__ import annotations

import json

from keyloom.plans import balances
from tests.helpers import records, rows_of


def tx(name, amount, time):
    return json.dumps({"name": name, "amount": amount, "time": time}, separators=(",", ":"))


ROWS = [
    (1, "a", tx("a", 10, "2024-01-01T00:00:00.100Z")),
    (2, "b", tx("b", 0, "2024-01-01T00:00:00Z")),
    (3, "a", tx("a", 99, "2024-01-01T00:00:00Z")),
    (4, "a", tx("b", -9, "2024-01-01T00:00:00.123999999Z")),
    (5, "b", tx("b", 0, "2024-01-01T00:00:00Z")),
    (6, "c", tx("c", 5, "1969-12-31T23:59:59Z")),
]


def test_changelog_rows(spark):
    got = balances.account_balances_changelog(records(spark, ROWS), rows_per_split=1)
    assert rows_of(got) == [
        (1, "a", 1, 10, "2024-01-01T00:00:00.100Z"),
        (2, "b", 1, 0, "2024-01-01T00:00:00Z"),
        (3, "a", 2, 109, "2024-01-01T00:00:00.100Z"),
        (4, "a", 3, 100, "2024-01-01T00:00:00.123Z"),
        (5, "b", 2, 0, "2024-01-01T00:00:00Z"),
        (6, "c", 1, 5, "1970-01-01T00:00:00Z"),
    ]


def test_json_export(spark):
    got = dict(rows_of(balances.account_balances_json(records(spark, ROWS))))
    assert got["a"] == '{"count":3,"balance":100,"time":"2024-01-01T00:00:00.123Z"}'


def test_amount_coercion(spark):
    amounts = ["12", "12.9", "-12.9", '"12"', '"x"', "true", "null", "3000000000", '"7.5"', "1e2", "false", "{}", "[]"]
    rows = [(i + 1, "k", '{"amount":%s,"time":"2024-01-01T00:00:00Z"}' % a) for i, a in enumerate(amounts)]
    got = [r[2] for r in sorted(rows_of(balances.parsed_transactions(records(spark, rows))))]
    assert got == [12, 12, -12, 12, 0, 1, 0, 3_000_000_000, 7, 100, 0, 0, 0]


def test_rejections_in_rule_order(spark):
    rows = [
        (1, "k", "not json"),
        (2, "k", "[1,2,3]"),
        (3, "k", '{"time":"2024-01-01T00:00:00Z"}'),
        (4, "k", '{"amount":1}'),
        (5, "k", '{"amount":1,"time":"2024-01-01"}'),
        (6, "k", '{"amount":1,"time":null}'),
        (7, "k", '{"amount":1,"time":"2024-01-01 00:00:00Z"}'),
        (8, "k", '{"amount":1,"time":"2024-01-01T00:00:00+01:00"}'),
        (9, "k", '{"amount":1,"time":"2024-02-30T00:00:00Z"}'),
        (10, "k", ""),
        (11, None, "x"),
        (12, "k", None),
        (13, "k", '{"amount":"x","time":"2024-01-01T00:00:00.5Z"}'),
    ]
    got = [(r[0], r[3]) for r in rows_of(balances.rejected_transactions(records(spark, rows)))]
    assert got == [
        (1, "not a json object"),
        (10, "not a json object"),
        (2, "not a json object"),
        (3, "missing amount"),
        (4, "missing time"),
        (5, "bad time"),
        (6, "bad time"),
        (7, "bad time"),
        (8, "bad time"),
        (9, "bad time"),
    ]
    assert [r[:3] for r in rows_of(balances.parsed_transactions(records(spark, rows)))] == [(13, "k", 0)]


def test_late_repeated_and_overdrawn(spark):
    rows = [
        (1, "a", tx("a", 5, "2024-01-01T00:00:10Z")),
        (2, "a", tx("a", -8, "2024-01-01T00:00:05Z")),
        (3, "a", tx("a", 5, "2024-01-01T00:00:10Z")),
        (3, "a", tx("a", 5, "2024-01-01T00:00:10Z")),
        (4, "a", tx("a", -9, "2024-01-01T00:00:10Z")),
    ]
    df = records(spark, rows)
    assert rows_of(balances.late_transactions(df, rows_per_split=1)) == [(2, "a", 1704067205000, 5000)]
    assert rows_of(balances.repeated_transactions(df)) == [(3, "a", 1)]
    assert rows_of(balances.overdrawn_accounts(df)) == [("a", 2, -7)]
    assert rows_of(balances.account_balances(df)) == [("a", 4, -7, "2024-01-01T00:00:10Z")]


def test_daily_closing_balances(spark):
    import datetime as dt

    def at(day, hour):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    rows = [
        (1, "a", tx("a", 10, "2024-01-01T00:00:00Z"), at(1, 1)),
        (2, "a", tx("a", 5, "2024-01-01T00:00:09Z"), at(1, 23)),
        (3, "a", tx("a", -20, "2024-01-01T00:00:05Z"), at(2, 0)),
        (4, "a", "not json", at(3, 0)),
        (5, "b", tx("b", 7, "2024-01-02T00:00:00.5Z"), at(2, 12)),
    ]
    for split in (None, 1):
        got = rows_of(balances.daily_closing_balances(records(spark, rows), rows_per_split=split))
        assert got == [
            ("a", dt.datetime(2024, 1, 1), 2, 15, "2024-01-01T00:00:09Z"),
            ("a", dt.datetime(2024, 1, 2), 3, -5, "2024-01-01T00:00:09Z"),
            ("b", dt.datetime(2024, 1, 2), 1, 7, "2024-01-02T00:00:00.500Z"),
        ]


def test_values_that_only_look_valid(spark):
    good = '{"amount":%s,"time":"2024-01-01T00:00:00Z"}'
    rows = [
        (1, "k", good % 1 + " junk"),
        (2, "k", good % 1 + good % 2),
        (3, "k", good % 1 + "," + good % 2),
        (4, "k", '{"amount":1,"time":"2024-01-01T00:00:00Z\\n"}'),
        (5, "k", '{"amount":1,"amount":2,"time":"2024-01-01T00:00:00Z"}'),
        (6, "k", good % '"12d"'),
        (7, "k", good % '"0x1p3"'),
        (8, "k", good % '"9007199254740993.5"'),
        (9, "k", " " + good % '"-7.9"' + " "),
    ]
    log = records(spark, rows)
    assert [r[0] for r in rows_of(balances.rejected_transactions(log).select("seq"))] == [1, 2, 3, 4]
    got = rows_of(balances.parsed_transactions(log).select("seq", "amount"))
    assert got == [(5, 2), (6, 0), (7, 0), (8, 9007199254740993), (9, -7)]


def test_text_behind_an_object_is_rejected(spark):
    good = '{"amount":5,"time":"2026-01-05T00:00:00Z","memo":"a ] b"}'
    behind = ["", ",0]", ",1] junk", ',"e":0}', ',0],"e":0}', "]", "}", " ", "\n", ",0] ]"]
    parsed = balances.rejected_transactions(records(spark, [(i, "a", good + b) for i, b in enumerate(behind)]))
    assert {r[0] for r in rows_of(parsed.select("seq"))} == {i for i, b in enumerate(behind) if b.strip()}
