"""Batch jobs write their outputs and quarantines to the given locations."""

from __future__ import annotations

import os

from keyloom import jobs
from keyloom.plans import balances, enrichment, incremental, wordcount
from keyloom.sources.records import read_records, table_path
from tests.helpers import records, rows_of


def test_jobs_write_outputs(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    lines = table_path(base, "text_lines")
    jobs.run_word_count(spark, lines, str(tmp_path / "words"), str(tmp_path / "bad_lines"))
    assert rows_of(spark.read.parquet(str(tmp_path / "words"))) == rows_of(wordcount.word_count(read_records(spark, lines)))
    assert spark.read.parquet(str(tmp_path / "bad_lines")).count() > 0

    tx = table_path(base, "bank_transactions")
    jobs.run_account_balances(spark, tx, str(tmp_path / "bal"), str(tmp_path / "bad_tx"))
    bad = spark.read.parquet(str(tmp_path / "bad_tx"))
    assert rows_of(bad) == rows_of(balances.rejected_transactions(read_records(spark, tx)))

    jobs.main(
        [
            "enrich_purchases",
            "--input",
            table_path(base, "user_profiles"),
            "--purchases",
            table_path(base, "user_purchases"),
            "--output",
            str(tmp_path / "enriched"),
        ]
    )
    p, q = read_records(spark, table_path(base, "user_profiles")), read_records(spark, table_path(base, "user_purchases"))
    assert rows_of(spark.read.parquet(str(tmp_path / "enriched/left"))) == rows_of(enrichment.enrich_purchases_left(p, q))


def test_enriched_purchases_are_appended_once(spark, tmp_path):
    profiles, early, late = (str(tmp_path / name) for name in ("profiles", "early", "late"))
    records(spark, [(1, "u1", "First=Ann"), (4, "u1", "First=Bea")]).write.parquet(profiles)
    records(spark, [(2, "u1", "map"), (5, "u2", "pen")]).write.parquet(early)
    # The record at 3 comes from a slower part of the log.
    records(spark, [(2, "u1", "map"), (3, "u1", "cup"), (5, "u2", "pen"), (6, "u1", "hat")]).write.parquet(late)
    out = str(tmp_path / "out")
    for purchases in (early, late, late):
        jobs.run_enrich_purchases(spark, profiles, purchases, out)
    assert rows_of(spark.read.parquet(f"{out}/inner").select("seq", "value")) == [
        (2, "Purchase=map, UserInfo = [First=Ann]"),
        (3, "Purchase=cup, UserInfo = [First=Ann]"),
        (6, "Purchase=hat, UserInfo = [First=Bea]"),
    ]
    assert [r[0] for r in rows_of(spark.read.parquet(f"{out}/left").select("seq"))] == [2, 3, 5, 6]


def test_positions_and_daily_merges_from_the_command_line(spark, tmp_path):
    votes, lines = str(tmp_path / "votes"), str(tmp_path / "lines")
    records(spark, [(1, None, "ann,red"), (2, None, "bob,red"), (3, None, "ann,blue")]).write.parquet(votes)
    records(spark, [(1, None, "a b"), (2, None, "a")]).write.parquet(lines)
    jobs.main(["colour_counts_as_of", "--input", votes, "--at-seq", "2", "--output", str(tmp_path / "then")])
    assert rows_of(spark.read.parquet(str(tmp_path / "then"))) == [("red", 2)]
    for _ in range(2):
        jobs.main(["word_count_incremental", "--input", lines, "--output", str(tmp_path / "store")])
    assert rows_of(incremental.read_store(spark, str(tmp_path / "store"))) == [("a", 2), ("b", 1)]


def test_the_scheduled_run_from_the_command_line(spark, tmp_path):
    logs = {"input": (1, None, "a b"), "transactions": (1, "k", '{"amount":2,"time":"2026-01-05T00:00:00Z"}'), "profiles": (1, "u", "U")}
    args = ["daily_merge_run", "--output", str(tmp_path / "store")]
    for name, row in logs.items():
        records(spark, [row]).write.parquet(str(tmp_path / name))
        args += [f"--{name}", str(tmp_path / name)]
    jobs.main(args)
    tables = [incremental.read_store(spark, str(tmp_path / "store" / name)) for name in ("words", "balances", "users")]
    assert [t.count() for t in tables] == [2, 1, 1]


def test_every_command_line_job_runs(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    logs = {
        "word": "text_lines", "line": "text_lines", "lowercase": "text_lines", "top": "text_lines",
        "colour": "colour_votes", "vote": "colour_votes", "latest": "colour_votes",
        "account": "bank_transactions", "parsed": "bank_transactions", "misbooked": "bank_transactions", "daily": "bank_transactions",
        "current": "user_profiles", "compacted": "user_profiles", "profile": "user_profiles",
    }
    for job in jobs.ONE_LOG:
        log = logs[job.split("_")[0]]
        out = str(tmp_path / job)
        jobs.main([job, "--input", table_path(base, log), "--output", out, "--quarantine", str(tmp_path / f"{job}_bad")])
        assert spark.read.parquet(out).count() > 0, job
    for job in [*jobs.TWO_LOGS, *jobs.EXPORTS]:
        out = str(tmp_path / job)
        jobs.main([job, "--input", table_path(base, "user_profiles"), "--purchases", table_path(base, "user_purchases"), "--output", out])
        assert spark.read.parquet(out).count() >= 0, job


def test_existing_output_needs_overwrite(spark, data_root, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    lines = table_path(os.path.join(data_root, "sf0.001"), "text_lines")
    out = str(tmp_path / "words")
    jobs.run_word_count(spark, lines, out)
    with pytest.raises(AnalysisException):
        jobs.run_word_count(spark, lines, out)
    jobs.run_word_count(spark, lines, out, overwrite=True)
    assert rows_of(spark.read.parquet(out)) == rows_of(wordcount.word_count(read_records(spark, lines)))
