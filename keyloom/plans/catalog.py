"""Each job bound to the tables of a data folder: ``f(spark, data_dir) -> DataFrame``.

A data folder holds one Parquet file per table (``text_lines.parquet``,
``colour_votes.parquet``, ...).  These functions read the tables with their
declared schemas and return the job's result without writing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.plans import balances, colours, enrichment, erasure, incremental, wordcount
from keyloom.session import fresh_location
from keyloom.sources.records import distinct_records, read_records, table_path, table_pattern
from keyloom.streaming import jobs


LOGS = ("text_lines", "colour_votes", "bank_transactions", "user_profiles", "user_purchases")
#: A first merge of a long history writes one version of the stored table for so many days.
DAYS_PER_VERSION = 30


def _log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, name))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.word_count(_log(spark, data_dir, "text_lines"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.line_tokens(_log(spark, data_dir, "text_lines"))


def lowercase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.lowercase_lines(_log(spark, data_dir, "text_lines"))


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.word_count_changelog(_log(spark, data_dir, "text_lines"))


def weekly_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.weekly_word_trends(_log(spark, data_dir, "text_lines"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.top_words(_log(spark, data_dir, "text_lines"))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.distinct_words_approx(_log(spark, data_dir, "text_lines"))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.frequent_words_approx(_log(spark, data_dir, "text_lines"))


def word_counts_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.word_counts_binary(_log(spark, data_dir, "text_lines"))


def _midpoint(records: DataFrame) -> int:
    """The audit point of the registered as-of runs: midway through the log's seq range."""
    lo, hi = records.agg(F.min("seq"), F.max("seq")).first()
    return (lo + hi) // 2 if lo is not None else 0


# Account balances.


def parsed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.parsed_transactions(_log(spark, data_dir, "bank_transactions"))


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.rejected_transactions(_log(spark, data_dir, "bank_transactions"))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_balances(_log(spark, data_dir, "bank_transactions"))


def account_balances_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_balances_json(_log(spark, data_dir, "bank_transactions"))


def account_balances_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_balances_changelog(_log(spark, data_dir, "bank_transactions"))


def account_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_daily_totals(_log(spark, data_dir, "bank_transactions"))


def top_accounts_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.top_accounts_by_balance(_log(spark, data_dir, "bank_transactions"))


def overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.overdrawn_accounts(_log(spark, data_dir, "bank_transactions"))


def balance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.balance_quantiles_approx(_log(spark, data_dir, "bank_transactions"))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.late_transactions(_log(spark, data_dir, "bank_transactions"))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.repeated_transactions(_log(spark, data_dir, "bank_transactions"))


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.daily_closing_balances(_log(spark, data_dir, "bank_transactions"))


def balances_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    at_seq = _midpoint(_log(spark, data_dir, "bank_transactions"))
    return balances.balances_as_of(_log(spark, data_dir, "bank_transactions"), at_seq)


# Colour votes.


def vote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.vote_fields(_log(spark, data_dir, "colour_votes"))


def invalid_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.invalid_votes(_log(spark, data_dir, "colour_votes"))


def allowed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.allowed_votes(_log(spark, data_dir, "colour_votes"))


def latest_vote_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.latest_vote_per_user(_log(spark, data_dir, "colour_votes"))


def vote_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.vote_deltas(_log(spark, data_dir, "colour_votes"))


def colour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.colour_counts(_log(spark, data_dir, "colour_votes"))


def colour_counts_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.colour_counts_changelog(_log(spark, data_dir, "colour_votes"))


def colour_counts_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.colour_counts_binary(_log(spark, data_dir, "colour_votes"))


def colour_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    at_seq = _midpoint(_log(spark, data_dir, "colour_votes"))
    return colours.colour_counts_as_of(_log(spark, data_dir, "colour_votes"), at_seq)


# Profiles and purchases.


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir, "user_profiles")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir, "user_purchases")


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.current_profiles(_profiles(spark, data_dir))


def compacted_profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.compacted_profile_log(_profiles(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.profile_history(_profiles(spark, data_dir))


def orphan_profile_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.orphan_profile_deletes(_profiles(spark, data_dir))


def live_profiles_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.live_profiles_changelog(_profiles(spark, data_dir))


def enrich_purchases_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_purchases_inner(_profiles(spark, data_dir), _purchases(spark, data_dir))


def enrich_purchases_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_purchases_left(_profiles(spark, data_dir), _purchases(spark, data_dir))


def enrich_purchases_snapshot_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_purchases_snapshot_inner(_profiles(spark, data_dir), _purchases(spark, data_dir))


def enrich_purchases_snapshot_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_purchases_snapshot_left(_profiles(spark, data_dir), _purchases(spark, data_dir))


def unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.unmatched_purchases(_profiles(spark, data_dir), _purchases(spark, data_dir))


def enrichment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrichment_drift(_profiles(spark, data_dir), _purchases(spark, data_dir))


def purchases_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.purchases_per_user(_purchases(spark, data_dir))


def daily_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.daily_buyers_approx(_purchases(spark, data_dir))


def profile_purchase_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.profile_purchase_log_export(_profiles(spark, data_dir), _purchases(spark, data_dir))


# Reading a log.


def purchases_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.purchases_by_colour(_log(spark, data_dir, "colour_votes"), _log(spark, data_dir, "user_purchases"))


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.user_overview(_profiles(spark, data_dir), _log(spark, data_dir, "colour_votes"), _purchases(spark, data_dir))


def misbooked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.misbooked_transactions(_log(spark, data_dir, "bank_transactions"))


def read_record_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five record logs read with their declared schema, one row per log and record."""
    logs = [distinct_records(_log(spark, data_dir, name)).select(F.lit(name).alias("log"), "*") for name in LOGS]
    return reduce(DataFrame.unionByName, logs)


# Streaming jobs, run over the whole table until it is consumed.


def _stream_run(spark: SparkSession, job: str) -> dict[str, str]:
    loc = fresh_location(spark, job)
    return {"output": f"{loc}/output", "checkpoint": f"{loc}/checkpoint", "quarantine": f"{loc}/quarantine"}


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "word_count_stream")
    jobs.wait_all(jobs.start_word_count_stream(spark, table_pattern(data_dir, "text_lines"), **run))
    return jobs.read_word_table(spark, run["output"])


def account_balances_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "account_balances_stream")
    jobs.wait_all(jobs.start_account_balances_stream(spark, table_pattern(data_dir, "bank_transactions"), **run))
    return jobs.read_balance_table(spark, run["output"])


def account_balance_updates_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "account_balance_updates_per_batch")
    jobs.wait_all(jobs.start_account_balances_stream(spark, table_pattern(data_dir, "bank_transactions"), **run))
    return jobs.read_balance_updates(spark, run["output"])


def colour_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "colour_counts_stream")
    jobs.wait_all(jobs.start_colour_counts_stream(spark, table_pattern(data_dir, "colour_votes"), **run))
    return jobs.read_colour_table(spark, run["output"])


def colour_counts_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "colour_counts_changelog_stream")
    run.pop("quarantine")
    jobs.wait_all(jobs.start_colour_counts_changelog_stream(spark, table_pattern(data_dir, "colour_votes"), **run))
    return jobs.read_changelog(spark, run["output"], ["seq", "step", "colour", "count"])


def word_count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "word_count_changelog_stream")
    run.pop("quarantine")
    jobs.wait_all(jobs.start_word_count_changelog_stream(spark, table_pattern(data_dir, "text_lines"), **run))
    return jobs.read_changelog(spark, run["output"], ["seq", "pos", "word", "count"])


def current_profiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "current_profiles_stream")
    run.pop("quarantine")
    jobs.wait_all(jobs.start_current_profiles_stream(spark, table_pattern(data_dir, "user_profiles"), **run))
    return jobs.read_profile_table(spark, run["output"])


def enrich_purchases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "enrich_purchases_stream")
    run.pop("quarantine")
    jobs.wait_all(
        jobs.start_enrich_purchases_stream(
            spark,
            table_pattern(data_dir, "user_profiles"),
            table_pattern(data_dir, "user_purchases"),
            start="earliest",
            **run,
        )
    )
    return jobs.read_enriched(spark, run["output"])


def backfill_purchases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "backfill_purchases_stream")
    run.pop("quarantine")
    sources = [table_pattern(data_dir, name) for name in ("user_profiles", "user_purchases")]
    jobs.wait_all(jobs.start_backfill_purchases_stream(spark, *sources, **run))
    return spark.read.parquet(run["output"]).select("seq", "key", "profile_seq", "value")


def erase_deleted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored left output after erasing deleted users from both outputs, which are first written by day of arrival."""
    store = fresh_location(spark, "erase_deleted_profiles")
    profiles, purchases = _profiles(spark, data_dir), _purchases(spark, data_dir)
    days = distinct_records(purchases.select("seq", F.datediff(F.to_date("ts"), F.lit("1970-01-01")).alias("batch_id")))
    for name, rows in zip(("inner", "left"), enrichment.enrich_as_of(enrichment.profiles_at_purchase(profiles, purchases))):
        rows.join(days, "seq").write.partitionBy("batch_id").parquet(f"{store}/{name}")
    erasure.erase_deleted_profiles(spark, store, profiles, purchases)
    return spark.read.parquet(f"{store}/left").select("seq", "key", "value")


def records_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _stream_run(spark, "records_from_position")
    run.pop("quarantine")
    jobs.wait_all(jobs.start_records_from_position(spark, table_pattern(data_dir, "bank_transactions"), start="earliest", **run))
    return spark.read.parquet(run["output"]).select("seq", "key", "value", "ts")


# Daily incremental jobs, applied over every day of the table.


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_location(spark, "word_count_incremental")
    return incremental.word_count_incremental(spark, _log(spark, data_dir, "text_lines"), store, DAYS_PER_VERSION)


def account_balances_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_location(spark, "account_balances_incremental")
    return incremental.account_balances_incremental(spark, _log(spark, data_dir, "bank_transactions"), store, DAYS_PER_VERSION)


def profiles_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_location(spark, "profiles_upsert_merge")
    return incremental.profiles_upsert_merge(spark, _log(spark, data_dir, "user_profiles"), store, DAYS_PER_VERSION)


def daily_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_location(spark, "daily_merge_run")
    logs = [_log(spark, data_dir, name) for name in ("text_lines", "bank_transactions", "user_profiles")]
    return incremental.daily_merge_run(spark, *logs, store)
