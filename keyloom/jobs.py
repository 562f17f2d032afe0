"""Batch jobs with input and output locations, runnable from the command line.

    spark-submit --py-files keyloom.zip keyloom/jobs.py word_count --input lines/ --output words/ --quarantine bad/
    spark-submit --py-files keyloom.zip keyloom/jobs.py enrich_purchases_left --input profiles/ --purchases purchases/ --output out/

Inputs are record logs ``(seq, key, value, ts)`` in Parquet (or another
format with ``--format``), read with the declared schema.  A table output
must not exist yet unless ``--overwrite`` is given, which replaces it (so a
rerun after a failure gives the same result); keyed record exports and
enriched purchases are appended.  The daily merges (``word_count_incremental``
and others) bring the stored table at ``--output`` up to date;
``daily_merge_run`` does so for all three tables and prints what each day did.
``erase_deleted_profiles`` works on the outputs of the enrichment stream.  Jobs that can meet bad records write them, with a reason, to
``--quarantine``, by default beside the output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from keyloom.plans import balances, colours, enrichment, erasure, incremental, wordcount
from keyloom.sinks import append_records, write_table
from keyloom.sources.records import read_records

# Jobs over one log: name -> (job, quarantine of its bad records or None).
ONE_LOG: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame] | None]] = {
    "word_count": (wordcount.word_count, wordcount.null_lines),
    "word_count_changelog": (wordcount.word_count_changelog, wordcount.null_lines),
    "word_counts_binary": (wordcount.word_counts_binary, wordcount.null_lines),
    "line_tokens": (wordcount.line_tokens, wordcount.null_lines),
    "lowercase_lines": (wordcount.lowercase_lines, None),
    "top_words": (wordcount.top_words, wordcount.null_lines),
    "colour_counts": (colours.colour_counts, colours.invalid_votes),
    "colour_counts_changelog": (colours.colour_counts_changelog, colours.invalid_votes),
    "colour_counts_binary": (colours.colour_counts_binary, colours.invalid_votes),
    "vote_fields": (colours.vote_fields, colours.invalid_votes),
    "vote_deltas": (colours.vote_deltas, colours.invalid_votes),
    "latest_vote_per_user": (colours.latest_vote_per_user, colours.invalid_votes),
    "account_balances": (balances.account_balances, balances.rejected_transactions),
    "account_balances_changelog": (balances.account_balances_changelog, balances.rejected_transactions),
    "account_balances_json": (balances.account_balances_json, balances.rejected_transactions),
    "parsed_transactions": (balances.parsed_transactions, balances.rejected_transactions),
    "account_daily_totals": (balances.account_daily_totals, balances.rejected_transactions),
    "daily_closing_balances": (balances.daily_closing_balances, balances.rejected_transactions),
    "misbooked_transactions": (balances.misbooked_transactions, balances.rejected_transactions),
    "current_profiles": (enrichment.current_profiles, None),
    "compacted_profile_log": (enrichment.compacted_profile_log, None),
    "profile_history": (enrichment.profile_history, None),
}

# Jobs over the profile log and the purchase log.
TWO_LOGS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "enrich_purchases_inner": enrichment.enrich_purchases_inner,
    "enrich_purchases_left": enrichment.enrich_purchases_left,
    "enrich_purchases_snapshot_inner": enrichment.enrich_purchases_snapshot_inner,
    "enrich_purchases_snapshot_left": enrichment.enrich_purchases_snapshot_left,
    "unmatched_purchases": enrichment.unmatched_purchases,
    "enrichment_drift": enrichment.enrichment_drift,
}

# Jobs over one log up to a position of it.
AS_OF: dict[str, Callable[[DataFrame, int], DataFrame]] = {
    "balances_as_of": balances.balances_as_of,
    "colour_counts_as_of": colours.colour_counts_as_of,
}

# Daily merges of one log into a stored table.
MERGES: dict[str, Callable[[SparkSession, DataFrame, str], DataFrame]] = {
    "word_count_incremental": incremental.word_count_incremental,
    "account_balances_incremental": incremental.account_balances_incremental,
    "profiles_upsert_merge": incremental.profiles_upsert_merge,
}

# Keyed record exports, appended to their output.
EXPORTS = {"profile_purchase_log_export": enrichment.profile_purchase_log_export}


def run_one_log(
    spark: SparkSession,
    job: str,
    input_path: str,
    output: str,
    quarantine: str | None = None,
    fmt: str = "parquet",
    overwrite: bool = False,
) -> None:
    """Run a job over one record log, writing its result and, if asked, its quarantine."""
    build, bad = ONE_LOG[job]
    records = read_records(spark, input_path, fmt)
    write_table(build(records), output, overwrite=overwrite)
    if quarantine and bad is not None:
        write_table(bad(records), quarantine, overwrite=overwrite)


def run_enrich_purchases(
    spark: SparkSession, profiles_path: str, purchases_path: str, output: str, fmt: str = "parquet", overwrite: bool = False
) -> None:
    """Enriched purchases as of arrival, appended to ``<output>/inner`` and ``<output>/left``.

    Each output gets the purchases that it does not hold yet, so a rerun
    repeats none and a run that failed between the two loses none.
    Both come from one as-of lookup, computed once and persisted.
    """
    profiles, purchases = read_records(spark, profiles_path, fmt), read_records(spark, purchases_path, fmt)
    at = enrichment.profiles_at_purchase(profiles, purchases).persist()
    inner, left = enrichment.enrich_as_of(at)
    for name, rows in (("inner", inner), ("left", left)):
        path = f"{output.rstrip('/')}/{name}"
        if overwrite:
            write_table(rows, path, overwrite=True)
        else:
            append_records(_not_in(spark, rows, path), path)
    at.unpersist()


def _not_in(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """The ``rows`` whose ``seq`` the output at ``path`` does not hold yet."""
    try:
        written = spark.read.schema("seq long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    return rows.join(written, "seq", "left_anti")


def run_two_logs(
    spark: SparkSession,
    job: str,
    profiles_path: str,
    purchases_path: str,
    output: str,
    fmt: str = "parquet",
    overwrite: bool = False,
) -> None:
    """Run a job over the profile and purchase logs."""
    if job == "enrich_purchases":
        run_enrich_purchases(spark, profiles_path, purchases_path, output, fmt, overwrite)
        return
    profiles, purchases = read_records(spark, profiles_path, fmt), read_records(spark, purchases_path, fmt)
    if job in EXPORTS:
        append_records(EXPORTS[job](profiles, purchases), output)
    else:
        write_table(TWO_LOGS[job](profiles, purchases), output, overwrite=overwrite)


def run_word_count(spark: SparkSession, input_path: str, output: str, quarantine: str | None = None, **kw) -> None:
    """The word table of a line log; null lines to the quarantine."""
    run_one_log(spark, "word_count", input_path, output, quarantine, **kw)


def run_colour_counts(spark: SparkSession, input_path: str, output: str, quarantine: str | None = None, **kw) -> None:
    """The colour table of a vote log; malformed votes to the quarantine."""
    run_one_log(spark, "colour_counts", input_path, output, quarantine, **kw)


def run_account_balances(spark: SparkSession, input_path: str, output: str, quarantine: str | None = None, **kw) -> None:
    """The balance table of a transaction log; error records, with reasons, to the quarantine."""
    run_one_log(spark, "account_balances", input_path, output, quarantine, **kw)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyloom.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*ONE_LOG, *AS_OF, *MERGES, *TWO_LOGS, *EXPORTS, "enrich_purchases", "erase_deleted_profiles", "daily_merge_run"]))
    parser.add_argument("--input", required=True, help="the record log; for purchase jobs the profile log, for daily_merge_run the lines")
    parser.add_argument("--transactions", help="the transaction log, for daily_merge_run")
    parser.add_argument("--profiles", help="the profile log, for daily_merge_run")
    parser.add_argument("--purchases", help="the purchase log, for purchase jobs")
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine", help="where bad records go, with their reason; by default <output>_quarantine")
    parser.add_argument("--at-seq", type=int, help="the last position that counts, for the as-of jobs")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keyloom-{args.job}").getOrCreate()
    if args.job in ONE_LOG:
        quarantine = args.quarantine or f"{args.output.rstrip('/')}_quarantine"
        run_one_log(spark, args.job, args.input, args.output, quarantine, args.format, args.overwrite)
    elif args.job in AS_OF:
        if args.at_seq is None:
            parser.error(f"{args.job} needs --at-seq")
        write_table(AS_OF[args.job](read_records(spark, args.input, args.format), args.at_seq), args.output, overwrite=args.overwrite)
    elif args.job in MERGES:
        MERGES[args.job](spark, read_records(spark, args.input, args.format), args.output)
    elif args.job == "daily_merge_run":
        if not (args.transactions and args.profiles):
            parser.error("daily_merge_run needs --transactions and --profiles")
        logs = [read_records(spark, path, args.format) for path in (args.input, args.transactions, args.profiles)]
        incremental.daily_merge_run(spark, *logs, args.output).orderBy("day", "stored_table").show(1000, truncate=False)
    else:
        if not args.purchases:
            parser.error(f"{args.job} needs --purchases")
        if args.job == "erase_deleted_profiles":
            logs = [read_records(spark, path, args.format) for path in (args.input, args.purchases)]
            erasure.erase_deleted_profiles(spark, args.output, *logs)
            return
        run_two_logs(spark, args.job, args.input, args.purchases, args.output, args.format, args.overwrite)


if __name__ == "__main__":
    main()
