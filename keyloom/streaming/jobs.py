"""The streaming jobs.

Each ``start_*`` function starts the queries of one job and returns them;
``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to consume what is there and stop, or
``{"processingTime": "10 seconds"}`` to run continuously).  Each job keeps
its checkpoint under ``checkpoint`` and can be stopped and started again at
any point: it resumes after the last committed micro-batch.  Bad records go
to ``quarantine`` through a second query on the same source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.instants import millis_to_instant_text
from keyloom.functions.text import lowercase, split_words, trim_token
from keyloom.functions.transactions import with_parsed_transaction
from keyloom.functions.votes import vote_error
from keyloom.operators.lookup import lookup
from keyloom.operators.retraction import membership_deltas
from keyloom.operators.running import Running, running_by_key
from keyloom.operators.tables import latest_by_key
from keyloom.plans.colours import allowed_votes, moved_users, valid_votes_with, votes_per_user
from keyloom.plans.enrichment import inner_text, left_text, next_profiles, profile_changes, profiles_at_purchase, purchase_facts
from keyloom.plans.wordcount import line_tokens
from keyloom.sources.records import read_record_stream, read_records
from keyloom.streaming.batches import batch_folder, per_batch_writer, read_batches, read_before, read_latest, write_batch
from keyloom.streaming.position import after, after_positions, resolve_positions, resolve_start

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict, mode: str, batch_fn=None, path=None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", f"{checkpoint}/{name}")
    writer = writer.trigger(**trigger)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(path)


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until every query has stopped (for an ``availableNow`` trigger: consumed its input)."""
    for q in queries:
        q.awaitTermination()


# Word count.


def start_word_count_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    quarantine: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Keep the word table current; emit the changed words of each micro-batch.

    Copies of a line are dropped by a streaming de-duplication on ``seq``,
    whose state holds every ``seq`` seen: without a watermark (late lines
    must count) no copy may ever be forgotten.  Counts live in the state of a
    streaming aggregation.
    """
    stream = read_record_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    lines = stream.where(F.col("value").isNotNull()).select("seq", "value").dropDuplicates(["seq"])
    tokens = lines.select(F.explode(split_words(lowercase(F.col("value")))).alias("_raw"))
    counts = tokens.groupBy(trim_token(F.col("_raw")).alias("word")).agg(F.count(F.lit(1)).alias("count"))
    bad = stream.where(F.col("value").isNull()).select("seq", "key", "value").dropDuplicates(["seq"])
    return [
        _start(counts, "word_counts", checkpoint, trigger, "update", per_batch_writer(output)),
        _start(bad.withColumn("reason", F.lit("null value")), "null_lines", checkpoint, trigger, "append", path=quarantine),
    ]


def read_word_table(spark: SparkSession, output: str) -> DataFrame:
    """The current word table ``(word, count)`` from the job's output."""
    return read_latest(spark, output, ["word"], ["count"])


# Account balances.


def start_account_balances_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    quarantine: str,
    start: str | int | dict[int, int] = "earliest",
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Keep account balances current from a transaction stream, exactly once.

    ``start`` (``earliest``, ``latest``, a position, or one for each partition)
    applies on the first start only.  Each micro-batch writes the accounts it changed, with their
    new count, balance and time.
    """
    positions = resolve_positions(spark, start, checkpoint, history=source)
    stream = after_positions(read_record_stream(spark, source, max_files_per_trigger=max_files_per_trigger), positions)
    keyed = stream.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    parsed = with_parsed_transaction(keyed.select("seq", F.col("key").alias("account"), "value"))

    def only(condition: Column, *columns: str) -> DataFrame:
        # A generator, since a filter would be pushed into the parse and repeat it.
        return parsed.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))

    # Each query keeps in its state only the positions of the records that it writes.
    folded = (
        only(F.col("reason").isNull(), "seq", "account", "amount", "time_ms")
        .dropDuplicates(["seq"])
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"), F.max("time_ms").alias("_ms"))
        .select(
            "account",
            "count",
            F.col("balance").cast("long").alias("balance"),
            millis_to_instant_text(F.greatest(F.col("_ms"), F.lit(0))).alias("time"),
        )
    )
    rejected = only(F.col("reason").isNotNull(), "seq", "account", "value", "reason").dropDuplicates(["seq"])
    return [
        _start(folded, "balances", checkpoint, trigger, "update", per_batch_writer(output)),
        _start(rejected, "rejected", checkpoint, trigger, "append", path=quarantine),
    ]


def read_balance_table(spark: SparkSession, output: str) -> DataFrame:
    """The current balance table ``(account, count, balance, time)``."""
    return read_latest(spark, output, ["account"], ["count", "balance", "time"])


def read_balance_updates(spark: SparkSession, output: str) -> DataFrame:
    """Every emitted update ``(batch_id, account, count, balance, time)``, snapshots aside."""
    return spark.read.parquet(output).select("batch_id", "account", "count", "balance", "time")


# Colour counts.


def start_colour_counts_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    quarantine: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Keep users per colour current, retracting changed votes.

    Each user's current vote is a table beside the checkpoint, so a
    micro-batch is an ordinary batch job that reduces its votes to one row per
    user.  A colour that loses its last user is updated to 0.  Micro-batches
    are expected in ``seq`` order; a vote that is not above its user's last
    one is a repeated delivery.
    """
    stream = read_record_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def count(batch: DataFrame, batch_id: int) -> None:
        votes = votes_per_user(valid_votes_with(batch)).withColumn("before", F.lit(None).cast("string"))
        last = read_before(spark, f"{checkpoint}/last_votes", batch_id, ["user"], ["colour", "seq"])
        if last is not None:
            known = last.select("user", F.col("colour").alias("before"), F.col("seq").alias("_seq")).hint("rebalance")
            votes = votes.drop("before").join(known, "user", "left").where(F.col("_seq").isNull() | (F.col("seq") > F.col("_seq"))).drop("_seq")
        write_batch(votes, f"{checkpoint}/last_votes", batch_id)
        counts = moved_users(spark.read.schema(votes.schema).parquet(batch_folder(f"{checkpoint}/last_votes", batch_id)))
        before = read_before(spark, output, batch_id, ["colour"], ["count"])
        if before is not None:
            counts = counts.join(before, "colour", "left").withColumn("delta", F.col("delta") + F.coalesce("count", F.lit(0)))
        write_batch(counts.select("colour", F.col("delta").alias("count")), output, batch_id)

    bad = stream.select("seq", "key", "value", vote_error(F.col("value")).alias("reason"))
    bad = bad.where(F.col("reason").isNotNull()).dropDuplicates(["seq"])
    return [
        _start(stream, "colour_counts", checkpoint, trigger, "append", count),
        _start(bad, "invalid_votes", checkpoint, trigger, "append", path=quarantine),
    ]


def read_colour_table(spark: SparkSession, output: str) -> DataFrame:
    """The current colour table ``(colour, count)``."""
    return read_latest(spark, output, ["colour"], ["count"])


def _write_running_counts(changes: DataFrame, key: str, batch_id: int, output: str, totals: str, order: str) -> None:
    """Append ``(seq, <order>, <key>, count)`` after every change ``(seq, <order>, <key>, delta)`` of a micro-batch.

    Running counts within the batch split frequent keys over tasks; each key's
    total from earlier batches, kept in the table ``totals``, is added.
    """
    spark = changes.sparkSession
    running = running_by_key(changes, [key], "seq", [Running("count", "sum", F.col("delta").cast("long"))], tiebreak=[F.col(order)])
    before = read_before(spark, totals, batch_id, [key], ["count"])
    if before is not None:
        before = before.withColumnRenamed("count", "_before").hint("rebalance")
        running = running.join(before, key, "left").withColumn("count", F.col("count") + F.coalesce("_before", F.lit(0)))
    write_batch(running.select("seq", order, key, "count"), output, batch_id)
    written = spark.read.parquet(batch_folder(output, batch_id))
    write_batch(written.groupBy(key).agg(F.max_by("count", F.struct("seq", order)).alias("count")), totals, batch_id)


def start_colour_counts_changelog_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Emit every intermediate colour count as votes arrive, retraction then addition.

    Output rows are ``(seq, step, colour, count)``, appended per micro-batch.
    Each user's last vote and each colour's count are tables beside the
    checkpoint, so a micro-batch is an ordinary batch job, in which a colour
    or user with very many votes is split over tasks.  Votes are expected in
    ``seq`` order; one that is not above its user's last vote is a repeated delivery.
    """
    stream = read_record_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    before_all = F.lit(-(1 << 63)).cast("long")

    def count(batch: DataFrame, batch_id: int) -> None:
        votes = allowed_votes(batch).select("seq", "user", "colour")
        last = read_before(batch.sparkSession, f"{checkpoint}/last_votes", batch_id, ["user"], ["colour", "seq"])
        if last is not None:
            known = last.select("user", F.col("colour").alias("_colour"), F.col("seq").alias("_seq")).hint("rebalance")
            votes = votes.join(known, "user", "left").where(F.col("_seq").isNull() | (F.col("seq") > F.col("_seq"))).select("seq", "user", "colour")
        votes = votes.persist()
        write_batch(latest_by_key(votes, ["user"], "seq", ["colour", "seq"]), f"{checkpoint}/last_votes", batch_id)
        if last is not None:
            earlier = last.join(votes.select("user").distinct(), "user", "left_semi").select(before_all.alias("seq"), "user", "colour")
            changes = membership_deltas(votes.unionByName(earlier), "user", "colour").where(F.col("seq") > before_all)
        else:
            changes = membership_deltas(votes, "user", "colour")
        _write_running_counts(changes, "colour", batch_id, output, f"{checkpoint}/colour_totals", "step")
        votes.unpersist()

    return [_start(stream, "colour_changelog", checkpoint, trigger, "append", count)]


def start_word_count_changelog_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Emit the running count of each word after every token as lines arrive.

    Output rows are ``(seq, pos, word, count)``.  Words have their counts in a
    table beside the checkpoint, and a frequent word is split over tasks.  The
    state holds every ``seq``, so a line counts once however late it comes again.
    """
    stream = read_record_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    lines = stream.where(F.col("value").isNotNull()).select("seq", "value").dropDuplicates(["seq"])

    def count(batch: DataFrame, batch_id: int) -> None:
        tokens = line_tokens(batch, distinct=False).select("seq", "pos", F.col("token").alias("word"), F.lit(1).alias("delta"))
        _write_running_counts(tokens, "word", batch_id, output, f"{checkpoint}/word_totals", "pos")

    return [_start(lines, "word_changelog", checkpoint, trigger, "append", count)]


def read_changelog(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    """All rows a changelog stream appended."""
    return spark.read.parquet(output).select(*columns)


# Current profiles.


def start_current_profiles_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Upsert and delete users of a keyed table as profile changes arrive.

    Each micro-batch writes, per user it touched, the batch's last record
    (a null profile marks a delete).  No streaming state is needed: the table
    is the last record per user over all batches, by ``seq``, so a late
    record in a later batch cannot override a newer one.
    """
    stream = read_record_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def last_per_user(batch: DataFrame) -> DataFrame:
        keyed = batch.where(F.col("key").isNotNull())
        return latest_by_key(keyed, ["key"], "seq", ["value", "seq"]).select(
            F.col("key").alias("user"), F.col("value").alias("profile"), "seq"
        )

    return [_start(stream, "profiles", checkpoint, trigger, "append", per_batch_writer(output, last_per_user))]


def read_profile_table(spark: SparkSession, output: str) -> DataFrame:
    """The current user table ``(user, profile, seq)``; deleted users are absent."""
    last = latest_by_key(read_batches(spark, output), ["user"], "seq", ["profile", "seq"])
    return last.where(F.col("profile").isNotNull()).select("user", "profile", "seq")


# Purchase enrichment.


def _write_enriched(batch: DataFrame, output: str, batch_id: int) -> None:
    """Write purchases ``(seq, key, value, found, profile)`` to both outputs from one computation."""
    root = output.rstrip("/")
    batch.persist()
    hit = F.coalesce(F.col("found"), F.lit(False))
    write_batch(batch.select("seq", "key", left_text(F.col("value"), F.col("profile"), hit).alias("value")), f"{root}/left", batch_id)
    write_batch(
        batch.where(hit).select("seq", "key", inner_text(F.col("value"), F.col("profile")).alias("value")),
        f"{root}/inner",
        batch_id,
    )
    batch.unpersist()


def _events(spark: SparkSession, profiles_source: str, purchases_source: str, max_files_per_trigger: int | None, position: int | None = None) -> DataFrame:
    """Profile changes (kind 0) and purchases (kind 1) as one stream ``(seq, key, kind, value)``."""
    profiles, purchases = (after(read_record_stream(spark, s, max_files_per_trigger=max_files_per_trigger), position) for s in (profiles_source, purchases_source))
    changes = profile_changes(profiles).select("seq", "key", F.lit(0).alias("kind"), "value")
    return changes.unionByName(purchase_facts(purchases).select("seq", "key", F.lit(1).alias("kind"), "value"))


def _with_known_profiles(batch: DataFrame, batch_id: int, checkpoint: str, known: DataFrame | None = None) -> DataFrame:
    """The new events of a micro-batch and the last profile record that its users had before, persisted.

    The table of users ``(key, last, profile_seq, profile)`` beside the
    checkpoint is brought up to date.  ``last`` is a user's last position; an
    event that is not above it is a repeated delivery.  ``known`` is the table
    before the first micro-batch.
    """
    spark, users = batch.sparkSession, f"{checkpoint}/users"
    before = read_before(spark, users, batch_id, ["key"], ["last", "profile_seq", "profile"]) if batch_id else known
    events = batch
    if before is not None:
        events = batch.join(before.select("key", "last").hint("rebalance"), "key", "left").where(F.col("last").isNull() | (F.col("seq") > F.col("last"))).drop("last")
        if batch_id:
            before = before.join(batch.select("key").distinct(), "key", "left_semi")
        earlier = before.where(F.col("profile_seq").isNotNull()).select(F.col("profile_seq").alias("seq"), "key", F.lit(0).alias("kind"), F.col("profile").alias("value"))
        events = events.unionByName(earlier)
    events = events.persist()
    change = F.when(F.col("kind") == 0, F.col("seq"))
    now = events.groupBy("key").agg(F.max("seq").alias("last"), F.max(change).alias("profile_seq"), F.max_by("value", change).alias("profile"))
    if before is not None and batch_id:
        # A user whose events were all delivered before keeps the last position.
        now = now.join(before.select("key", F.col("last").alias("_last")), "key", "left").withColumn("last", F.greatest("last", "_last")).drop("_last")
    write_batch(now, users, batch_id)
    return events


def _profiles_then(events: DataFrame) -> DataFrame:
    """Each purchase of ``events`` with the profile in force: ``(seq, key, value, found, profile)``."""
    changes = events.where("kind = 0").withColumn("ts", F.lit(None).cast("timestamp"))
    return profiles_at_purchase(changes, events.where("kind = 1"))


def start_enrich_purchases_stream(
    spark: SparkSession,
    profiles_source: str,
    purchases_source: str,
    output: str,
    checkpoint: str,
    start: str | int = "latest",
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Enrich purchases with the profile in force when each arrived.

    Profile changes and purchases are read as one stream.  Each user's current
    profile is a table beside the checkpoint, so a micro-batch is an ordinary
    as-of join.  One read feeds both outputs: each micro-batch writes
    ``<output>/left`` (every purchase) and ``<output>/inner`` (hits only).

    ``start`` says which purchases are enriched.  The profile table as of that
    position is loaded first, so a purchase finds a profile from before it.
    """
    position = resolve_start(spark, start, checkpoint, history=None if start == "earliest" else purchases_source)
    events = _events(spark, profiles_source, purchases_source, max_files_per_trigger, position)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        known = None
        if batch_id == 0 and position is not None:
            known = profile_changes(read_records(spark, profiles_source)).where(F.col("seq") <= position)
            known = latest_by_key(known, ["key"], "seq", ["value", "seq"]).select("key", F.col("seq").alias("last"), F.col("seq").alias("profile_seq"), F.col("value").alias("profile"))
        new = _with_known_profiles(batch, batch_id, checkpoint, known)
        _write_enriched(_profiles_then(new), output, batch_id)
        new.unpersist()

    return [_start(events, "enrich", checkpoint, trigger, "append", enrich)]


def start_enrich_purchases_refreshed(
    spark: SparkSession,
    purchases_source: str,
    read_users: Callable[[], DataFrame],
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Enrich purchases from a stored user table that other jobs change while the stream runs.

    ``read_users`` returns the table ``(user, profile, ...)``.  It is called in
    every micro-batch, so each sees the table as it then stands; a join written
    into the stream would keep the files that it found at the start.  Outputs
    are those of :func:`start_enrich_purchases_stream`.
    """
    stream = read_record_stream(spark, purchases_source, max_files_per_trigger=max_files_per_trigger)
    facts = purchase_facts(stream).dropDuplicates(["seq"])

    def enrich(batch: DataFrame, batch_id: int) -> None:
        users = read_users().select(F.col("user").alias("key"), "profile")
        found = lookup(batch, users.hint("rebalance"), "key", "left").withColumn("found", F.col("profile").isNotNull())
        _write_enriched(found, output, batch_id)

    return [_start(facts, "enrich_refreshed", checkpoint, trigger, "append", enrich)]


def start_backfill_purchases_stream(
    spark: SparkSession,
    profiles_source: str,
    purchases_source: str,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Complete purchases that found no profile once their buyer's next profile arrives.

    A purchase waits in a table beside the checkpoint, for as long as it takes,
    and is appended to ``output`` as ``(seq, key, profile_seq, value)`` when a
    profile completes it.  Both logs are read as one stream and expected in
    ``seq`` order across the two.
    """
    events = _events(spark, profiles_source, purchases_source, max_files_per_trigger)

    def complete(batch: DataFrame, batch_id: int) -> None:
        new = _with_known_profiles(batch, batch_id, checkpoint)
        missed = _profiles_then(new).where(~F.coalesce("found", F.lit(False))).select("seq", "key", "value")
        live = new.where("kind = 0 AND value IS NOT NULL").select("key", F.col("seq").alias("profile_seq"), F.col("value").alias("profile"))
        waiting = read_before(spark, f"{checkpoint}/waiting", batch_id, ["key", "seq"], ["value", "completed"])
        if waiting is not None:
            returning = waiting.where("NOT completed").join(live.select("key").distinct(), "key", "left_semi")
            missed = missed.unionByName(returning.select("seq", "key", "value"))
        found = next_profiles(missed, live).withColumn("completed", F.col("profile_seq").isNotNull())
        write_batch(found, f"{checkpoint}/waiting", batch_id)
        found = spark.read.schema(found.schema).parquet(batch_folder(f"{checkpoint}/waiting", batch_id)).where("completed")
        write_batch(found.select("seq", "key", "profile_seq", left_text(F.col("value"), F.col("profile"), F.lit(True)).alias("value")), output, batch_id)
        new.unpersist()

    return [_start(events, "backfill", checkpoint, trigger, "append", complete)]


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """Both outputs as ``(output, seq, key, value)``."""
    root = output.rstrip("/")
    left = read_batches(spark, f"{root}/left").select(F.lit("left").alias("output"), "seq", "key", "value")
    inner = read_batches(spark, f"{root}/inner").select(F.lit("inner").alias("output"), "seq", "key", "value")
    return left.unionByName(inner)


# Reading from a position.


def start_records_from_position(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    start: str | int | dict[int, int] = "earliest",
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Copy a log's records after the start position, once each, to ``output``.

    The file sink commits each micro-batch's files in its own log, so a
    replayed batch does not add rows twice.
    """
    positions = resolve_positions(spark, start, checkpoint, history=source)
    stream = after_positions(read_record_stream(spark, source, max_files_per_trigger=max_files_per_trigger), positions)
    return [_start(stream.dropDuplicates(["seq"]), "records", checkpoint, trigger, "append", path=output)]


#: Jobs that read one log from its beginning and have no quarantine.
_ONE_LOG = {
    "current_profiles": start_current_profiles_stream,
    "word_count_changelog": start_word_count_changelog_stream,
    "colour_counts_changelog": start_colour_counts_changelog_stream,
}


def main(argv: list[str] | None = None) -> None:
    """Run one streaming job until stopped (or, with ``--available-now``, until its input is consumed).

        spark-submit --py-files keyloom.zip keyloom/streaming/jobs.py account_balances --input logs/tx/ --output out/balances/ \\
            --checkpoint ckpt/balances/ --quarantine out/rejected/ --every "30 seconds"
    """
    import argparse

    from pyspark.sql import SparkSession

    parser = argparse.ArgumentParser(prog="keyloom.streaming.jobs")
    parser.add_argument("job", choices=[*_ONE_LOG, "word_count", "account_balances", "colour_counts", "enrich_purchases", "backfill_purchases", "records"])
    parser.add_argument("--input", required=True, help="the record log folder; for jobs on purchases the profile log")
    parser.add_argument("--purchases", help="the purchase log folder (enrich_purchases, backfill_purchases)")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True, help="a folder on a shared file system")
    parser.add_argument("--quarantine")
    parser.add_argument("--start", help="earliest, latest or a seq position (first start only); enrich_purchases starts at the latest, others at the earliest")
    parser.add_argument("--every", default="30 seconds", help="micro-batch interval")
    parser.add_argument("--available-now", action="store_true", help="consume what is there, then stop")
    parser.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)
    if args.job in ("enrich_purchases", "backfill_purchases") and not args.purchases:
        parser.error(f"{args.job} needs --purchases")
    args.start = args.start or ("latest" if args.job == "enrich_purchases" else "earliest")
    spark = SparkSession.builder.appName(f"keyloom-stream-{args.job}").getOrCreate()
    trigger = AVAILABLE_NOW if args.available_now else {"processingTime": args.every}
    common = dict(output=args.output, checkpoint=args.checkpoint, trigger=trigger, max_files_per_trigger=args.max_files_per_trigger)
    quarantine = args.quarantine or f"{args.output.rstrip('/')}_quarantine"
    if args.job == "word_count":
        queries = start_word_count_stream(spark, args.input, quarantine=quarantine, **common)
    elif args.job == "account_balances":
        start = args.start if args.start in ("earliest", "latest") else int(args.start)
        queries = start_account_balances_stream(spark, args.input, quarantine=quarantine, start=start, **common)
    elif args.job == "colour_counts":
        queries = start_colour_counts_stream(spark, args.input, quarantine=quarantine, **common)
    elif args.job in _ONE_LOG:
        queries = _ONE_LOG[args.job](spark, args.input, **common)
    elif args.job == "backfill_purchases":
        queries = start_backfill_purchases_stream(spark, args.input, args.purchases, **common)
    elif args.job == "enrich_purchases":
        start = args.start if args.start in ("earliest", "latest") else int(args.start)
        queries = start_enrich_purchases_stream(spark, args.input, args.purchases, start=start, **common)
    else:
        start = args.start if args.start in ("earliest", "latest") else int(args.start)
        queries = start_records_from_position(spark, args.input, start=start, **common)
    wait_all(queries)


if __name__ == "__main__":
    main()
