"""Streaming jobs equal their batch versions for any micro-batch cut and across restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyloom.plans import balances, colours, enrichment, wordcount
from keyloom.plans.incremental import profiles_upsert_merge, read_store
from keyloom.sources.records import read_records, table_path
from keyloom.streaming import jobs
from tests.helpers import records, rows_of

SCHEMA = pa.schema([("seq", pa.int64()), ("key", pa.string()), ("value", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))])


def _write_parts(table: pa.Table, folder: str, cuts: list[int], start: int = 0, stop: int | None = None) -> None:
    """Write the log as files cut at the given row positions, in seq order.

    A file stream takes new files in modification-time order, so each part
    gets a later time than the one before, as files arriving over time would.
    """
    os.makedirs(folder, exist_ok=True)
    bounds = [0, *cuts, table.num_rows]
    for i in range(len(bounds) - 1)[start:stop]:
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = 1_700_000_000 + 60 * i
        os.utime(path, (stamp, stamp))


def _log(data_root: str, name: str, folder: str = "sf0.001") -> pa.Table:
    t = pq.read_table(os.path.join(data_root, folder, f"{name}.parquet")).cast(SCHEMA)
    return t.sort_by("seq")


def _with_late_copy(t: pa.Table) -> pa.Table:
    """Deliver the record at row 3 once more at the very end (a repeated delivery)."""
    return pa.concat_tables([t, t.slice(3, 1)])


def _run(tmp_path, start_fn, read_fn, *sources, restart_at=None, cuts=(), **kw):
    src = [str(tmp_path / f"src{i}") for i in range(len(sources))]
    out, ckpt, bad = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "bad")
    for folder, table in zip(src, sources):
        _write_parts(table, folder, list(cuts), stop=restart_at)
    args = dict(output=out, checkpoint=ckpt, max_files_per_trigger=1, **kw)
    jobs.wait_all(start_fn(*src, **args) if "quarantine" not in kw else start_fn(*src, **args))
    if restart_at is not None:
        for folder, table in zip(src, sources):
            _write_parts(table, folder, list(cuts), start=restart_at)
        jobs.wait_all(start_fn(*src, **args))
    return read_fn(out)


@pytest.mark.parametrize("cuts,restart_at", [((), None), ((40, 41, 130, 200), None), ((50, 120, 200), 2)])
def test_word_count_stream(spark, data_root, tmp_path, cuts, restart_at):
    t = _with_late_copy(_log(data_root, "text_lines"))
    got = _run(
        tmp_path,
        lambda s, **kw: jobs.start_word_count_stream(spark, s, **kw),
        lambda o: jobs.read_word_table(spark, o),
        t,
        cuts=cuts,
        restart_at=restart_at,
        quarantine=str(tmp_path / "bad"),
    )
    want = wordcount.word_count(read_records(spark, table_path(os.path.join(data_root, "sf0.001"), "text_lines")))
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("cuts,restart_at", [((500, 1200, 2000), 2)])
def test_account_balances_stream(spark, data_root, tmp_path, cuts, restart_at):
    t = _with_late_copy(_log(data_root, "bank_transactions"))
    got = _run(
        tmp_path,
        lambda s, **kw: jobs.start_account_balances_stream(spark, s, **kw),
        lambda o: jobs.read_balance_table(spark, o),
        t,
        cuts=cuts,
        restart_at=restart_at,
        quarantine=str(tmp_path / "bad"),
    )
    want = balances.account_balances(read_records(spark, table_path(os.path.join(data_root, "sf0.001"), "bank_transactions")))
    assert rows_of(got) == rows_of(want)
    rejected = spark.read.parquet(str(tmp_path / "bad"))
    want_bad = balances.rejected_transactions(
        read_records(spark, table_path(os.path.join(data_root, "sf0.001"), "bank_transactions"))
    )
    assert rows_of(rejected.select("seq", "account", "value", "reason")) == rows_of(want_bad)


@pytest.mark.parametrize("cuts,restart_at", [((100, 400, 401, 800), 3)])
def test_colour_counts_stream(spark, data_root, tmp_path, cuts, restart_at):
    t = _with_late_copy(_log(data_root, "colour_votes"))
    got = _run(
        tmp_path,
        lambda s, **kw: jobs.start_colour_counts_stream(spark, s, **kw),
        lambda o: jobs.read_colour_table(spark, o),
        t,
        cuts=cuts,
        restart_at=restart_at,
        quarantine=str(tmp_path / "bad"),
    )
    want = colours.colour_counts(read_records(spark, table_path(os.path.join(data_root, "sf0.001"), "colour_votes")))
    assert rows_of(got) == rows_of(want)


def test_current_profiles_stream(spark, data_root, tmp_path):
    t = _with_late_copy(_log(data_root, "user_profiles"))
    got = _run(
        tmp_path,
        lambda s, **kw: jobs.start_current_profiles_stream(spark, s, **kw),
        lambda o: jobs.read_profile_table(spark, o),
        t,
        cuts=(30, 90),
        restart_at=1,
    )
    want = enrichment.current_profiles(read_records(spark, table_path(os.path.join(data_root, "sf0.001"), "user_profiles")))
    assert rows_of(got) == rows_of(want)


def test_enrich_purchases_stream(spark, data_root, tmp_path):
    profiles, purchases = _log(data_root, "user_profiles"), _log(data_root, "user_purchases")
    # Cut both logs at the same seq positions so micro-batches follow seq order across the two.
    seqs = [40_000, 90_000]
    cut_p = [int((profiles.column("seq").to_numpy() < s).sum()) for s in seqs]
    cut_q = [int((purchases.column("seq").to_numpy() < s).sum()) for s in seqs]
    root = str(tmp_path)
    _write_parts(profiles, f"{root}/p", cut_p, stop=2)
    _write_parts(purchases, f"{root}/q", cut_q, stop=2)
    args = dict(output=f"{root}/out", checkpoint=f"{root}/ckpt", start="earliest", max_files_per_trigger=1)
    jobs.wait_all(jobs.start_enrich_purchases_stream(spark, f"{root}/p", f"{root}/q", **args))
    _write_parts(profiles, f"{root}/p", cut_p, start=2)
    _write_parts(purchases, f"{root}/q", cut_q, start=2)
    jobs.wait_all(jobs.start_enrich_purchases_stream(spark, f"{root}/p", f"{root}/q", **args))
    got = jobs.read_enriched(spark, f"{root}/out")
    base = os.path.join(data_root, "sf0.001")
    p = read_records(spark, table_path(base, "user_profiles"))
    q = read_records(spark, table_path(base, "user_purchases"))
    assert rows_of(got.where("output = 'left'").drop("output")) == rows_of(enrichment.enrich_purchases_left(p, q))
    assert rows_of(got.where("output = 'inner'").drop("output")) == rows_of(enrichment.enrich_purchases_inner(p, q))


def test_latest_purchases_find_earlier_profiles(spark, data_root, tmp_path):
    profiles, purchases = _log(data_root, "user_profiles"), _log(data_root, "user_purchases")
    middle = int(purchases.column("seq")[purchases.num_rows // 2].as_py())
    cut_p = [int((profiles.column("seq").to_numpy() <= s).sum()) for s in (middle // 2, middle)]
    cut_q = [int((purchases.column("seq").to_numpy() <= middle).sum())]
    root = str(tmp_path)
    _write_parts(profiles, f"{root}/p", cut_p, stop=2)
    _write_parts(purchases, f"{root}/q", cut_q, stop=1)
    args = dict(output=f"{root}/out", checkpoint=f"{root}/ckpt")
    jobs.wait_all(jobs.start_enrich_purchases_stream(spark, f"{root}/p", f"{root}/q", **args))
    _write_parts(profiles, f"{root}/p", cut_p, start=2)
    _write_parts(purchases, f"{root}/q", cut_q, start=1)
    jobs.wait_all(jobs.start_enrich_purchases_stream(spark, f"{root}/p", f"{root}/q", **args))
    got = jobs.read_enriched(spark, f"{root}/out")
    base = os.path.join(data_root, "sf0.001")
    p, q = (read_records(spark, table_path(base, n)) for n in ("user_profiles", "user_purchases"))
    for output, want in (("left", enrichment.enrich_purchases_left(p, q)), ("inner", enrichment.enrich_purchases_inner(p, q))):
        assert rows_of(got.where(f"output = '{output}'").drop("output")) == rows_of(want.where(f"seq > {middle}"))


def test_records_from_position(spark, data_root, tmp_path):
    t = _log(data_root, "bank_transactions")
    src = str(tmp_path / "src")
    _write_parts(t, src, [1000, 2000], stop=2)
    present_max = t.slice(0, 2000).column("seq").to_numpy().max()
    args = dict(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), start="latest")
    jobs.wait_all(jobs.start_records_from_position(spark, src, **args))
    assert spark.read.parquet(args["output"]).count() == 0
    _write_parts(t, src, [1000, 2000], start=2)
    # On restart the saved position wins, whatever start says now.
    jobs.wait_all(jobs.start_records_from_position(spark, src, **{**args, "start": "earliest"}))
    got = rows_of(spark.read.parquet(args["output"]).select("seq"))
    want = sorted({(int(s),) for s in t.column("seq").to_pylist() if s > present_max}, key=repr)
    assert got == want


def test_compaction_keeps_the_table(spark, data_root, tmp_path):
    from keyloom.streaming.batches import compact

    t = _log(data_root, "user_profiles")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_parts(t, src, [50, 100], stop=2)
    args = dict(output=out, checkpoint=ckpt, max_files_per_trigger=1)
    jobs.wait_all(jobs.start_current_profiles_stream(spark, src, **args))
    assert compact(spark, out, ["user"], ["profile", "seq"], order="seq") == 1
    _write_parts(t, src, [50, 100], start=2)
    jobs.wait_all(jobs.start_current_profiles_stream(spark, src, **args))
    want = enrichment.current_profiles(read_records(spark, table_path(os.path.join(data_root, "sf0.001"), "user_profiles")))
    assert rows_of(jobs.read_profile_table(spark, out)) == rows_of(want)


def test_command_line_stream(spark, data_root, tmp_path):
    src = str(tmp_path / "src")
    _write_parts(_log(data_root, "colour_votes"), src, [300])
    out = str(tmp_path / "out")
    jobs.main(["colour_counts", "--input", src, "--output", out, "--checkpoint", str(tmp_path / "ckpt"), "--available-now"])
    want = colours.colour_counts(read_records(spark, table_path(os.path.join(data_root, "sf0.001"), "colour_votes")))
    assert rows_of(jobs.read_colour_table(spark, out)) == rows_of(want)


def test_changelog_streams_equal_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    votes = _log(data_root, "colour_votes")
    got = _run(
        tmp_path / "votes",
        lambda s, **kw: jobs.start_colour_counts_changelog_stream(spark, s, **kw),
        lambda o: jobs.read_changelog(spark, o, ["seq", "step", "colour", "count"]),
        votes,
        cuts=(200, 201, 600),
        restart_at=2,
    )
    assert rows_of(got) == rows_of(colours.colour_counts_changelog(read_records(spark, table_path(base, "colour_votes"))))
    lines = _with_late_copy(_log(data_root, "text_lines"))
    got = _run(
        tmp_path / "lines",
        lambda s, **kw: jobs.start_word_count_changelog_stream(spark, s, **kw),
        lambda o: jobs.read_changelog(spark, o, ["seq", "pos", "word", "count"]),
        lines,
        cuts=(100, 180),
        restart_at=1,
    )
    assert rows_of(got) == rows_of(wordcount.word_count_changelog(read_records(spark, table_path(base, "text_lines"))))


@pytest.mark.parametrize("seqs,restart_at", [((), None), ((30_000, 31_000, 90_000), 2)])
def test_backfill_purchases_stream(spark, data_root, tmp_path, seqs, restart_at):
    profiles, purchases = _log(data_root, "user_profiles"), _log(data_root, "user_purchases")
    folders = [str(tmp_path / "profiles"), str(tmp_path / "purchases")]
    args = dict(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), max_files_per_trigger=1)
    for part in [(0, restart_at), (restart_at, None)] if restart_at else [(0, None)]:
        for folder, table in zip(folders, (profiles, purchases)):
            cuts = [int((table.column("seq").to_numpy() < s).sum()) for s in seqs]
            _write_parts(table, folder, cuts, *part)
        jobs.wait_all(jobs.start_backfill_purchases_stream(spark, *folders, **args))
    base = os.path.join(data_root, "sf0.001")
    want = enrichment.backfilled_purchases(*(read_records(spark, table_path(base, name)) for name in ("user_profiles", "user_purchases")))
    assert rows_of(spark.read.parquet(args["output"]).select("seq", "key", "profile_seq", "value")) == rows_of(want)
    assert want.count() > 50


def test_a_latest_start_has_a_position_for_each_partition(spark, tmp_path):
    """Positions of a Kafka topic: the offset, then 16 bits of the partition."""

    def write(name, places, stamp):
        rows = [{"seq": (offset << 16) + partition, "key": "k", "value": "v", "ts": None} for partition, offset in places]
        os.makedirs(tmp_path / "log", exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "log" / name)
        os.utime(tmp_path / "log" / name, (stamp, stamp))

    args = dict(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), start="latest")
    write("a.parquet", [(0, 999_999), (0, 1_000_000), (1, 500)], 1_700_000_000)
    jobs.wait_all(jobs.start_records_from_position(spark, str(tmp_path / "log"), **args))
    write("b.parquet", [(0, 1_000_001), (1, 501), (2, 0)], 1_700_000_060)
    jobs.wait_all(jobs.start_records_from_position(spark, str(tmp_path / "log"), **args))
    got = {(r.seq & 65535, r.seq >> 16) for r in spark.read.parquet(args["output"]).collect()}
    assert got == {(0, 1_000_001), (1, 501), (2, 0)}

    args = dict(output=str(tmp_path / "out2"), checkpoint=str(tmp_path / "ckpt2"), start={0: 1_000_000 << 16, 1: (500 << 16) + 1})
    jobs.wait_all(jobs.start_records_from_position(spark, str(tmp_path / "log"), **args))
    assert spark.read.parquet(args["output"]).count() == 3


def test_each_micro_batch_sees_the_user_table_as_it_stands(spark, tmp_path):
    store, log = str(tmp_path / "users"), str(tmp_path / "purchases")
    changes = [(1, "a", "A"), (2, "b", "B"), (3, "a", None), (4, "c", "")]
    args = dict(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"))

    def users():
        return read_store(spark, store).where("profile IS NOT NULL")

    for n, purchases in ((2, [(10, "a", "x"), (11, "b", "y"), (11, "b", "y"), (12, None, "z")]), (4, [(11, "b", "y"), (13, "a", "x"), (14, "c", "w")])):
        profiles_upsert_merge(spark, records(spark, changes[:n]), store)
        records(spark, purchases).coalesce(1).write.mode("append").parquet(log)
        jobs.wait_all(jobs.start_enrich_purchases_refreshed(spark, log, users, **args))
    assert rows_of(jobs.read_enriched(spark, args["output"])) == sorted(
        [
            ("left", 10, "a", "Purchase= x, UserInfo = [A]"), ("inner", 10, "a", "Purchase=x, UserInfo = [A]"),
            ("left", 11, "b", "Purchase= y, UserInfo = [B]"), ("inner", 11, "b", "Purchase=y, UserInfo = [B]"),
            ("left", 13, "a", "Purchase=x,UserInfo=null"),
            ("left", 14, "c", "Purchase= w, UserInfo = []"), ("inner", 14, "c", "Purchase=w, UserInfo = []"),
        ],
        key=repr,
    )
