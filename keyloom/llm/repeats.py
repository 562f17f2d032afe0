"""Removing passages that occur more than once in a corpus, by suffix order.

A position repeats when the ``length`` bytes from it also start elsewhere.  To
find such positions without one suffix array over everything, positions with
equal strings are first brought together:

1. Each string of ``length`` bytes is filed under the *anchor* with the least
   hash in it, so equal strings have equal anchors.  Neighbouring positions
   share an anchor and form one *piece* of text.
2. Only anchors that occur more than once matter.  Equal pieces count as one.
   Anchors that are very frequent, as in a common line, are filed again in
   shorter pieces under nearly the whole string, which spreads them.
3. Where an anchor has different pieces, their positions are put into suffix
   order.  Positions with equal strings are then neighbours, and the one that
   is smallest in the corpus is the earlier match of the others.  Groups that
   are too large for one task, as at the edges of a passage that very many
   documents have, are not put in order: their equal strings meet by a hash.
4. Documents look up their pieces and cut the bytes that are covered.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.tables import stored, with_row_keys

LENGTH = 200
ANCHOR_BYTES = 32
#: Positions in one piece of a frequent anchor.
FINE = 16
#: An anchor is frequent above this many pieces, or this share of all if that is more, which bounds their number.
FREQUENT_PIECES, FREQUENT_SHARE = 1000, 1e-6
#: Positions are hashed in blocks of this size, so long texts need no more memory than others.
BLOCK = 1 << 17
#: An anchor with more bytes in different pieces is not put into suffix order.  Tasks order up to twice as much
#: together, so ranks fit into 21 bits.
SORTED_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def pieces(data: bytes, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a text: anchor, identity of the piece's text, first position and number of positions."""
    found = [_pieces_of_block(data[at : at + BLOCK + length - 1], length, frequent, at) for at in range(0, len(data) - length + 1, BLOCK)]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _pieces_of_block(data: bytes, length: int, frequent: np.ndarray, at: int):
    powers, inverse = _powers(BLOCK + 4 * LENGTH + length)
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * inverse[:n], out=sums[1:])

    def digest(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((sums[end] - sums[start]) * powers[start] + (end - start).astype(np.uint64))

    size = min(ANCHOR_BYTES, length)
    hashes = _mixed((sums[size:] - sums[:-size]) * powers[: n - size + 1])
    window, starts = length - size + 1, n - length + 1
    # Least hash of each window, the leftmost of equals: its place is in the low bits.
    low = np.uint64((1 << 18) - 1)
    keyed = np.full(-(-len(hashes) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    keyed[: len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    rows = keyed.reshape(-1, window)
    to_left = np.minimum.accumulate(rows, axis=1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(to_right[:starts], to_left[window - 1 : window - 1 + starts]) & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, starts])
    place = anchor[first]
    key = hashes[place]
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, key), len(frequent) - 1)] == key
        if often.any():
            # Cut the positions of these anchors at fixed distances from the anchor.
            own = np.concatenate([np.arange(f, f + c) for f, c in zip(first[often], count[often])])
            to = np.repeat(place[often], count[often])
            step = (own - to) // FINE
            cut = np.flatnonzero(np.r_[True, (to[1:] != to[:-1]) | (step[1:] != step[:-1])])
            begin = to[cut] + step[cut] * FINE
            # What all strings of the step have in common, whichever of its positions exist here.
            shared = digest(begin + FINE - 1, begin + length) if length >= FINE else key[often]
            key = np.r_[key[~often], _mixed(shared ^ step[cut].astype(np.uint64))]
            place = np.r_[place[~often], begin]
            first = np.r_[first[~often], own[cut]]
            count = np.r_[count[~often], np.diff(np.r_[cut, len(own)])]
    piece = _mixed(digest(first, first + count + length - 1) ^ (place - first).astype(np.uint64))
    return key, piece, first + at, count


def string_digests(data: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of the string of ``length`` bytes from each position of a piece."""
    powers, inverse = _powers(BLOCK + 4 * LENGTH + length)
    sums = np.r_[np.uint64(0), np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * inverse[: len(data)])]
    return _mixed((sums[length:] - sums[:-length]) * powers[: len(data) - length + 1])


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` bytes from ``starts``, in suffix order; equal strings have equal ranks.

    Ranks of short strings give those of strings three times as long, for all
    positions at once.  ``data`` has at most 2**21 bytes.
    """
    n = len(data)
    if n > 1 << 21:
        raise ValueError(f"{n} bytes are too many to be ranked together")
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    depth = min(8, length)
    value = np.zeros(n, np.uint64)
    for i in range(depth):
        value = value << np.uint64(8) | padded[i : i + n]
    rank = _dense(value)
    everywhere = np.arange(n)

    def joined(at: np.ndarray, near: int, far: int) -> np.ndarray:
        a, b, c = rank[at], rank[np.minimum(at + near, n - 1)], rank[np.minimum(at + far, n - 1)]
        return _dense(a << np.uint64(42) | b << np.uint64(21) | c)

    while 3 * depth < length:
        rank = joined(everywhere, depth, 2 * depth)
        depth *= 3
    return joined(starts, (length - depth) // 2, length - depth)


def _dense(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ranked = values[order]
    out = np.empty(len(values), np.uint64)
    out[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
    return out


def earlier_matches(texts: list[bytes], times: np.ndarray, documents: np.ndarray, length: int) -> list[list[tuple[int, int, int]]]:
    """For each piece, ``(low, high, first)``: runs of positions that repeat, and the first document with them.

    ``times`` says how often a piece occurs and ``documents`` is the first
    document that has it.  In suffix order, positions with equal strings are
    one run; ordered by document inside it, the run's head is the earlier match
    of all others.
    """
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[owner] + offset
    rank = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), starts, length).astype(np.int64)
    order = np.lexsort((documents[owner], rank))
    heads = np.flatnonzero(np.r_[True, rank[order][1:] != rank[order][:-1]])
    total = np.add.reduceat(times[owner][order], heads)
    first = documents[owner][order][heads]
    repeats, earliest = total[rank] > 1, first[rank]
    change = np.r_[True, (owner[1:] != owner[:-1]) | (repeats[1:] != repeats[:-1]) | (earliest[1:] != earliest[:-1])]
    runs = np.flatnonzero(change)
    ends = np.r_[runs[1:], len(owner)] - 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for i, j in zip(runs[repeats[runs]], ends[repeats[runs]]):
        found[owner[i]].append((int(offset[i]), int(offset[j]), int(earliest[i])))
    return found


_SPANS = "array<struct<low: int, high: int, first: long>>"


def _spans(found: list[list[tuple[int, int, int]]]) -> pa.Array:
    kind = pa.struct([("low", pa.int32()), ("high", pa.int32()), ("first", pa.int64())])
    return pa.array([[dict(zip(("low", "high", "first"), s)) for s in spans] for spans in found], pa.list_(kind))


def _piece_rows(docs: DataFrame, length: int, frequent) -> DataFrame:
    """``(anchor, piece, doc_id, times, positions)`` for each different piece of each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                key, piece, _, count = pieces(text.as_py() or b"", length, frequent.value)
                _, at, times = np.unique(piece, return_index=True, return_counts=True)
                rows.append((key[at].view(np.int64), piece[at].view(np.int64), np.full(len(at), doc, np.int64), times, count[at]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["anchor", "piece", "doc_id", "times", "positions"])

    return docs.mapInArrow(run, "anchor long, piece long, doc_id long, times long, positions long")


def _ordered(rows: DataFrame, length: int) -> DataFrame:
    """``(anchor, piece, spans)`` for the pieces ``(anchor, piece, times, first, text)``, by suffix order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def settle() -> pa.RecordBatch:
            texts = [r["text"] for r in held]
            spans = earlier_matches(texts, np.array([r["times"] for r in held]), np.array([r["first"] for r in held]), length)
            keys = [pa.array([r[c] for r in held], pa.int64()) for c in ("anchor", "piece")]
            return pa.RecordBatch.from_arrays([*keys, _spans(spans)], ["anchor", "piece", "spans"])

        for batch in batches:
            for row in batch.to_pylist():
                if size >= SORTED_BYTES and row["anchor"] != held[-1]["anchor"]:
                    yield settle()
                    held.clear()
                    size = 0
                held.append(row)
                size += len(row["text"])
        if held:
            yield settle()

    together = rows.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(run, f"anchor long, piece long, spans {_SPANS}")


def _matched(rows: DataFrame, length: int) -> DataFrame:
    """What :func:`_ordered` returns, by a hash of each position's string; no task holds the pieces of an anchor."""

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [string_digests(t.as_py(), length).view(np.int64) for t in batch.column("text")]
            if digests:
                row = pa.array(np.repeat(np.arange(len(digests)), [len(d) for d in digests]))
                columns = [batch.column(c).take(row) for c in ("anchor", "piece", "times", "first")]
                at = pa.array(np.concatenate([np.arange(len(d), dtype=np.int32) for d in digests]))
                yield pa.RecordBatch.from_arrays([*columns, at, pa.array(np.concatenate(digests))], ["anchor", "piece", "times", "first", "at", "string"])

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for places in batch.column("places").to_pylist():
                spans: list[tuple[int, int, int]] = []
                for at, first in sorted((p["at"], p["first"]) for p in places):
                    low = spans.pop()[0] if spans and spans[-1][1:] == (at - 1, first) else at
                    spans.append((low, at, first))
                found.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("anchor"), batch.column("piece"), _spans(found)], ["anchor", "piece", "spans"])

    each = stored(rows.mapInArrow(strings, "anchor long, piece long, times long, first long, at int, string long"), "strings")
    equal = each.groupBy("anchor", "string").agg(F.sum("times").alias("times"), F.min("first").alias("first")).filter("times > 1")
    places = each.select("anchor", "piece", "at", "string").join(equal, ["anchor", "string"])
    places = places.groupBy("anchor", "piece").agg(F.collect_list(F.struct("at", "first")).alias("places"))
    return places.mapInArrow(runs, f"anchor long, piece long, spans {_SPANS}")


def repeated_pieces(docs: DataFrame, length: int, spread: DataFrame) -> tuple[DataFrame, object]:
    """``(doc_id, found)`` for documents with repeats, and the frequent anchors.

    ``found`` lists the repeated pieces of the document with their spans.
    ``spread`` is ``docs`` partitioned by ``doc_id``.  It is joined in the same
    way here and by the caller, so its texts are shuffled once for both.
    """
    sc = docs.sparkSession.sparkContext
    none = sc.broadcast(np.empty(0, np.uint64))
    anchors = _piece_rows(docs, length, none).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum("times").alias("times"))
    shared = stored(anchors.filter("times > 1").drop("times"), "shared-anchors")
    often = max(FREQUENT_PIECES, FREQUENT_SHARE * (shared.agg(F.sum("n")).first()[0] or 0))
    frequent = sc.broadcast(np.sort(shared.filter(F.col("n") > often).select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64)))

    rows = _piece_rows(docs, length, frequent)
    if len(frequent.value):
        fine = rows.filter(F.col("positions") <= FINE)
        again = fine.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum("times").alias("times")).filter("times > 1").drop("times")
        shared = shared.unionByName(again).select("anchor").distinct()
    rows = stored(rows.join(shared.select("anchor"), "anchor", "left_semi"), "shared-pieces")

    each = rows.groupBy("anchor", "piece").agg(F.sum("times").alias("times"), F.min("doc_id").alias("first"), F.max("positions").alias("positions"))
    each = stored(each, "different-pieces")
    size = F.sum(F.col("positions") + (length - 1))
    several = stored(each.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), size.alias("bytes")), "anchor-sizes")
    alone = each.join(several.filter("n = 1"), "anchor", "left_semi").filter("times > 1")
    whole = F.array(F.struct(F.lit(0).alias("low"), (F.col("positions") - 1).cast("int").alias("high"), "first"))
    alone = alone.select("anchor", "piece", whole.alias("spans"))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, asked in zip(*(batch.column(n) for n in ("doc_id", "text", "wanted"))):
                if not asked.is_valid:
                    continue
                data, asked = text.as_py().encode("utf-8"), asked.values
                key, piece, first, count = pieces(data, length, frequent.value)
                known, at = np.unique(piece.view(np.int64), return_index=True)
                at = at[np.searchsorted(known, asked.field("piece").to_numpy())]
                out = [data[first[i] : first[i] + count[i] + length - 1] for i in at]
                columns = [asked.field("anchor"), asked.field("piece"), asked.field("times"), pa.array([doc.as_py()] * len(at), pa.int64()), pa.array(out, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "piece", "times", "first", "text"])

    def read(anchors: DataFrame) -> DataFrame:
        differing = each.join(anchors, "anchor", "left_semi")
        wanted = differing.groupBy(F.col("first").alias("doc_id")).agg(F.collect_list(F.struct("anchor", "piece", "times")).alias("wanted"))
        asked = spread.join(wanted, "doc_id", "left").select(*spread.columns, "wanted")
        return asked.mapInArrow(texts, "anchor long, piece long, times long, first long, text binary")

    large = several.filter((F.col("n") > 1) & (F.col("bytes") > SORTED_BYTES))
    ordered = _ordered(read(several.filter((F.col("n") > 1) & (F.col("bytes") <= SORTED_BYTES))), length)
    decided = ordered.filter(F.size("spans") > 0).unionByName(alone)
    if not large.isEmpty():
        decided = decided.unionByName(_matched(read(large), length))
    found = rows.select("anchor", "piece", "doc_id").join(decided, ["anchor", "piece"])
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("piece", "spans")).alias("found")), frequent


def covered_bytes(data: bytes, doc: int, found: pa.Array | None, length: int, frequent: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which bytes of a document to remove, as a mask."""
    covered = np.zeros(len(data) + 1, np.int64)
    if found is None or not len(found):
        return covered[:-1] > 0
    spans = dict(zip(found.field("piece").to_pylist(), found.field("spans").to_pylist()))
    _, piece, first, _ = pieces(data, length, frequent)
    own = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for name, at in zip(piece.view(np.int64).tolist(), first.tolist()):
        for span in spans.get(name) or ():
            low, high = at + span["low"], at + span["high"]
            if keep_first and span["first"] == doc:
                own.append((np.arange(low, high + 1), string_digests(data[low : high + length], length)))
            else:
                # Strings from low to high cover all bytes up to the end of the last.
                covered[low] += 1
                covered[high + length] -= 1
    # Where this document has the first copy, only what it repeats itself goes.
    starts, digests = (np.concatenate(x) for x in zip(*own))
    order = np.argsort(starts)
    again = np.ones(len(order), bool)
    again[np.unique(digests[order], return_index=True)[1]] = False
    np.add.at(covered, starts[order][again], 1)
    np.add.at(covered, starts[order][again] + length, -1)
    return np.cumsum(covered[:-1]) > 0


def _cut(rows: DataFrame, length: int, keep_first: bool, schema: str, result) -> DataFrame:
    """Apply ``result(data, mask)`` to every row of ``rows (doc_id, text, ...)``, whose ids do not repeat.

    It returns a tuple in the order of ``schema``, which takes the text's place.
    """
    spread = rows.repartition("doc_id")
    found, frequent = repeated_pieces(rows.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text"), length, spread)
    names = [c.split()[0] for c in schema.split(", ")]
    others = [c for c in rows.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, pieces_found in zip(*(batch.column(n) for n in ("doc_id", "text", "found"))):
                data = (text.as_py() or "").encode("utf-8")
                mask = covered_bytes(data, doc.as_py(), pieces_found.values, length, frequent.value, keep_first)
                out.append(result(data, mask))
            if out:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *(pa.array(c) for c in zip(*out))], [*others, *names])

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others]
    return spread.join(found, "doc_id", "left").select(*rows.columns, "found").mapInArrow(run, ", ".join([*kinds, schema]))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs (doc_id, text, ...)`` without later copies of passages of ``length`` bytes or more.

    The first copy stays: that in the document with the smallest id, and in it
    the one that comes first.  Copies are judged on the input.  Characters are
    never cut apart.  Null texts, rows without an id, texts shorter than
    ``length`` and all other columns come back as they are.  Rows that share an
    id are documents of their own; one of them counts as the first.
    """

    def kept(data: bytes, mask: np.ndarray) -> tuple[str]:
        if not mask.any():
            return (data.decode("utf-8"),)
        # A character goes only if all of its bytes do.
        lead = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        whole = np.repeat(np.logical_and.reduceat(mask, lead), np.diff(np.r_[lead, len(data)]))
        return (np.frombuffer(data, np.uint8)[~whole].tobytes().decode("utf-8"),)

    others = [F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns) if c != "text"]
    rows = with_row_keys(docs.select("doc_id", "text", F.struct(F.col("text").isNull().alias("empty"), *others).alias("row")), "key")
    cut = _cut(rows.select(F.col("key").alias("doc_id"), "text", "row"), length, True, "text string", kept)
    text = F.when(~F.col("row.empty"), F.col("text"))
    return cut.select(*((text if c == "text" else F.col(f"row._{i}")).alias(c) for i, c in enumerate(docs.columns)))


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left when every copy of a repeated passage goes, the first one too.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every
    row: the UTF-8 size of the text, the removed bytes, the runs they form, and
    the lower-case SHA-256 of the other bytes.  A null text counts as empty.
    """

    def digest(data: bytes, mask: np.ndarray) -> tuple[int, int, int, str]:
        left = np.frombuffer(data, np.uint8)[~mask].tobytes() if mask.any() else data
        spans = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + (len(mask) > 0 and mask[0]))
        return len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest()

    rows = with_row_keys(docs.select("doc_id", "text"), "key").select(F.col("key").alias("doc_id"), "text", F.col("doc_id").alias("own_id"))
    found = _cut(rows, length, False, "n_bytes long, n_removed long, n_spans long, kept_sha256 string", digest)
    return found.select(F.col("own_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
