"""Near-duplicate documents by MinHash, confirmed on their full sets of word shingles.

1. Every document gets its set of word shingles, many universal hash minima of
   it, and bands of those.  Documents with equal sets are one from here on.
2. Documents that share a band are compared with the smallest id in it, their
   hub: a star, not all pairs.  Confirmed links are joined into components.
3. Where a band still spans several components, its members outside the hub's
   component are compared with all others in blocks: by their minima, and on
   their full sets where those look alike.  After that every pair that shares a
   band is either compared or already connected.

A pair at the threshold shares no band with a probability of about seven in a
million at 80 per cent, and two in a hundred million at 85.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.components import connected_components
from keyloom.llm.tables import stored, unsent

BANDS, BAND_ROWS = 30, 5
#: A block of a band has about so many documents, and less than so many bytes of text unless one text is longer.
BLOCK_DOCUMENTS, BLOCK_BYTES = 512, 1 << 25
#: Share of equal minima below which a pair is not confirmed: five standard errors under the threshold.
MARGIN = 5
#: The documents of one band are met by so many tasks when all that each needs is one row of their band.
BAND_TASKS = 16
_CACHED_WORDS = 200_000
_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADDENDS = _random.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)
_MIX = _random.integers(0, 1 << 63, BAND_ROWS + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Words(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = _Words()


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    ASCII letters are lower-cased; words are separated by ASCII white space.  A
    text with fewer words is one shingle, and one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    count = max(len(words) - size + 1, 1)
    joined = np.full(count, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        joined = (joined ^ hashes[i : i + count]) * _MIX[-1]
        joined ^= joined >> np.uint64(32)
    return np.unique(joined)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 256):
        np.minimum(least, (hashes[start : start + 256, None] * _FACTORS + _ADDENDS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    rows = least.reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = (keys ^ rows[:, i]) * _MIX[i]
        keys ^= keys >> np.uint64(29)
    return keys


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, same, bands, minima)`` for ``docs (doc_id, text, ...)``.

    ``same`` identifies the shingle set.  It is null, like bands and minima,
    for documents without words or id, which are linked with nothing.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, same, bands, low = [], [], [], []
            for doc, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                found = shingles(text.as_py(), size)
                counts.append(len(found))
                if len(found) and doc.is_valid:
                    least = minima(found)
                    same.append(xxhash.xxh3_128_digest(found.tobytes()))
                    bands.append(band_keys(least).view(np.int64))
                    # Minima of large sets are small numbers: only their low digits tell sets apart.
                    low.append(least.astype(np.uint8).tobytes())
                else:
                    same.append(None)
                    bands.append(None)
                    low.append(None)
            columns = [pa.array(counts, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(low, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "same", "bands", "minima"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, same binary, bands array<long>, minima binary")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs (u, v)`` whose full shingle sets share ``percent`` of their union or more.

    ``texts (doc_id, text)`` holds every document of the pairs.
    """
    both = pairs.join(unsent(texts.select(F.col("doc_id").alias("u"), F.col("text").alias("one"))), "u")
    both = both.join(unsent(texts.select(F.col("doc_id").alias("v"), F.col("text").alias("other"))), "v")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[int, np.ndarray] = OrderedDict()  # a hub comes with many rows

        def of(doc: int, text: pa.Scalar) -> np.ndarray:
            if doc not in recent:
                recent[doc] = shingles(text.as_py(), size)
                if len(recent) > 16:
                    recent.popitem(last=False)
            return recent[doc]

        for batch in batches:
            us, vs = batch.column("u").to_pylist(), batch.column("v").to_pylist()
            linked = []
            for u, v, one, other in zip(us, vs, batch.column("one").cast(pa.binary()), batch.column("other").cast(pa.binary())):
                a, b = of(u, one), of(v, other)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], ["u", "v"]).filter(pa.array(linked, pa.bool_()))

    return both.select("u", "v", "one", "other").mapInArrow(run, "u long, v long")


def _with_band(members: DataFrame, bands: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``members (band, doc_id, ...)`` with ``bands``, which has at most one row for each band."""
    dealt = members.withColumn("_task", F.pmod(F.xxhash64("doc_id"), F.lit(BAND_TASKS)).cast("int"))
    everywhere = bands.withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(BAND_TASKS - 1))))
    return dealt.join(unsent(everywhere), ["band", "_task"], how).drop("_task")


def _met_blocks(members: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs of blocks ``(band, few, others)`` of ``members (band, outside, doc_id, ...)``.

    Only blocks of members outside the hub's component meet the blocks of their band.
    """
    size = F.count(F.lit(1)) / BLOCK_DOCUMENTS
    if "text" in columns:
        size = F.greatest(size, F.sum(F.octet_length("text")) / BLOCK_BYTES)
    sizes = stored(members.groupBy("band").agg(F.ceil(size).cast("int").alias("blocks")), "band-sizes")
    dealt = _with_band(members, sizes).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    # Dealt anew, so that the blocks of a band that very many documents share are packed by many tasks.
    dealt = dealt.repartition("band", "outside", "block")
    packed = stored(dealt.groupBy("band", "outside", "block").agg(F.collect_list(F.struct(*columns)).alias("docs")), "band-blocks")
    few = packed.filter("outside").select("band", F.col("docs").alias("few"))
    return few.join(unsent(packed.select("band", F.col("docs").alias("others"))), "band").select("band", "few", "others")


class _Members:
    """One block of documents of a band."""

    def __init__(self, docs: pa.StructArray) -> None:
        self.docs = docs
        self.ids, self.parts = docs.field("doc_id").to_numpy(), docs.field("component").to_numpy()
        self.minima = np.frombuffer(b"".join(docs.field("minima").to_pylist()), np.uint8).reshape(len(docs), -1)
        self.bands = docs.field("bands").flatten().to_numpy().reshape(len(docs), -1)

    def like(self, other: _Members, i: int, band: int, least: float) -> np.ndarray:
        """Members of another component whose minima look like those of ``other``'s document ``i``.

        A pair that shares several bands is looked at in the first of them only.
        """
        near = np.flatnonzero((self.parts != other.parts[i]) & ((self.minima == other.minima[i]).sum(1) >= least))
        same = self.bands[near] == other.bands[i]
        return near[other.bands[i][same.argmax(1)] == band]


def links_across(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(u, v)`` between different components that share a band.

    ``members`` is ``(band, doc_id, component, hub_component, bands, minima)``.
    Minima tell first which documents have a possible partner; only their texts
    are fetched.  Then every possible pair is confirmed on its full sets, and a
    pair of blocks returns no more links than join its components.
    """
    share = percent / 100
    least = (share - MARGIN * (share * (1 - share) / len(_FACTORS)) ** 0.5) * len(_FACTORS)
    members = members.withColumn("outside", F.col("component") != F.col("hub_component")).drop("hub_component")
    columns = ["doc_id", "component", "minima", "bands"]

    def with_partner(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, few, others in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                few, others = _Members(few.values), _Members(others.values)
                near = [others.like(few, i, band, least) for i in range(len(few.ids))]
                found = np.unique(np.concatenate([few.ids[[len(x) > 0 for x in near]], *(others.ids[x] for x in near)]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), band)), pa.array(found)], ["band", "doc_id"])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, few, others in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                yield pa.RecordBatch.from_pylist(list(_confirmed_links(_Members(few.values), _Members(others.values), band, least, size, percent)), _LINK)

    possible = _met_blocks(members, columns).mapInArrow(with_partner, "band long, doc_id long").distinct()
    possible = stored(members.join(unsent(possible), ["band", "doc_id"]).join(unsent(texts), "doc_id"), "possible-partners")
    return _met_blocks(possible, [*columns, "text"]).mapInArrow(linked, "u long, v long")


_LINK = pa.schema([("u", pa.int64()), ("v", pa.int64())])


def _confirmed_links(few: _Members, others: _Members, band: int, least: float, size: int, percent: int) -> Iterator[dict[str, int]]:
    """A link for each two components that a pair of blocks joins, as long as others do not join them."""
    sets = [shingles(t.as_py(), size) for t in others.docs.field("text").cast(pa.binary())]
    above: dict[int, int] = {}

    def top(part: int) -> int:
        while part in above:
            part = above[part]
        return part

    for i, text in enumerate(few.docs.field("text").cast(pa.binary())):
        near = others.like(few, i, band, least)
        if not len(near):
            continue
        own = shingles(text.as_py(), size)
        counts = np.array([len(sets[j]) for j in near])
        every = np.concatenate([sets[j] for j in near])
        hit = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
        shared = np.add.reduceat(hit, np.cumsum(counts) - counts, dtype=np.int64)
        for j in near[100 * shared >= percent * (len(own) + counts - shared)]:
            a, b = top(int(few.parts[i])), top(int(others.parts[j]))
            if a != b:
                above[max(a, b)] = min(a, b)
                yield {"u": int(few.ids[i]), "v": int(others.ids[j])}


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate components of ``docs (doc_id, text, ...)``.

    Two documents are linked when their sets of distinct ``size``-word shingles
    share at least ``percent`` per cent of their union.  Returns ``(doc_id,
    n_shingles, component_id, kept)`` for every row: ``component_id`` is the
    smallest id that links lead to, the document's own if there is none, and
    ``kept`` marks that document.  A null text counts as empty.  Rows without
    an id are kept and have no component.
    """
    signed = stored(signatures(docs, size), "signatures")
    distinct = signed.filter("same IS NOT NULL").groupBy("same").agg(F.min(F.struct("doc_id", "bands", "minima")).alias("first"))
    distinct = stored(distinct.select("same", "first.*"), "distinct-sets")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    hubs = stored(banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "hubs")
    members = stored(_with_band(banded, hubs), "band-members")
    texts = stored(docs.select("doc_id", "text").join(unsent(members.select("doc_id").distinct()), "doc_id", "left_semi"), "texts")

    pairs = members.filter("doc_id <> hub").select(F.col("doc_id").alias("u"), F.col("hub").alias("v")).distinct()
    components = stored(connected_components(confirmed(pairs, texts, size, percent)), "components")

    def labelled(rows: DataFrame, column: str, label: str) -> DataFrame:
        found = components.select(F.col("node").alias(column), F.col("component").alias(label))
        return rows.join(unsent(found), column, "left").withColumn(label, F.coalesce(label, column))

    placed = stored(labelled(labelled(members, "doc_id", "component"), "hub", "hub_component"), "placed-members")
    split = placed.filter("component <> hub_component").select("band").distinct()
    open_members = _with_band(placed, split, "left_semi").join(unsent(distinct.select("doc_id", "minima", "bands")), "doc_id").drop("hub")
    more = links_across(open_members, texts, size, percent)
    between = labelled(labelled(more, "u", "a"), "v", "b").select(F.col("a").alias("u"), F.col("b").alias("v")).distinct()
    merged = connected_components(between).select(F.col("node").alias("part"), "component")

    parts = labelled(distinct.select("same", "doc_id"), "doc_id", "part").join(unsent(merged), "part", "left")
    parts = stored(parts.select("same", F.coalesce("component", "part").alias("component_id")), "set-components")
    found = signed.select("doc_id", "n_shingles", "same").join(unsent(parts), "same", "left")
    found = found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
