"""Packing tokenized documents into training sequences of a fixed length.

Each packing task places pieces by best fit: a piece goes into the open
sequence that it fills most.  The number of open sequences is fixed; free
spaces are the bits of one integer, so the best fit is its lowest set bit
above the piece's length.  When too many are open, the fullest closes.
Pieces come by falling length, so that small ones are left to fill gaps; then
2048 open sequences pack as well as any number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.segments import as_bytes, segment_ids
from keyloom.llm.tables import stored

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 2048
PIECES_PER_TASK = 1 << 14


class Packer:
    """Best fit into a bounded number of open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, open_sequences: int = OPEN_SEQUENCES) -> None:
        self._capacity = capacity
        self._most = open_sequences
        self._free = 0  # bit f is set when an open sequence has f tokens free
        self._open: dict[int, list[int]] = {}
        self._count = 0
        self._next = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence number and offset of a piece of 1 to ``capacity`` tokens."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self._capacity, self._next
            self._next += 1
        if free > length:
            if self._count >= self._most:
                self._take((self._free & -self._free).bit_length() - 1)
            self._open.setdefault(free - length, []).append(number)
            self._free |= 1 << (free - length)
            self._count += 1
        return number, self._capacity - free

    def _take(self, free: int) -> int:
        numbers = self._open[free]
        number = numbers.pop()
        if not numbers:
            del self._open[free]
            self._free &= ~(1 << free)
        self._count -= 1
        return number


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Tokenize ``docs (doc_id, text, ...)`` and cut what is longer than a sequence.

    Every document gets ``end_id`` behind its ids; a null text is that id
    alone.  Returns ``(doc_id, piece, start, length, ids_crc32)`` and, unless
    ``keep_ids`` is false, ``ids``.  The check sum is over the ids as
    little-endian unsigned 32-bit integers.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = as_bytes([end_id])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = segment_ids(vocabulary.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                tokens = b"".join(map(segments.__getitem__, (text.as_py() or b"").split())) + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if keep_ids:
                        ids.append(np.frombuffer(part, np.int32))
            columns = {
                "doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if keep_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces (length, ...)``.

    Pieces are dealt evenly over tasks, so repeated or very frequent keys do
    not matter, and each task takes its longest pieces first.  The number of
    tasks follows the number of pieces.  A piece has 1 to ``capacity`` tokens.
    """
    pieces = stored(pieces, "pieces")
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    dealt = pieces.repartition(tasks).withColumn("sequence_id", F.spark_partition_id().cast("long") * F.lit(1 << 32))
    ordered = dealt.sortWithinPartitions(F.desc("length"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, open_sequences)
        for batch in batches:
            placed = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            first = batch.column("sequence_id").to_numpy()
            at = batch.schema.get_field_index("sequence_id")
            batch = batch.set_column(at, "sequence_id", pa.array(first + placed[:, 0]))
            yield batch.append_column("offset", pa.array(placed[:, 1]))

    return ordered.mapInArrow(run, ordered.schema.simpleString().removeprefix("struct<").removesuffix(">") + ",offset:bigint")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Tokenize documents and give every piece its place: see :func:`token_pieces` and :func:`pack`."""
    return pack(token_pieces(docs, tokenizer_json, capacity, keep_ids=keep_ids), capacity)
