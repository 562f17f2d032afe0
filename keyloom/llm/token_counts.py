"""Token counts of whole texts without moving any text or word between machines.

Lengths are looked up in two tiers.  The first is a compact table of frequent
words, broadcast to every worker.  The second is a cache in each worker for
the words that it has met and the table lacks.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.segments import Segments, load_tokenizer

WORD_END = "</w>"


def frequent_word_lengths(tokenizer_json: str) -> dict[bytes, int]:
    """Token counts of the vocabulary's whole words, which are the frequent words of its language.

    A byte-pair vocabulary holds a word as one entry only if the word was
    frequent where it was learned.  Its size is fixed by the vocabulary, so
    the table stays small however large the corpus is, and needs no pass over
    it.  Pass other words to :func:`count_tokens` for a corpus of its own kind.
    """
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    words = [t.removesuffix(WORD_END) for t in vocabulary if t.endswith(WORD_END)]
    return word_lengths(tokenizer_json, [w for w in words if w.isascii() and w.isalpha()])


def word_lengths(tokenizer_json: str, words: Iterable[str]) -> dict[bytes, int]:
    """Token count of each word; none may hold white space."""
    words = list(words)
    encoded = load_tokenizer(tokenizer_json).encode_batch(words, add_special_tokens=False)
    return {w.encode("utf-8"): len(e.ids) for w, e in zip(words, encoded)}


@functools.lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str):
    return load_tokenizer(tokenizer_json)


_lengths: dict[int, Segments] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048, frequent: dict[bytes, int] | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs (doc_id, text, ...)``.

    ``n_bytes`` is the length in UTF-8 and ``over_limit`` tells texts of more
    than ``limit`` tokens.  A null text counts as empty.  The tokenizer must
    drop white space.  The work is one pass over the texts with no shuffle.
    """
    sc = docs.sparkSession.sparkContext
    table = sc.broadcast((tokenizer_json, frequent if frequent is not None else frequent_word_lengths(tokenizer_json)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, known = table.value
        lengths = _lengths.get(id(known))
        if lengths is None:
            _lengths.clear()
            lengths = _lengths[id(known)] = Segments(_tokenizer(spec), len, known)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            counts = pa.array([sum(map(lengths.__getitem__, t.split())) for t in texts], pa.int64())
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text")
    counted = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
