"""Byte-pair encoding as a streaming transducer, and its inverse.

A merge can only change how earlier text is tokenized through a chain of
merges of rising rank, so there is a number of bytes, the *sufficient
lookahead* of the merge list, after which a token can no longer change.  The
encoder reads a pre-token in windows, emits the tokens that lie further than
that from the window's end, and goes on behind them.  Its memory does not grow
with the pre-token, and the ids are those of encoding it at once.

The format is a byte-level ``tokenizer.json``: a vocabulary, a merge list and
special tokens that are recognised inside texts.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The characters with Unicode's White_Space property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split into pre-tokens that byte-level vocabularies are learned with.
PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
_TWO_SPACES = re.compile(r"\s\s")
_NEVER = 1 << 62
BLOCK_CHARS = 1 << 16
CACHED_SEGMENTS = 250_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that are printable in Latin-1 stand for themselves; the others take
    the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Transducer:
    """Encodes pre-tokens with a merge list, reading a bounded window at a time."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        as_byte = byte_characters()
        self.token_bytes = {i: bytes(map(as_byte.__getitem__, t)) for t, i in vocabulary.items() if all(c in as_byte for c in t)}
        self.first = [vocabulary[c] for c, _ in sorted(as_byte.items(), key=lambda x: x[1])]
        #: Pair of ids -> rank and merged id in one number, so that the least is the next merge.
        self.pairs: dict[int, int] = {}
        parts: dict[int, int] = {}
        reach: dict[int, int] = {}
        self.lookahead = 0
        for rank, (left, right) in enumerate(merges):
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.pairs.setdefault(a << 32 | b, rank << 32 | whole)
            # How far left of a window's end this merge can be the last of a chain: it needs on its
            # right a token that starts with the left part of an earlier merge of the chain.
            spine, before = b, 0
            while spine is not None:
                before = max(before, reach.get(spine, 0))
                spine = parts.get(spine)
            far = len(self.token_bytes[a]) + before
            reach[a] = max(reach.get(a, 0), far)
            self.lookahead = max(self.lookahead, far)
            parts.setdefault(whole, a)
        self.longest = max(map(len, self.token_bytes.values()))

    def merged(self, data: bytes) -> list[int]:
        """Ids of ``data`` taken as a whole: the lowest-ranked pair merges first, the leftmost of equals."""
        pairs = self.pairs
        ids = [self.first[b] for b in data]
        ranks = [pairs.get(a << 32 | b, _NEVER) for a, b in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best == _NEVER:
                break
            i = ranks.index(best)
            whole = best & 0xFFFFFFFF
            ids[i : i + 2] = [whole]
            del ranks[i]
            if i:
                ranks[i - 1] = pairs.get(ids[i - 1] << 32 | whole, _NEVER)
            if i < len(ranks):
                ranks[i] = pairs.get(whole << 32 | ids[i + 1], _NEVER)
        return ids

    def stream(self, data: bytes) -> Iterator[list[int]]:
        """Ids of ``data``, each part as soon as no later byte can change it."""
        window = 2 * self.lookahead + self.longest
        start = 0
        while len(data) - start > window:
            stable, end = [], 0
            for token in self.merged(data[start : start + window]):
                end += len(self.token_bytes[token])
                if end > window - self.lookahead:
                    end -= len(self.token_bytes[token])
                    break
                stable.append(token)
            yield stable
            start += end
        yield self.merged(data[start:])


class Encoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers.

    A text is cut before single spaces, where a pre-token always starts.  The
    ids of such segments are remembered, up to a fixed number of them.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.transducer = Transducer(spec["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self._special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._pre_tokens = _Remembered(self._encode_pre_token)
        self._spaced = _Remembered(lambda piece: self._encode_segment(" " + piece))

    def _encode_pre_token(self, text: str) -> bytes:
        return b"".join(array("I", ids).tobytes() for ids in self.transducer.stream(text.encode("utf-8")))

    def _encode_segment(self, text: str) -> bytes:
        return b"".join(map(self._pre_tokens.__getitem__, PRE_TOKENS.findall(text)))

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            cut = self._cut(text, start + BLOCK_CHARS)
            block = text[start:cut]
            if _TWO_SPACES.search(block):  # a run of white space may cross the cuts before single spaces
                yield self._encode_segment(block)
            else:
                first, *rest = block.split(" ")
                yield self._encode_segment(first) + b"".join(map(self._spaced.__getitem__, rest))
            start = cut

    @staticmethod
    def _cut(text: str, at: int) -> int:
        """The first place from ``at`` on before a space with no white space beside it, or the end."""
        while (at := text.find(" ", at)) > 0:
            if not text[at - 1].isspace() and not text[at + 1 : at + 2].isspace():
                return at
            at += 1
        return len(text)

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of ``text`` in blocks; special tokens written in it become their own ids."""
        start = 0
        for found in self._special_pattern.finditer(text) if self._has_special(text) else ():
            yield from self._encode_plain(text[start : found.start()])
            yield array("I", [self.special[found[0]]]).tobytes()
            start = found.end()
        yield from self._encode_plain(text[start:] if start else text)

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def decoder(self) -> Decoder:
        return Decoder(self.transducer.token_bytes | {i: s.encode("utf-8") for s, i in self.special.items()})


class Decoder:
    """Turns ids into text piece by piece.

    Bytes of a character that is not complete yet are held back until the
    ids that complete it arrive; a malformed sequence becomes U+FFFD.
    """

    def __init__(self, token_bytes: dict[int, bytes]) -> None:
        self._token_bytes = token_bytes
        self._text = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def decode(self, ids: bytes) -> str:
        return self._text.decode(b"".join(map(self._token_bytes.__getitem__, memoryview(ids).cast("I"))))

    def finish(self) -> str:
        """What is left; the decoder can then start on another text."""
        rest = self._text.decode(b"", final=True)
        self._text.reset()
        return rest


class _Remembered(dict):
    """Results of a function by argument; forgets all of them when it holds too many."""

    def __init__(self, function) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= CACHED_SEGMENTS:
            self.clear()
        value = self._function(key)
        if len(key) <= 64:
            self[key] = value
        return value


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder, with what it remembers, for all tasks of a worker."""
    return Encoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``(id, ids)`` with ids as an integer array.

    A null text has no tokens.  Other columns are dropped, rows are not.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(vocabulary.value)
        for batch in batches:
            for part in _slices(batch):
                ids = [list(memoryview(b"".join(code.encode(t or ""))).cast("I")) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, tokenizer_json: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The text of every id array: ``(id, text)``.  Null ids give the empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = encoder(vocabulary.value).decoder()
        for batch in batches:
            texts = [back.decode(array("I", ids or []).tobytes()) + back.finish() for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_column)


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every text, decode its ids again, and keep only digests of both.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``, one row per
    input row.  Ids are digested as little-endian unsigned 32-bit integers and
    the decoded text as UTF-8, both in lower-case hexadecimal.  Texts pass
    through in blocks, so the ids of a long one are never held together.  A
    null text counts as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(vocabulary.value)
        back = code.decoder()
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
                for ids in code.encode(text.as_py() or ""):
                    n += len(ids) // 4
                    ids_hash.update(ids)
                    text_hash.update(back.decode(ids).encode("utf-8"))
                text_hash.update(back.finish().encode("utf-8"))
                counts.append(n)
                of_ids.append(ids_hash.hexdigest())
                of_text.append(text_hash.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that ids as Python integers are held for few texts at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
