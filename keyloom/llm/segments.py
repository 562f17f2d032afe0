"""Tokenizing white-space separated segments once each.

A tokenizer that drops white space gives a text the tokens of its segments in
order, so a segment seen before need not be encoded again.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array
from collections.abc import Callable, Mapping

from keyloom.llm.bpe import byte_characters

CACHED_SEGMENTS = 300_000
_AS_CHARACTER = {b: c for c, b in byte_characters().items()}


def load_tokenizer(tokenizer_json: str):
    """The tokenizer of a ``tokenizer.json``, single-threaded, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Segments(dict):
    """Maps a segment's UTF-8 bytes to its ids or to their number, encoding it when it is new.

    ``known`` is a fixed table that is never forgotten; new segments are kept
    beside it until there are ``limit`` entries in all, then dropped together.
    ``keep`` turns ids into what is stored, which must add up over segments.
    """

    def __init__(self, tokenizer, keep: Callable, known: Mapping | None = None, limit: int = CACHED_SEGMENTS) -> None:
        super().__init__(known or {})
        self._keep = keep
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._known = known or {}
        self._limit = limit

    def __missing__(self, segment: bytes):
        if len(self) >= self._limit:
            self.clear()
            self.update(self._known)
        value = self._value(segment)
        if len(segment) <= 64:
            self[segment] = value
        return value

    def _value(self, segment: bytes):
        """A word and the comma or stop behind it are separate tokens, so the word alone is looked up."""
        if b"<|" not in segment:
            if segment[-1:] in (b",", b".") and segment[:-1].decode("utf-8")[-1:].lower()[-1:].isalpha():
                return self[segment[:-1]] + self[segment[-1:]]
            if segment != (small := segment.lower()):
                return self[small]
        text = segment.decode("utf-8")
        word = text.lower()
        if word.isalpha() and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            # One word: it needs no normalizing or splitting, only merging.
            return self._keep([t.id for t in self._merge(word.encode("utf-8").decode("latin-1").translate(_AS_CHARACTER))])
        return self._keep(self._tokenizer.encode(text, add_special_tokens=False).ids)


def as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@functools.lru_cache(maxsize=2)
def segment_ids(tokenizer_json: str) -> Segments:
    """A worker's table of segment ids, as little-endian unsigned 32-bit integers."""
    return Segments(load_tokenizer(tokenizer_json), as_bytes)
