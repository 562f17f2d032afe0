"""Encoding, token counts and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array

import pytest

from keyloom.llm import bpe, packing, token_counts
from keyloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from keyloom.llm.segments import load_tokenizer

SCHEMA = "doc_id long, text string, n_tokens string"
TEXTS = [
    None, "", " ", "a", "Hello, world.  Two spaces\n \nand lines", "é É 日本 🙂 ß İ. Σ", "<|endoftext|> inside <|endoftext|>",
    "\x1c\x85　x", "it's we'LL 1234 --", "ab" * 3000, "word " * 5000, "a", "a",
]


@pytest.fixture(scope="module")
def docs(spark):
    # The last column has the name of a result column; its content must not matter.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_stream_equals_encoding_at_once():
    encoder = bpe.encoder(tokenizer_file(BYTE_VOCABULARY))
    tokenizer = load_tokenizer(tokenizer_file(BYTE_VOCABULARY))
    rng = random.Random(1)
    words = [b.decode() for b in encoder.transducer.token_bytes.values() if b.isalpha()]
    parts = [" ", "  ", "\n", "'s", "9", "é", "…", *words[:200]]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(2000)] + ["".join(rng.choices(words, k=500)) for _ in range(5)]
    for text in [*texts, *(t or "" for t in TEXTS)]:
        ids = b"".join(encoder.encode(text))
        assert ids == array("I", ids_of(tokenizer, text)).tobytes()
        back = encoder.decoder()
        assert "".join(back.decode(ids[i : i + 4]) for i in range(0, len(ids), 4)) + back.finish() == text


def test_encoding_tables(spark, docs):
    spec = tokenizer_file(BYTE_VOCABULARY)
    tokenizer = load_tokenizer(spec)
    encoded = bpe.encode_texts(docs, spec)
    assert {r.doc_id: r.text for r in bpe.decode_ids(encoded, spec).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    for r in bpe.encoding_digests(docs, spec).collect():
        ids = ids_of(tokenizer, TEXTS[r.doc_id])
        text = (TEXTS[r.doc_id] or "").encode()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(), hashlib.sha256(text).hexdigest())
    assert bpe.encoding_digests(docs.limit(0), spec).count() == 0


def test_token_counts(spark, docs):
    spec = tokenizer_file(WORD_VOCABULARY)
    tokenizer = load_tokenizer(spec)
    for frequent in (None, {}, token_counts.word_lengths(spec, ["hello", "word"])):
        got = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, spec, 2048, frequent).collect()}
        for i, text in enumerate(TEXTS):
            n = len(ids_of(tokenizer, text))
            assert got[i] == (len((text or "").encode()), n, n > 2048)


def test_packing(spark, docs):
    tokenizer = load_tokenizer(tokenizer_file(WORD_VOCABULARY))
    rows = packing.pack_documents(docs, tokenizer_file(WORD_VOCABULARY), 64).collect()
    whole: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(array("I", r.ids).tobytes())
        whole[r.doc_id] += r.ids
    assert whole == {i: [*ids_of(tokenizer, t), 1] for i, t in enumerate(TEXTS)}
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= sum(r.length for r in rows) / 64 + 2


def test_a_full_set_of_open_sequences_closes_the_fullest():
    packer = packing.Packer(10, open_sequences=2)
    assert [packer.place(n) for n in (7, 6, 5)] == [(0, 0), (1, 0), (2, 0)]
    assert packer.place(3) == (1, 6)  # sequence 0, with 3 free, was closed


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file(WORD_VOCABULARY, os.environ["TOKENIZER_DIR"]) == tokenizer_file(WORD_VOCABULARY)
