"""Sharding, quality rules, languages, pages and vectors."""

from __future__ import annotations

import collections
import math
import random
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F
from keyloom.llm import language, pages, quality, queries, sharding, vectors


def test_shards(spark, tmp_path):
    texts = [None, "", "é", *("x" * (n % 97) for n in range(1000))]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs, 5, str(tmp_path / "map")).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    load, places = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        load[r.shard] += r.size
        places[r.shard].append(r.position)
    assert set(load) == set(range(5)) and max(load.values()) - min(load.values()) < 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shard_documents(docs.limit(0), 5, str(tmp_path / "none")).count() == 0


def test_rebalancing_moves_only_what_it_must(spark, tmp_path):
    sizes = spark.range(400).select(F.col("id").cast("int").alias("slot"), (100 + F.col("id") % 7).alias("bytes"), F.lit(1).cast("long").alias("rows"))
    first = sharding.store_slot_map(sharding.plan_slots(sizes, 4), str(tmp_path / "map"), 0)
    grown = sharding.store_slot_map(sharding.plan_slots(sizes, 5, first), str(tmp_path / "map"), 1)
    before, after = ({r.slot: r.shard for r in m.collect()} for m in (first, grown))
    moved = [s for s in before if before[s] != after[s]]
    assert len(before) == len(after) == 400 and {after[s] for s in moved} == {4} and 75 <= len(moved) <= 90


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_quality(spark):
    good = " ".join(f"the word{i} of" for i in range(30))
    texts = [None, "", " \n\n", "a a a a", "a b c a b c", "x\n x\nx\n\n\n", "é # & x\x0by", good, good + " ###" * 60, "the same of " * 40]
    rows = quality.judge(spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(texts[r.doc_id])
    assert [r.doc_id for r in rows if r.kept] == [7]


def test_languages(spark):
    # Made-up languages of different syllables.
    kinds = {"aa": ["ka", "to", "ri"], "bb": ["schu", "grö", "pfen"], "cc": ["ция", "ово", "ный"]}
    rows = [(i, "".join(s[(i * 7 + k * k) % 3] + (" " if k % 3 == 0 else "") for k in range(20 + i % 9)), lang, 1) for i in range(300) for lang, s in kinds.items()]
    docs = spark.createDataFrame([*rows, (1, None, "aa", 1), (2, "12 !?", "aa", 1), (3, "", None, 1)], "doc_id long, text string, lang string, score int")
    model = language.fit(docs.filter("doc_id % 5 > 0"))
    found = language.identify(docs, model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if not r.text or r.text == "12 !?"} == {"und"}
    held = [r for r in found if r.doc_id % 5 == 0]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}
    signs = spark.createDataFrame([("½ ²",), ("① ٣ _",), ("ª",)], "text string")
    assert [r.lang_pred == "und" for r in language.identify(signs, model).collect()] == [True, True, False]


PAGE = (
    '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="post post-{n}"><h1>Head {n}</h1>'
    "<p>Some <b>bold\n text &amp; more<br><p>{body}</div><div class='comments'><p>I read this and have a very long opinion on it.</p></div>"
    "<footer>A footer that is much longer than some of the articles on this host, {n}</footer></body></html>"
)


def test_pages(spark):
    rows = [(n, f"http://Host.example/{n}", PAGE.format(n=n, body="word " * (n * 5)), "x") for n in range(8)]
    odd = [(100, None, None, "x"), (101, "no url", "", "x"), (102, "http://other.example", "plain &lt;text&gt;", "x"), (103, "http://other.example", "<div" * 500, "x")]
    got = {r.page_id: r for r in pages.extract_main_text(spark.createDataFrame([*rows, *odd], "page_id long, url string, html string, text string")).collect()}
    for n in range(8):
        lines = [f"Head {n}", "Some bold text & more", " ".join(["word"] * (n * 5))]
        assert got[n].text == "\n".join(x for x in lines if x) and got[n].n_chars == len(got[n].text)
    assert [got[i].text for i in (100, 101, 102, 103)] == ["", "", "plain <text>", ""]


def page_text(body):
    blocks = pages.read_blocks(f"<html><body><nav><a href='/'>Home</a></nav>{body}<footer>About us</footer></body></html>")
    return pages.main_text(blocks, pages.best_container(blocks))


def test_an_article_is_taken_with_its_lead_and_all_sections():
    long, short = "long " * 60, "short " * 20
    article = f"<article><h1>Head</h1><p>Lead</p><div class=body><p>{long}</p></div><section class=more><p>{short}</p></section></article>"
    whole = "\n".join(["Head", "Lead", long.strip(), short.strip()])
    links = "<div class=list>" + "<a href='/x'>Another page</a> " * 9 + "</div>"
    assert page_text(article) == page_text(f"<div class=page>{links}{article}</div>") == whole
    assert page_text(f"<div class=page>{links}<div class=post><p>Lead</p><div class=body>{long}</div></div></div>") == "Lead\n" + long.strip()


@pytest.mark.parametrize("around", ["div class='content with-sidebar'", "div class=no-sidebar", "div id=has-comments", "form action='/'", "div class=widget"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_marked_element_around_the_article_does_not_hide_it(around, tag):
    asides = "<div class='comments-area'><article class=comment>I think so too</article></div><div class=sidebar>Buy this</div>"
    assert page_text(f"<{around}><{tag}><p>{'word ' * 50}</p></{tag}>{asides}</{around.split()[0]}>") == " ".join(["word"] * 50)


@pytest.mark.parametrize(
    "paragraph, text",
    [
        ("Hello <b>big</b> <a href='/x'>wide</a> world", "Hello big wide world"),
        ("H<sub>2</sub>O and E=mc<sup>2</sup>", "H2O and E=mc2"),
        ("An <b>unclosed <i>tag</b> here</i>, <br>then more", "An unclosed tag here, then more"),
        ("<span class=share>One</span> word", "One word"),
    ],
)
def test_inline_elements_do_not_end_a_block(paragraph, text):
    assert page_text(f"<article><p>{paragraph}</p><p>{'word ' * 50}</p></article>") == text + "\n" + " ".join(["word"] * 50)


def test_classes_that_only_begin_like_an_aside_hide_nothing():
    parts = "<p class=related-work>Others did it</p><div class=banner-year>1999</div><h2 class=related>See also</h2><p class=notice>Mind the gap</p>"
    article = f"<article>{parts}<p>{'word ' * 50}</p><div class=related>Another page</div><div class=sidebar-left>Buy</div></article>"
    assert page_text(article).split("\n")[:-1] == ["Others did it", "1999", "See also", "Mind the gap"]


def test_an_article_far_inside_is_told_from_what_surrounds_it():
    links = "<div class=list>" + "<a href='/x'>Another page</a> " * 90 + "</div>"
    for depth in (40, 3000):
        assert page_text("<div>" * depth + links + f"<div class=post><p>{'word ' * 50}</p></div>" + "</div>" * depth) == " ".join(["word"] * 50)


@pytest.mark.parametrize("markup", ["<b>x</i>", "<i><p><b>x", "<div>x", "<ul class=nav><li>x", "<a 'x"])
def test_large_broken_pages_are_read_in_little_time(markup):
    start = time.monotonic()
    page_text(markup * (1_000_000 // len(markup)) + "</i>" * 50_000)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("block", [16, 2048])
def test_repeated_vectors_are_searched_and_found_once(spark, tmp_path, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rows = [(i, [math.sin(i * k) for k in range(1, 9)]) for i in range(100)]
    again = [*rows, rows[20], rows[20], rows[3], (40, [0.0] * 8)]
    spark.createDataFrame(again, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = [tuple(r) for r in queries.nearest_vectors(spark, str(tmp_path)).collect()]
    assert len(found) == 100 and len({(q, v) for q, _, v, _ in found}) == 100
    rows[40] = (40, min([0.0] * 8, rows[40][1]))
    expected = vectors.search_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(found) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("block", [16, 2048])
def test_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rows = [(i, [math.sin(i * k) * (1 + i % 3) for k in range(1, 9)], 1) for i in range(300)]
    rows += [(i, [0.5] * 8, 1) for i in range(300, 400)]  # many equal vectors
    odd = [(400, None, 1), (420, [1.0, None], 1), (440, [float("nan")] * 8, 1), (460, [float("inf")] * 8, 1), (480, [2.0], 1), (500, [], 1)]
    found = vectors.search_embeddings(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, rank int"))
    known = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in spark.createDataFrame([*rows, *odd[4:]], "vec_id long, embedding array<float>, rank int").collect()}
    want = []
    for q in (i for i in known if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:20])]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vectors.search_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
