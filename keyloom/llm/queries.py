"""The operators applied to whole tables of one folder.

Functions of ``(spark, base_dir)`` read ``documents``, ``labels``, ``pages`` or
``embeddings`` there, and return one row per document, page, piece or match.
Tokenizer files come from ``tokenizer_dir``, by default the folder that the
environment variable ``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import bpe, language, near_duplicates, packing, pages, quality, quality_model, repeats, runs, sharding, token_counts, vectors
from keyloom.llm.tables import file_text, read_table
from keyloom.session import fresh_location

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SHARDS = 16


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """The content of a tokenizer file; workers get it from the driver."""
    return file_text(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def encoding_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    return bpe.encoding_digests(read_table(spark, base_dir, "documents"), tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, base_dir, "documents"), SHARDS, fresh_location(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file(WORD_VOCABULARY, tokenizer_dir), 2048)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 85 per cent or more."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), size=3, percent=85)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file(WORD_VOCABULARY, tokenizer_dir), 4096, keep_ids=False)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur twice."""
    return repeats.repeat_digests(read_table(spark, base_dir, "documents"), 200)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts behind the quality rules, and their verdict, for every document."""
    judged = quality.judge(read_table(spark, base_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed")


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by a check sum of its id is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out())
    model = language.fit(docs.filter("NOT held_out").select("text", "lang"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from the labels of documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    model = quality_model.fit(docs, read_table(spark, base_dir, "labels").filter(~held_out()))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(read_table(spark, base_dir, "pages"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product with every twentieth vector."""
    return vectors.search_embeddings(read_table(spark, base_dir, "embeddings"), every=20, k=20)


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs every document has, the one with most periods, and digests of all runs and of what is left.

    Of runs with equally many periods the first counts.
    """

    def better(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    found = runs.find_runs(docs).withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), better))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
