"""Word frequencies over lines of text.

Records are the distinct ``seq`` values of a line log; the record key is
ignored.  A null line is an error: it is skipped here and reported by
:func:`null_lines`.  Tokenizing follows :mod:`keyloom.functions.text`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.instants import utc_date
from keyloom.functions.text import lowercase, split_words, trim_token
from keyloom.functions.wire import long_to_bytes
from keyloom.operators.running import Running, running_by_key
from keyloom.operators.sketches import heavy_hitters
from keyloom.sources.records import distinct_records

NULL_LINE = "null value"


def lowercase_lines(records: DataFrame) -> DataFrame:
    """One row per record: ``(seq, key, value)`` with the value lower-cased."""
    return distinct_records(records.select("seq", "key", "value")).select("seq", "key", lowercase(F.col("value")).alias("value"))


def null_lines(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The quarantine: records whose line is null, with their columns ``carry`` and their reason."""
    return distinct_records(records.where(F.col("value").isNull()).select("seq", "key", "value", *carry)).withColumn(
        "reason", F.lit(NULL_LINE)
    )


def line_tokens(records: DataFrame, distinct: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``(seq, pos, token)``, pos counting from 0 in each line.

    The columns ``carry`` of a line are repeated on each of its tokens.

    With ``distinct=False`` copies of a line are kept, for callers that drop
    them later in a shuffle they need anyway.
    """
    lines = records.where(F.col("value").isNotNull()).select("seq", "value", *carry)
    if distinct:
        lines = distinct_records(lines)
    return lines.select("seq", *carry, F.posexplode(split_words(lowercase(F.col("value")))).alias("pos", "_raw")).select(
        "seq", F.col("pos").cast("int").alias("pos"), trim_token(F.col("_raw")).alias("token"), *carry
    )


def word_count(records: DataFrame) -> DataFrame:
    """The word table ``(word, count)``: occurrences of each token in all lines."""
    return line_tokens(records).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count_changelog(records: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """The running count of each word after every token, ``(seq, pos, word, count)``.

    Copies of a line are dropped before tokenizing, so that shuffle carries
    lines rather than one row per token; the running count then shuffles the
    tokens once, by word (hot words split into ``seq`` ranges).  Words are
    sized from the lines as they come, copies included, without that shuffle.
    """
    tokens = line_tokens(records).withColumnRenamed("token", "word")
    sizing = line_tokens(records, distinct=False).select(F.col("token").alias("word"), "seq")
    return running_by_key(
        tokens,
        ["word"],
        "seq",
        [Running("count", "sum", F.lit(1).cast("long"))],
        tiebreak=[F.col("pos")],
        rows_per_split=rows_per_split,
        sizing=sizing,
    ).select("seq", "pos", "word", "count")


def weekly_word_trends(records: DataFrame) -> DataFrame:
    """Each word's count per week and its change from the week before: ``(week, word, count, change)``.

    ``week`` is the Monday (UTC) of the line's arrival.  A word that the week
    before did not have rose by its whole count.
    """
    dated = records.withColumn("week", F.trunc(utc_date(F.col("ts")), "week"))
    counts = line_tokens(dated, carry=["week"]).groupBy("week", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    by_week = Window.partitionBy("word").orderBy("week")
    before = F.when(F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("count").over(by_week)).otherwise(0)
    return counts.select("week", "word", "count", (F.col("count") - before).alias("change"))


def top_words(records: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ``(rank, word, count)``; ties by word."""
    top = word_count(records).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    ranked = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "word", "count")


def distinct_words_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """An estimate of the number of distinct words (HyperLogLog++, 1% standard error)."""
    return line_tokens(records).agg(F.approx_count_distinct("token", rsd).cast("long").alias("distinct_words"))


def frequent_words_approx(records: DataFrame, support: float = 1 / 1000, error: float = 1 / 10000) -> DataFrame:
    """Heavy-hitter words: every word above ``support`` of all tokens, with counts
    overestimated by at most ``error`` of all tokens."""
    tokens = line_tokens(records)
    return heavy_hitters(tokens, "token", support, error).select(F.col("item").alias("word"), "est_count")


def word_counts_binary(records: DataFrame) -> DataFrame:
    """The word table as keyed records whose value is the count in 8 bytes."""
    return word_count(records).select(F.col("word").alias("key"), long_to_bytes(F.col("count")).alias("value"))
