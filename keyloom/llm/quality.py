"""Quality rules as one projection over the text, without user functions.

:data:`RULES` is a table of thresholds.  :func:`judge` compiles it into
columns of a single projection, so a corpus is judged in one pass over its
texts with no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent short words by language.
STOP_WORDS_OF = {
    "en": "a an and are as at be by for from in is it of on or that the this to was with".split(),
    "de": "an das dem den der des die du ein eine es für in ist mit nicht und von was zu".split(),
    "fr": "a au aux dans de des du en est et la le les on où par pas pour que qui se sur un une".split(),
    "es": "a de el en es la las le los para por que se un una y".split(),
}
STOP_WORDS = sorted({word for words in STOP_WORDS_OF.values() for word in words})


class Rule(NamedTuple):
    """A ratio and the range that it must lie in."""

    name: str
    measure: str
    least: float
    most: float


#: Measures are the columns that :func:`measure` adds.
RULES = [
    Rule("length", "n_words", 50, float("inf")),
    Rule("word_length", "mean_word_chars", 2, 15),
    Rule("symbols", "symbols_per_word", 0, 0.3),
    Rule("stop_words", "stop_word_share", 0.01, 0.9),
    Rule("repeated_lines", "repeated_line_share", 0, 0.7),
    Rule("repeated_words", "repeated_word_share", 0, 0.5),
]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _stop_words(language: str | None) -> Column:
    """How many of ``_words`` are stop words: of the language in that column, or of any where it has no list."""

    def count(stops: list[str]) -> Column:
        return F.size(F.filter("_words", lambda w: F.lower(w).isin(stops)))

    if language is None:
        return count(STOP_WORDS)
    name, *others = STOP_WORDS_OF
    found = F.when(F.col(language) == name, count(STOP_WORDS_OF[name]))
    for name in others:
        found = found.when(F.col(language) == name, count(STOP_WORDS_OF[name]))
    return found.otherwise(count(STOP_WORDS))


def measure(docs: DataFrame, language: str | None = None) -> DataFrame:
    """Add counts and ratios of ``text`` to ``docs``, keeping its columns.

    Words are runs of anything but the six ASCII white-space characters.

    ========================  ====================================================
    ``n_words``               words
    ``word_chars``            code points in words
    ``n_symbols``             characters of ``#*$%&|<>``
    ``n_dup_lines``           lines with a word that equal an earlier line
    ``n_repeat_words``        words within three-word runs that occur twice or more
    ``mean_word_chars``       and the shares that the rules use
    ========================  ====================================================

    A null text has no words.  ``language`` names a column with the language of
    each text, whose stop words alone then count.  Three-word runs are compared by 64-bit hashes.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    work = docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    work = work.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(_without(text, SPACES)).cast("long"),
            "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
            "_lines": F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != ""),
            "_stops": _stop_words(language),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    )
    n = F.size("_hashes")
    pairs = F.zip_with(F.slice("_hashes", 1, F.greatest(n - 2, F.lit(0))), F.slice("_hashes", 2, F.greatest(n - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    runs = F.zip_with(pairs, F.slice("_hashes", 3, F.greatest(n - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    work = work.withColumns({"n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "_runs": runs})
    some_repeat = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    work = work.withColumn("_placed", F.when(some_repeat, F.sort_array(placed)))
    # Equal runs now lie side by side; both of a pair are repeated, and each covers three words.
    covered = F.zip_with(
        "_placed",
        F.slice("_placed", 2, F.size("_placed")),
        lambda a, b: F.when(a["run"] == b["run"], F.array(*(x["at"] + k for x in (a, b) for k in range(3)))).otherwise(F.array().cast("array<int>")),
    )
    work = work.withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(F.flatten(covered))), F.lit(0)).cast("long"))
    work = work.withColumn("n_repeat_words", F.when(F.col("_placed").isNull(), F.lit(0)).otherwise(F.col("n_repeat_words")).cast("long"))
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.size("_lines"), F.lit(1))
    return work.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "stop_word_share": F.col("_stops") / words,
            "repeated_line_share": F.col("n_dup_lines") / lines,
            "repeated_word_share": F.col("n_repeat_words") / words,
        }
    ).drop("_words", "_lines", "_stops", "_hashes", "_runs", "_placed")


def judge(docs: DataFrame, rules: list[Rule] = RULES, language: str | None = None) -> DataFrame:
    """Add the measures, the names of the broken rules as ``failed``, and ``kept``."""
    broken = [F.when(~F.col(r.measure).between(r.least, r.most), F.lit(r.name)) for r in rules]
    judged = measure(docs, language).withColumn("failed", F.array_compact(F.array(*broken)))
    return judged.withColumn("kept", F.size("failed") == 0)
