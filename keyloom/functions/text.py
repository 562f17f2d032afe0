"""Tokenizing lines exactly as the word count does.

A line is lower-cased, then split at runs of the ASCII whitespace characters
(space, tab, line feed, vertical tab, form feed, carriage return).  An empty
token before leading whitespace is kept and empty tokens at the end are
dropped, so an empty line gives the single token ``''`` and a line of only
whitespace gives none.  Each token is then stripped of the characters U+0000
to U+0020 at both ends.  Other Unicode spaces, such as U+00A0, do not split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that separate tokens: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# Characters stripped from both ends of a token: U+0000 through U+0020.
TOKEN_EDGE_CHARS = "".join(chr(code) for code in range(0x00, 0x21))


def lowercase(line: Column) -> Column:
    """Lower-case by the locale-independent default Unicode mapping."""
    return F.lower(line)


def split_words(line: Column) -> Column:
    """The raw (untrimmed) tokens of an already lower-cased line."""
    stripped = F.regexp_replace(line, WHITESPACE_CLASS + "+\\z", "")
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, WHITESPACE_CLASS + "+", -1)
    )


def trim_token(token: Column) -> Column:
    """Strip control characters and spaces (U+0000 to U+0020) from both ends."""
    return F.btrim(token, F.lit(TOKEN_EDGE_CHARS))
