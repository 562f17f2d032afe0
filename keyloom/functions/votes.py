"""Splitting ``user,colour`` vote lines into fields.

A value is split at every comma and empty fields at the end are dropped.
A value holding no comma is not a vote at all; one that leaves fewer than two
fields (``a,``, ``,``, ``,,``, ``a,,``) is malformed.  Fields are neither
trimmed nor case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only colours a vote may name, compared exactly.
ALLOWED_COLOURS = ("red", "green", "blue")

NULL_VALUE = "null value"
TOO_FEW_FIELDS = "too few fields"


def vote_fields(value: Column) -> Column:
    """The fields of a vote line, trailing empty fields removed."""
    return F.split(F.regexp_replace(value, ",+\\z", ""), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), null when the line has fewer fields."""
    return F.get(fields, index)


def vote_error(value: Column) -> Column:
    """Why a vote record is malformed, or null when it is not."""
    return F.when(value.isNull(), F.lit(NULL_VALUE)).when(
        value.contains(",") & (F.size(vote_fields(value)) < 2), F.lit(TOO_FEW_FIELDS)
    )
