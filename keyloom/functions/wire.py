"""The eight-byte big-endian wire form of a 64-bit count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """A BIGINT as exactly 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Inverse of :func:`long_to_bytes`."""
    return F.conv(F.hex(b), 16, -10).cast("long")
