"""Instants as epoch milliseconds and as ISO-8601 UTC text.

The expressions here do their own calendar arithmetic, so they give the same
answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# 'YYYY-MM-DDTHH:MM:SS', an optional fraction of 1 to 9 digits, then 'Z'.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def instant_text_to_millis(text: Column) -> Column:
    """Epoch milliseconds (rounded down) of a strict ISO-8601 UTC instant.

    Null when the text is not exactly ``YYYY-MM-DDTHH:MM:SS[.f]Z`` or names
    no valid instant (a bad calendar date, hour 24, minute or second 60).
    Digits after the third fraction digit are dropped, which rounds down
    for every instant, before 1970 too.
    """
    shaped = text.rlike(INSTANT_PATTERN)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hour = F.substring(text, 12, 2).try_cast("int")
    minute = F.substring(text, 15, 2).try_cast("int")
    second = F.substring(text, 18, 2).try_cast("int")
    fraction = F.regexp_extract(text, r"\.(\d{1,9})Z\z", 1)
    millis = F.when(fraction == "", F.lit(0)).otherwise(
        F.rpad(F.substring(fraction, 1, 3), 3, "0").try_cast("int")
    )
    valid = shaped & day.isNotNull() & (hour < 24) & (minute < 60) & (second < 60)
    total = (
        F.unix_date(day).cast("long") * MS_PER_DAY
        + hour.cast("long") * 3_600_000
        + minute.cast("long") * 60_000
        + second.cast("long") * 1_000
        + millis.cast("long")
    )
    return F.when(valid, total)


def timestamp_to_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, rounded down (never rounded up)."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")


def millis_to_instant_text(ms: Column) -> Column:
    """ISO-8601 UTC text: ``YYYY-MM-DDTHH:MM:SS.mmmZ``, no ``.mmm`` when zero."""
    day = F.floor(ms / F.lit(MS_PER_DAY))
    rest = ms - day * F.lit(MS_PER_DAY)
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    hour = F.floor(rest / F.lit(3_600_000))
    minute = F.floor(rest / F.lit(60_000)) % 60
    second = F.floor(rest / F.lit(1_000)) % 60
    frac = rest % 1000
    suffix = F.when(frac == 0, F.lit("Z")).otherwise(F.format_string(".%03dZ", frac.cast("int")))
    return F.format_string(
        "%sT%02d:%02d:%02d%s",
        date_text,
        hour.cast("int"),
        minute.cast("int"),
        second.cast("int"),
        suffix,
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def millis_to_utc_date(ms: Column) -> Column:
    """The UTC calendar date of an instant in epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def local_timestamp_to_millis(ts: Column) -> Column:
    """Epoch milliseconds, rounded down, of a TIMESTAMP_NTZ read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", epoch, ts) / F.lit(1000)).cast("long")
