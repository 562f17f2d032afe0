"""Reading transaction JSON: a lenient amount and a strict time.

A transaction value must be a JSON object with the fields ``amount`` and
``time``.  The amount is read leniently into a 64-bit integer: integers as
they are, other numbers truncated toward zero, strings holding a number
likewise, other strings 0, ``true`` 1, ``false`` 0, and ``null``, objects and
arrays 0.  The time must be a JSON string holding a strict ISO-8601 UTC
instant and is kept as epoch milliseconds.

Parsing goes through Spark's VARIANT type, which keeps the JSON type of each
field, so the string ``"true"`` and the literal ``true`` stay distinct.  The
parse runs as a chain of projections, each computing one expensive step
once, because a single nested expression would parse the text again in
every branch that reads a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.instants import instant_text_to_millis

# Reasons a transaction record is rejected, checked in this order.
NOT_AN_OBJECT = "not a json object"
MISSING_AMOUNT = "missing amount"
MISSING_TIME = "missing time"
BAD_TIME = "bad time"


# A decimal number as text: digits with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def lenient_amount(kind: Column, text: Column, as_long: Column) -> Column:
    """The amount as a BIGINT from its JSON type name, its text and its numeric reading."""
    number = F.when(text.rlike(NUMBER_PATTERN), F.trim(text))
    # Through a decimal, because a double would round long numbers.
    from_text = F.coalesce(number.try_cast("long"), number.try_cast("decimal(38,18)").try_cast("long"))
    return F.coalesce(F.when(kind == "STRING", from_text).otherwise(as_long), F.lit(0).cast("long"))


def with_parsed_transaction(df: DataFrame, value: str = "value", texts: tuple[str, ...] = ()) -> DataFrame:
    """Add ``reason``, ``amount`` and ``time_ms`` parsed from column ``value``.

    ``texts`` names more fields to add, null where they hold no JSON string.

    ``reason`` is null for a valid record and otherwise the first rule it
    breaks; ``amount`` and ``time_ms`` are set only for valid records.  Of a
    repeated field the last one counts.

    The value is parsed as the first element of an array that has one more.
    The parser ignores what follows a complete value, so text behind the
    object would otherwise go unnoticed.  Text that closes the array itself
    needs a bracket; values with one must also fit into an object, which such
    text cannot close.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cols = [F.col(c) for c in df.columns]
    pair = df.select(*cols, F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(",0]"))).alias("_pair"))
    within = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(value), F.lit(',"e":0}')))
    alone = F.when(F.col(value).contains("]"), F.try_variant_get(within, "$.e", "variant").isNotNull()).otherwise(True)
    alone &= F.try_variant_get("_pair", "$[1]", "variant").isNotNull() & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    doc = pair.select(*cols, F.when(alone, F.try_variant_get("_pair", "$[0]", "variant")).alias("_doc"))
    fields = doc.select(
        *cols,
        F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False)).alias("_object"),
        F.try_variant_get("_doc", "$.amount", "variant").alias("_amount"),
        F.try_variant_get("_doc", "$.time", "variant").alias("_time"),
        *[F.try_variant_get("_doc", f"$.{t}", "variant").alias(f"_text_{t}") for t in texts],
    )
    typed = fields.select(
        *cols,
        "_object",
        F.col("_amount").isNotNull().alias("_has_amount"),
        F.col("_time").isNotNull().alias("_has_time"),
        F.schema_of_variant("_amount").alias("_amount_kind"),
        F.try_variant_get("_amount", "$", "string").alias("_amount_text"),
        F.try_variant_get("_amount", "$", "bigint").alias("_amount_long"),
        F.when(F.schema_of_variant("_time") == "STRING", F.try_variant_get("_time", "$", "string")).alias("_time_text"),
        *[F.when(F.schema_of_variant(f"_text_{t}") == "STRING", F.try_variant_get(f"_text_{t}", "$", "string")).alias(t) for t in texts],
    )
    cols += [F.col(t) for t in texts]
    timed = typed.select(
        *cols,
        "_object",
        "_has_amount",
        "_has_time",
        lenient_amount(F.col("_amount_kind"), F.col("_amount_text"), F.col("_amount_long")).alias("_amount_value"),
        instant_text_to_millis(F.col("_time_text")).alias("_time_ms"),
    )
    reason = (
        F.when(~F.col("_object"), F.lit(NOT_AN_OBJECT))
        .when(~F.col("_has_amount"), F.lit(MISSING_AMOUNT))
        .when(~F.col("_has_time"), F.lit(MISSING_TIME))
        .when(F.col("_time_ms").isNull(), F.lit(BAD_TIME))
    )
    checked = timed.select(*cols, reason.alias("reason"), "_amount_value", "_time_ms")
    ok = F.col("reason").isNull()
    return checked.select(
        *cols,
        "reason",
        F.when(ok, F.col("_amount_value")).alias("amount"),
        F.when(ok, F.col("_time_ms")).alias("time_ms"),
    )
