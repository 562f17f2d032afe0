"""Building small inputs and comparing results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.records import RECORD_SCHEMA

TS = datetime.datetime(2026, 1, 5, tzinfo=datetime.timezone.utc)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A record log from ``(seq, key, value)`` or ``(seq, key, value, ts)`` tuples."""
    full = [r if len(r) == 4 else (*r, TS) for r in rows]
    return spark.createDataFrame(full, RECORD_SCHEMA)


def lines(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """A line log: value i gets seq i + 1 and a null key."""
    return records(spark, [(i + 1, None, v) for i, v in enumerate(values)])


def _value(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        if x.is_integer():
            return int(x)
    if isinstance(x, (bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.to_pydatetime()
    if isinstance(x, datetime.datetime):
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None) if x.tzinfo else x
    if isinstance(x, datetime.date):
        return datetime.datetime(x.year, x.month, x.day)
    if hasattr(x, "item"):
        return _value(x.item())
    return x


def rows_of(df: DataFrame | pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of plain Python values, for order-insensitive comparison."""
    pdf = df.toPandas() if isinstance(df, DataFrame) else df
    out = [tuple(_value(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the Parquet tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    result = con.execute(sql).fetchdf()
    return list(result.columns), rows_of(result)
