"""Compare a Spark result with DuckDB SQL over the same tables, ignoring
row order. Timestamps compare as epoch microseconds, doubles with a small
relative tolerance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    cols = []
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.TimestampType):
            cols.append(F.unix_micros(F.col(name)).alias(name))
        elif isinstance(dtype, T.TimestampNTZType):
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            return int(round(value.timestamp() * 1_000_000))
        return value.isoformat(sep=" ")
    return value


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(df: DataFrame, con, sql: str, columns: list[str] | None = None,
                rel: float = 1e-9) -> int:
    columns = columns or df.columns
    left = sorted((tuple(_norm(v) for v in r) for r in _spark_rows(df, columns)), key=_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    right_all = res.fetchall()
    idx = [names.index(c) for c in columns]
    right = sorted((tuple(_norm(r[i]) for i in idx) for r in right_all), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n{a}\n{b}"
    return len(left)
