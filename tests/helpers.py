"""Comparison helpers shared by the tests."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
import numbers

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over views of the three project tables."""
    con = duckdb.connect()
    for t in ("smartphones", "employees", "departments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (1, float(v))
    if isinstance(v, (numbers.Number, np.number)):
        f = float(v)
        return (0, "") if math.isnan(f) else (1, float(f"{f:.9g}"))
    if isinstance(v, datetime.datetime):
        return (3, v.date().isoformat() if v.time() == datetime.time() else v.isoformat())
    if isinstance(v, datetime.date):
        return (3, v.isoformat())
    return (2, str(v))


def normalized(df: pd.DataFrame, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return out if ordered else sorted(out, key=repr)


def assert_same(spark_df: DataFrame | pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas() if isinstance(spark_df, DataFrame) else spark_df
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    assert normalized(got, ordered) == normalized(expected, ordered)


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
