"""Run a DuckDB statement over a folder of tables and compare it with a Spark result."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return "nan"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return str(t)
    if isinstance(v, (decimal.Decimal, float)):
        d = decimal.Decimal(repr(v)) if isinstance(v, float) else v
        return str(d.quantize(decimal.Decimal(1))) if d == d.to_integral_value() else str(d.normalize())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def normalised(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].copy()
    for c in cols:
        out[c] = pd.Series([_norm(v) for v in out[c].astype(object)], index=out.index, dtype=object)
    return out.sort_values(cols, na_position="first").reset_index(drop=True)


def assert_same_rows(spark_df, folder: str, sql: str):
    got = spark_df.toPandas()
    expected = duckdb_result(folder, sql)
    cols = list(got.columns)
    assert list(expected.columns) == cols
    a, b = normalised(got, cols), normalised(expected, cols)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(diff)} differing rows (spark {len(a)}, oracle {len(b)}):\n{diff.head(10)}")
