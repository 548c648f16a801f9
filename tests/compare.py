"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _value(v):
    if v is None:
        return "∅"
    if isinstance(v, float):
        return "∅" if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return str([_value(x) for x in v])
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted((tuple(_value(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def duck(table_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ("shop_events", "event_feed", "event_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_dir}/{t}.parquet'")
    return con


def assert_same(spark_df, con, sql: str):
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns)
    a, b = rows_of(got), rows_of(exp)
    if a != b:
        sa, sb = set(map(repr, a)), set(map(repr, b))
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; spark only {sorted(sa - sb)[:3]}; duckdb only {sorted(sb - sa)[:3]}"
        )
