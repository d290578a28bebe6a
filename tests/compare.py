"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "sale_messages",
    "stored_transactions",
    "index_docs",
    "prior_sales_per_category",
    "prior_sales_per_day",
    "prior_sales_per_month",
    "consumer_offsets",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime.combine(value, datetime.time())
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, np.ndarray):
        return [_norm(v) for v in value.tolist()]
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, list):
        return [_norm(v) for v in value]
    if pd.isna(value) if not isinstance(value, (list, tuple)) else False:
        return None
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return pd.Timestamp(value).to_pydatetime() if " " in str(value) or "T" in str(value) else value
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def text(v):
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return repr(float(v))
        return str(v)

    return tuple((v is None, text(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _parsed(text):
    import json

    if text is None:
        return None
    if isinstance(text, (bytes, bytearray, memoryview)):
        text = bytes(text).decode("utf-8")
    doc = json.loads(text)
    if isinstance(doc, dict):
        return sorted((k, float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v)
                      for k, v in doc.items())
    return doc


def assert_same_rows(spark_df, ref: pd.DataFrame, key: list[str], json_columns: tuple = ()):
    columns = list(spark_df.columns)
    assert columns == list(ref.columns), (columns, list(ref.columns))
    got = spark_df.toPandas()
    for c in json_columns:
        got[c] = got[c].map(_parsed)
        ref = ref.assign(**{c: ref[c].map(_parsed)})
    got_rows = rows_of(got, columns)
    ref_rows = rows_of(ref, columns)
    assert len(got_rows) == len(ref_rows), (len(got_rows), len(ref_rows))
    idx = [columns.index(k) for k in key]
    g = {tuple(_key([r[i] for i in idx])): r for r in got_rows}
    e = {tuple(_key([r[i] for i in idx])): r for r in ref_rows}
    assert len(g) == len(got_rows), "key not unique in result"
    assert g.keys() == e.keys(), sorted(set(g) ^ set(e))[:5]
    bad = [(g[k], e[k]) for k in g if not all(_close(x, y) for x, y in zip(g[k], e[k]))]
    assert not bad, bad[:3]
