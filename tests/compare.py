"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ["price_bars", "option_quotes", "stock_universe", "earnings_dates", "quarterly_reports",
          "analyst_ratings", "landed_payloads", "benchmark_list"]


def data_root(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duck(root)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(v):
    v = _norm(v)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and not hasattr(b, "date"):
        a = a.date()
    if hasattr(b, "date") and not hasattr(a, "date"):
        b = b.date()
    if type(a).__name__ == "datetime" and type(b).__name__ == "date":
        a = a.date()
    if type(b).__name__ == "datetime" and type(a).__name__ == "date":
        b = b.date()
    return a == b


def assert_frames_match(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, keys: Sequence[str],
                        rel: float = 1e-7, abs_: float = 1e-9, columns: Sequence[str] | None = None) -> None:
    """Same rows (matched on ``keys``) and same values in every column of the SQL result."""
    cols = list(columns or sql_pdf.columns)
    missing = [c for c in cols if c not in spark_pdf.columns]
    assert not missing, f"Spark result lacks {missing}"
    assert len(spark_pdf) == len(sql_pdf), f"row counts differ: spark {len(spark_pdf)} vs sql {len(sql_pdf)}"
    if not keys:
        # No key: compare as multisets of rows.
        def ordered(pdf):
            rows = [tuple(_key(r[c]) for c in cols) for r in pdf[cols].to_dict("records")]
            return sorted(rows, key=lambda r: tuple(str(v) for v in r))
        a, b = ordered(spark_pdf), ordered(sql_pdf)
        bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, rel, abs_) for p, q in zip(x, y))]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
        return
    left = {tuple(_key(r[k]) for k in keys): r for r in spark_pdf[cols].to_dict("records")}
    right = {tuple(_key(r[k]) for k in keys): r for r in sql_pdf[cols].to_dict("records")}
    assert len(left) == len(spark_pdf), "Spark result repeats a key"
    assert set(left) == set(right), f"keys differ, e.g. {sorted(set(left) ^ set(right), key=str)[:3]}"
    bad = []
    for k, row in right.items():
        for c in cols:
            if not _same(left[k][c], row[c], rel, abs_):
                bad.append((k, c, left[k][c], row[c]))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:5]}"
