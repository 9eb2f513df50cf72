"""Compare a Spark result with DuckDB running expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["invoice_lines", "bs_months", "companies", "monthly_series", "published_forecasts",
          "forecast_intervals", "forecast_questions"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, data_dir: str, digits: int = 9) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows (column order as Spark's).

    Floats compare with a relative tolerance of 10^-digits after both sides
    are sorted on a coarse key.
    """
    names, expected = duckdb_rows(sql, data_dir)
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], (names, df.columns)
    got_rows = [tuple(r) for r in df.collect()]
    got = sorted(normalised(got_rows, 17), key=lambda r: repr(normalised([r], 5)[0]))
    exp = sorted(normalised(expected, 17), key=lambda r: repr(normalised([r], 5)[0]))
    rel = 10.0 ** -digits
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel)]
    if len(got) != len(exp) or bad:
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; first differences {bad[:3]}")
    return len(got)
