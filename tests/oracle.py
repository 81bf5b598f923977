"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from airshed.sources.tables import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        elif isinstance(v, (datetime.date, datetime.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(df, sql: str, root: str, keys: list[str] | None = None,
                   rel: float = 1e-9, abs_: float = 1e-12) -> int:
    """Assert the Spark rows equal the SQL rows (as multisets); returns the row count."""
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]
    assert len(got) == len(exp), f"row count {len(got)} != oracle {len(exp)}"
    key_idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def order(row):
        return _sort_key([row[i] for i in key_idx]) + _sort_key(row)

    got.sort(key=order)
    exp.sort(key=order)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_), f"{c}: spark {a!r} != oracle {b!r} in row {g}"
    return len(got)
