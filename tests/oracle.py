"""Comparison of a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("d", float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return ("d", float(f"{float(v):.{digits}g}")) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("a", tuple(norm(x, digits) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x, digits)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("s", tuple(norm(x, digits) for x in v))
    return v


def close(x, y, rel=1e-6) -> bool:
    """Equal normalized values, numbers within a relative tolerance."""
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if len(x) == 2 and x[0] == y[0] == "d":
            return math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9)
        return all(close(a, b, rel) for a, b in zip(x, y))
    return x == y


def norm_key(v):
    """A coarse form of a normalized value for sorting rows before comparing them."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "d":
        x = v[1]
        return ("d", x if x.is_integer() else float(f"{x:.5g}"))
    if isinstance(v, tuple):
        return tuple(norm_key(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches(df, tables_dir: str, sql: str, digits: int = 6, columns: list[str] | None = None):
    """Same multiset of rows (by column name) in the Spark result and the DuckDB statement."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(tables_dir, sql)
    cols = columns or scols
    assert set(cols) <= set(dcols), f"oracle lacks {set(cols) - set(dcols)}"
    si = [scols.index(c) for c in cols]
    di = [dcols.index(c) for c in cols]
    a = sorted((tuple(norm(r[i], 15) for i in si) for r in srows), key=lambda r: repr(tuple(norm_key(v) for v in r)))
    b = sorted((tuple(norm(r[i], 15) for i in di) for r in drows), key=lambda r: repr(tuple(norm_key(v) for v in r)))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} oracle {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not close(x, y, 10 ** -digits)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]} (columns {cols})"
    return len(a)
