"""Compare a Spark result with a DuckDB reference query over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["riders", "route_snapshots", "vehicles", "rides", "payments", "position_messages"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _key(row):
    return tuple((k, repr(x)) for k, x in row)


def _close(a, b, rel=1e-9):
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def _round_floats(row, digits=6):
    out = []
    for k, x in row:
        if k == "n":
            out.append((k, round(x, digits)))
        else:
            out.append((k, x))
    return tuple(out)


def compare(spark_df, root: str, sql: str, rel: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when equal as multisets of rows)."""
    cols, duck = duck_rows(root, sql)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={spark_df.columns} duck={cols}")
        return problems
    ours = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    theirs = [tuple(_norm(v) for v in r) for r in duck]
    if len(ours) != len(theirs):
        problems.append(f"row count spark={len(ours)} duck={len(theirs)}")
    ours.sort(key=lambda r: _key(_round_floats(r)))
    theirs.sort(key=lambda r: _key(_round_floats(r)))
    for a, b in zip(ours, theirs):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark={a}\n  duck ={b}")
            if len(problems) > 5:
                break
    return problems
