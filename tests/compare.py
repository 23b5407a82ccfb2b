"""Compare a Spark result with a reference SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


class Approx(float):
    """A float compared with a relative tolerance (equal hashes for all floats)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Approx(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _difference(a: list[tuple], b: list[tuple]) -> Counter:
    """Rows of ``a`` not matched by a row of ``b`` (multiset difference, floats approximate)."""
    pool: dict = {}
    for row in b:
        exact = tuple(x for x in row if not isinstance(x, Approx))
        pool.setdefault(exact, []).append(row)
    left = Counter()
    for row in a:
        exact = tuple(x for x in row if not isinstance(x, Approx))
        candidates = pool.get(exact, [])
        for i, cand in enumerate(candidates):
            if cand == row:
                candidates.pop(i)
                break
        else:
            left[row] += 1
    return left


def assert_same(df, sql: str, data_dir: str, show: int = 5) -> int:
    """The Spark DataFrame and the SQL return the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    missing, extra = _difference(want, got), _difference(got, want)
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"missing e.g. {list(missing)[:show]}; unexpected e.g. {list(extra)[:show]}"
    )
    return len(want)
