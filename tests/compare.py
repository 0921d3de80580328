"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(sql: str, base_dir: str, tables=("payments", "payments_recent", "feed_lines")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _key(row, cols):
    return tuple("" if row[c] is None else str(round(row[c], 6) if isinstance(row[c], float) else row[c])
                 for c in cols)


def assert_same_rows(spark_df, sql: str, base_dir: str, key_cols=None, rel=1e-9, abs_tol=1e-9):
    cols, expected = duckdb_rows(sql, base_dir)
    got = [r.asDict() for r in spark_df.collect()]
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    key_cols = key_cols or [c for c in cols if not isinstance(expected[0][c] if expected else None, float)]
    got.sort(key=lambda r: _key(r, key_cols))
    expected.sort(key=lambda r: _key(r, key_cols))
    for g, e in zip(got, expected):
        for c in cols:
            a, b = _norm(g[c]), _norm(e[c])
            if isinstance(b, float) or isinstance(a, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert a == b, (c, g, e)
