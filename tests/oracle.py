"""Compare a Spark result with the same result written as DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["feed_pages", "grid_cells", "cell_airports", "airports", "restrictions", "lookup_requests"]


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, cols):
    out = {}
    for r in rows:
        k = tuple(_norm(r[c]) for c in cols)
        out[k] = out.get(k, 0) + 1
    return out


def assert_same(spark_df, folder, sql):
    cols, expected = duck_rows(folder, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert list(spark_df.columns) == cols
    a, b = as_bag(got, cols), as_bag(expected, cols)
    missing = [k for k in b if a.get(k) != b[k]][:5]
    extra = [k for k in a if b.get(k) != a[k]][:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
