"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, con, sql: str, rel: float = 1e-9):
    rows = df.collect()
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert cols == df.columns, (cols, df.columns)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_sort_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, bad[:3]
