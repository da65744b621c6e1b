"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["actor_films", "players", "games", "game_details", "teams"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        try:
            import datetime as dt
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        except Exception:
            pass
        return v.isoformat()
    return v


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(x, digits) for x in r) for r in rel.fetchall())


def assert_matches(df, sql: str, source_dir: str, digits: int = 9) -> None:
    con = duck(source_dir)
    names, expected = duck_rows(con, sql, digits)
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], (names, df.columns)
    got = spark_rows(df, digits)
    if got != expected:
        missing = list((expected - got).elements())[:5]
        extra = list((got - expected).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} duckdb={sum(expected.values())}\n"
            f"only in duckdb: {missing}\nonly in spark: {extra}")
