"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEED_TABLES = ["places", "feed_files", "case_reports", "climate_readings"]


def data_dir(scale: str) -> str:
    """Folder of the feed tables at ``scale`` below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in map(_norm, row)))


def _same(a, b) -> bool:
    """Equal when rounded, or so close that only rounding sets them apart."""
    if isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-11):
        return True
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame has the same columns and rows as the SQL."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    got, want = (actual, expected) if ordered else (in_order(actual), in_order(expected))
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not all(map(_same, g, w))]
    assert not mismatches, mismatches[:5]
    return len(got)
