"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLE_NAMES = ("boarding_records", "payment_transactions", "trips", "routes", "buses", "financial_transactions", "stage_events")


def duckdb_result(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x))
                                            for x in r))


def assert_same(spark_df, duck: tuple[list[str], list[tuple]], tol: float = 1e-6, ordered: bool = False):
    columns, duck_rows = duck
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in spark_rows]
        b = [tuple(_norm(v) for v in r) for r in duck_rows]
    else:
        a, b = _sorted(spark_rows), _sorted(duck_rows)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)
