"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("donations", "donation_json", "category_groups"):
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Significant digits: engines may differ in the last bits of a double.
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def row_multiset(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, digits: int = 10) -> None:
    left = row_multiset(spark_rows, digits)
    right = row_multiset(duck_rows, digits)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"rows differ: {sum((left - right).values())} only in Spark, e.g. {only_spark}; "
            f"{sum((right - left).values())} only in DuckDB, e.g. {only_duck}"
        )
