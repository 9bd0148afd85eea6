"""Approximate reports stay within their stated error bounds of the exact answer."""

import math
import os

import duckdb
import pytest

from donata.plans import reports


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _duck(tables, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW donations AS SELECT * FROM read_parquet('{tables}/donations.parquet')")
    return con.execute(sql).fetchall()


def _close(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_charities(spark, tables):
    exact = dict(_duck(tables, "SELECT charityCategory, count(DISTINCT charityName) FROM donations GROUP BY 1"))
    got = dict(reports.approx_distinct_charities_per_category(spark, tables).collect())
    assert got.keys() == exact.keys()
    assert all(_close(got[k], exact[k]) for k in exact)


def test_distinct_donors_hourly(spark, tables):
    got = {(r.date, r.hour): r.donors for r in reports.approx_distinct_donors_hourly(spark, tables).collect()}
    frame = reports.add_date_hour(spark, tables).toPandas()
    named = frame.dropna(subset=["donorFirstName", "donorLastName"])
    exact = named.groupby(["date", "hour"], dropna=False).apply(
        lambda g: len(set(zip(g.donorFirstName, g.donorLastName))), include_groups=False)
    for key, value in exact.items():
        k = tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in key)
        k = (k[0], None if k[1] is None else int(k[1]))
        assert _close(got[k], value)


def test_quantile_ranks(spark, tables):
    frame = reports.donations(spark, tables).toPandas()
    got = reports.approx_amount_quantiles_by_category(spark, tables).collect()
    for row in got:
        cat = row.charityCategory
        values = sorted(frame.loc[(frame.charityCategory.isna() if cat is None else frame.charityCategory == cat)
                                  & frame.amount.notna(), "amount"])
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_heavy_hitters(spark, tables):
    n = _duck(tables, "SELECT count(*) FROM donations")[0][0]
    exact = dict(_duck(tables, "SELECT charityName, count(*) FROM donations WHERE charityName IS NOT NULL GROUP BY 1"))
    got = dict(reports.heavy_hitter_charities(spark, tables).collect())
    for name, rows in exact.items():
        if rows >= 0.01 * n:
            assert name in got
        if rows < 0.009 * n:
            assert name not in got
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
