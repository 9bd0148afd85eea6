"""Laws the reports must satisfy on real tables, whatever the partitioning."""

import math
import os

import pytest

from compare import assert_same_rows
from donata.operators import totals
from donata.plans import reports


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _grand(spark, tables):
    return tuple(reports.grand_totals(spark, tables).first())


def test_hourly_and_category_totals_add_up(spark, tables):
    count, amount = _grand(spark, tables)
    for name in ("hourly_totals", "category_totals", "charity_totals", "daily_totals"):
        rows = getattr(reports, name)(spark, tables).collect()
        assert sum(r["count"] for r in rows) == count
        assert math.isclose(sum(r.amount or 0 for r in rows), amount, rel_tol=1e-12)


def test_rollup_levels_add_up(spark, tables):
    rows = reports.hourly_rollup(spark, tables).collect()
    by_level = {lvl: [r for r in rows if r.level == lvl] for lvl in ("hour", "day", "all")}
    (everything,) = by_level["all"]
    assert sum(r["count"] for r in by_level["day"]) == everything["count"]
    day = {r.date: r for r in by_level["day"]}
    for date, day_row in day.items():
        hours = [r for r in by_level["hour"] if r.date == date]
        assert sum(r["count"] for r in hours) == day_row["count"]


def test_category_b_rows_equal_the_category_report(spark, tables):
    everything = reports.hourly_totals_all_categories(spark, tables)
    b_rows = [tuple(r)[1:] for r in everything.where("charityCategory = 'B'").collect()]
    assert_same_rows(b_rows, [tuple(r) for r in reports.hourly_totals_for_category(spark, tables).collect()])


def test_shares_sum_to_one(spark, tables):
    rows = reports.category_shares(spark, tables).collect()
    assert math.isclose(sum(r.count_share for r in rows), 1.0, rel_tol=1e-9)
    assert math.isclose(sum(r.amount_share or 0 for r in rows), 1.0, rel_tol=1e-9)
    groups = reports.major_group_totals(spark, tables).collect()
    assert math.isclose(sum(r.share or 0 for r in groups), 1.0, rel_tol=1e-9)


def test_repartitioning_changes_no_total(spark, tables):
    df = reports.donations(spark, tables)
    one = [tuple(r) for r in totals.hourly_totals(df.coalesce(1), ordered=False).collect()]
    many = [tuple(r) for r in totals.hourly_totals(df.repartition(23), ordered=False).collect()]
    assert sorted(one, key=str) == sorted(many, key=str)


def test_filled_grid_keeps_every_row_with_a_time(spark, tables):
    filled = reports.hourly_totals_filled(spark, tables).collect()
    hourly = [r for r in reports.hourly_totals(spark, tables).collect() if r.date is not None]
    assert sum(r["count"] for r in filled) == sum(r["count"] for r in hourly)
    assert len(filled) == len({(r.date, r.hour) for r in filled})
