"""Every report that has reference SQL equals it, on the smallest scale and on dirty data."""

import pytest

from compare import assert_same_rows, duckdb_rows
from donata.plans import report_sql, reports

# Reports whose answer is stored and read back; run only on the small tables.
WRITING = {"write_hourly_totals", "export_category_totals_json"}

NAMES = sorted(report_sql.ORACLES)


def _run(spark, tables_dir, name):
    df = getattr(reports, name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(tables_dir, report_sql.ORACLES[name])
    assert list(df.columns) == cols
    assert_same_rows(rows, expected)
    return rows


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small_dir, name):
    _run(spark, small_dir, name)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in WRITING])
def test_odd_rows(spark, odd_dir, name):
    _run(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name",
    ["hourly_totals", "hourly_totals_for_category", "category_totals", "preview_hourly_totals",
     "sort_chronological"],
)
def test_report_order(spark, odd_dir, name):
    """Ordered reports come back in the stated order, not just with the right rows."""
    df = getattr(reports, name)(spark, odd_dir)
    rows = [tuple(r) for r in df.collect()]
    _, expected = duckdb_rows(odd_dir, report_sql.ORACLES[name])
    keys = {"category_totals": lambda r: (r[2], r[0]), "sort_chronological": lambda r: r}
    key = keys.get(name, lambda r: r[:2])
    assert [key(r) for r in rows] == [key(r) for r in expected]
