"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import contextlib
import io
import os

import pytest

from donata.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


REPORTS = [
    name
    for name in dir(reports)
    if not name.startswith("_")
    and callable(getattr(reports, name))
    and getattr(getattr(reports, name), "__module__", "") == reports.__name__
    and name
    not in {
        "donations", "landing_lines", "category_groups", "write_hourly_totals",
        "export_category_totals_json", "ingest_donation_json", "hourly_totals_upsert",
        "donation_report_run", "clean_donations", "compact_hourly_totals_store", "current_donations",
        "repair_quarantined_lines", "donor_receipts", "donor_segments",
    }
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_row_path(spark, small_dir, name):
    text = plan_text(getattr(reports, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_category_filter_reaches_scan(spark, small_dir):
    text = plan_text(reports.hourly_totals_for_category(spark, small_dir))
    assert "PushedFilters: [IsNotNull(charityCategory), EqualTo(charityCategory,B)]" in text


def test_hourly_totals_reads_three_columns(spark, small_dir):
    text = plan_text(reports.hourly_totals(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,dateCompleted:string,amount:double>" in text
    assert "HashAggregate" in text and "partial_count" in text


def test_top_k_limits_before_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(reports.top_charities_per_category(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_duplicate_objects_reads_the_lines_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(reports.duplicate_objects(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in text


def test_taxonomy_is_broadcast(spark, small_dir):
    text = plan_text(reports.label_categories(spark, small_dir))
    assert "BroadcastHashJoin" in text


def test_parse_runs_once_per_line(spark, small_dir):
    import re

    text = plan_text(reports.quarantine_report(spark, small_dir))
    # The line is parsed once, in the first generator. Any other parse uses the
    # second end marker and runs only for lines that contain the first one.
    main_parses = re.findall(r'parseJson\(concat\(\[, line#\d+, \s*,"donata:end-of-line"', text)
    assert len(main_parses) == 1
    assert "Contains(line" in text
    filters = [b for b in text.split("\n\n") if b.lstrip().startswith("(") and " Filter" in b.split("\n")[0]]
    assert filters and not any("parseJson" in b for b in filters)


@pytest.mark.parametrize(
    "name",
    [
        "hourly_totals", "daily_totals", "add_date_hour", "weekday_hour_totals",
        "approx_distinct_donors_hourly", "category_daily_rank", "leading_category_per_day",
        "repeat_donors", "donor_sessions", "sliding_hour_totals", "validate_donations",
        "unparseable_times", "late_arrivals", "arrival_lag_profile", "monthly_category_growth",
    ],
)
def test_completion_time_parsed_once(spark, small_dir, name):
    text = plan_text(getattr(reports, name)(spark, small_dir)).split("== Physical Plan ==")[-1]
    assert text.count("RLIKE(trim(dateCompleted") == 1
