"""Stored outputs: reruns, round trips and idempotent merges."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from donata.operators.totals import category_totals, hourly_totals
from donata.plans import storage
from donata.plans.current_records import merge_current_donations
from donata.plans.hourly_store import HourlyTotalsStore, upsert_hourly_totals
from donata.plans.reports import donations, landing_lines
from donata.sources.json_lines import landed_records
from donata.sources.tables import LANDING_SCHEMA


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_hourly_totals_rerun_replaces_only_recomputed_dates(spark, small_dir, scratch):
    path = os.path.join(scratch, "hourly")
    full = donations(spark, small_dir)
    first = _rows(storage.write_hourly_totals(full, path))
    assert_same_rows(first, _rows(hourly_totals(full)))
    some_day = full.where(F.col("dateCompleted").startswith("2025-03-0"))
    storage.write_hourly_totals(some_day, path)
    again = _rows(storage.read_hourly_totals(spark, path))
    assert_same_rows(again, first)


def test_category_totals_json_round_trip(spark, small_dir, scratch):
    path = os.path.join(scratch, "export")
    back = storage.export_category_totals_json(donations(spark, small_dir), path)
    assert_same_rows(_rows(back), _rows(category_totals(donations(spark, small_dir))))
    raw = spark.read.text(path).collect()
    assert all('"charityCategory"' in r.value and '"amount"' in r.value for r in raw)


def test_ingest_rerun_writes_no_duplicates(spark, odd_dir, scratch):
    lines = landing_lines(spark, odd_dir)
    root = os.path.join(scratch, "landed")
    first = _rows(storage.ingest_donation_json(lines, root))
    second = _rows(storage.ingest_donation_json(lines, root))
    assert_same_rows(first, second)
    quarantined = storage.read_quarantine(spark, root)
    assert quarantined.count() == lines.count() - len(first) - lines.where(F.col("line").rlike(r"^\s*$")).count()
    assert os.path.isdir(os.path.join(root, "kind=record"))
    assert len(first) == landed_records(lines).count()
    keys = {r[:3] for r in first}
    assert len(keys) == len(first)


def test_upsert_counts_objects_that_land_later_on_a_merged_day(spark, small_dir, scratch):
    lines = landing_lines(spark, small_dir)
    arrivals = sorted(r[0] for r in lines.select("arrived_at").distinct().collect())
    path = os.path.join(scratch, "store")
    for cut in (arrivals[len(arrivals) // 3], arrivals[len(arrivals) // 2], arrivals[-1]):
        got = _rows(upsert_hourly_totals(lines.where(F.col("arrived_at") <= F.lit(cut)), path))
        landed = landed_records(lines.where(F.col("arrived_at") <= F.lit(cut)))
        assert_same_rows(got, _rows(hourly_totals(landed, ordered=False)))


def test_upsert_ignores_a_version_that_never_finished(spark, small_dir, scratch):
    lines = landing_lines(spark, small_dir)
    path = os.path.join(scratch, "store")
    first = _rows(upsert_hourly_totals(lines, path))
    # What a run that died leaves behind: rows in place, but not Spark's mark of a finished job.
    HourlyTotalsStore(spark, path).table.read().write.parquet(os.path.join(path, "version=2"))
    os.rename(os.path.join(path, "version=2", "_SUCCESS"), os.path.join(scratch, "mark"))
    store = HourlyTotalsStore(spark, path)
    assert store.table.versions() == [1]
    assert_same_rows(_rows(store.totals()), first)
    assert_same_rows(_rows(upsert_hourly_totals(lines, path)), first)


def test_upsert_reads_only_recent_lines(spark, small_dir, scratch):
    from test_plans import plan_text

    store = HourlyTotalsStore(spark, scratch)
    recent = store.recent(landing_lines(spark, small_dir), dt.date(2025, 12, 30), "2025-12-31")
    pushed = next(line for line in plan_text(recent).splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(arrived_at,2025-12-30" in pushed and "LessThan(arrived_at,2026-01-01" in pushed


def test_a_landing_day_without_records_is_a_version_too(spark, scratch):
    at = [dt.datetime(2025, 5, d, 9) for d in (1, 2, 3)]
    texts = ['{"id":1,"amount":2.5,"dateCompleted":"2025-05-01 08:10:00"}', "broken", '{"id":2,"dateCompleted":"2025-05-01"}']
    rows = [("b", f"k{i}", 1, a, t) for i, (a, t) in enumerate(zip(at, texts, strict=True))]
    store = HourlyTotalsStore(spark, scratch)
    store.merge(spark.createDataFrame(rows, LANDING_SCHEMA))
    store.compact(keep=2)
    first = dt.date(2025, 5, 1)
    assert_same_rows(_rows(store.versions()), [
        (dt.date(2025, 5, 2), first, 8, 1, 2.5), (dt.date(2025, 5, 3), first, 8, 1, 2.5), (dt.date(2025, 5, 3), first, 0, 1, None),
    ])


def _line(key, day, text, bucket="b", line_no=1):
    return (bucket, key, line_no, dt.datetime(2025, 5, day), text)


def test_the_last_delivery_of_an_id_counts_whatever_the_order(spark, scratch):
    """All rows are made up: corrections, ties on arrival and a record that says nothing but its id."""
    rows = [
        _line("a", 1, '{"id":1,"amount":5,"charityName":"Old"}'),
        _line("b", 3, '{"id":1,"amount":7}'),
        _line("c", 2, '{"id":1,"amount":6,"charityName":"Late to the log"}'),
        _line("a", 1, '{"id":2,"amount":1}', line_no=2),
        _line("a", 1, '{"id":2,"amount":2}', line_no=3),
        _line("é", 4, '{"id":3,"amount":1}'),
        _line("z", 4, '{"id":3,"amount":2}'),
        _line("a", 4, '{"id":3,"amount":3}', bucket="a"),
        _line("a", 9, '{"amount":3}'),
        _line("a", 9, '{"id":"1"}'),
    ]
    expected = [
        (1, None, None, None, 7.0, None, None, dt.datetime(2025, 5, 3)),
        (2, None, None, None, 2.0, None, None, dt.datetime(2025, 5, 1)),
        (3, None, None, None, 1.0, None, None, dt.datetime(2025, 5, 4)),
    ]
    for n, order in enumerate(([rows], [rows[5:], rows[:5]], [rows[::2], rows[1::2], rows[:3]])):
        path = os.path.join(scratch, f"current-{n}")
        for part in order:
            got = merge_current_donations(spark.createDataFrame(part, LANDING_SCHEMA), path)
        assert_same_rows(_rows(got), expected)


def test_repaired_lines_join_the_records_once(spark, scratch):
    """Broken lines made up for the test: some can be mended, some would need a guess."""
    mended = {
        "{'id':' 12 ','amount':'1e2','charityName':'O\\'B \"q\"'}": (12, "O'B \"q\"", 100.0),
        '{"id":4,"amount":" 45.00\\u00a0"}': (4, None, 45.0),
        '{"id":9,"id":"7","charityName":" as given "}': (7, " as given ", None),
    }
    left = ['{"id":"012"}', '{"id":"1.0"}', '{"amount":"12,50"}', '{"amount":"ten"}', "{'id':1", "{'id':1} x", "{'charityName':5}", '{"amount":NaN}', '[{"id":"1"}]', "x"]
    valid = ['{"id":1,"dateCompleted":"2025-05-01"}', '{"amount":1.5}']
    rows = [_line("k", 1, text, line_no=i) for i, text in enumerate([*mended, *left, *valid, "", "  "])]
    lines = spark.createDataFrame(rows, LANDING_SCHEMA)
    root = os.path.join(scratch, "landed")
    storage.ingest_donation_json(lines, root)
    assert storage.read_ingested(spark, root).count() == len(valid)
    for _ in range(2):
        got = storage.repair_quarantine(spark, root).collect()
        assert {rows[r.line_no][4]: (r.id, r.charityName, r.amount) for r in got} == mended and len(got) == len(mended)
        assert storage.read_ingested(spark, root).count() == len(valid) + len(mended)
        assert sorted(r.line for r in storage.read_quarantine(spark, root).collect()) == sorted(left)


def test_report_job_writes_every_step(spark, small_dir, scratch):
    from donata.operators.profile import profile_columns
    from donata.plans.report_job import run_donation_report

    lines = landing_lines(spark, small_dir)
    out = os.path.join(scratch, "report")
    got = _rows(run_donation_report(spark, lines, out, buckets=None))
    records = landed_records(lines).drop("bucket", "object_key", "line_no", "arrived_at")
    assert got == _rows(category_totals(records))
    for step in ("records", "profile", "charity_rows", "hourly_totals",
                 "hourly_totals_for_category", "category_totals"):
        assert os.path.isdir(os.path.join(out, step)), step
    assert_same_rows(_rows(spark.read.parquet(os.path.join(out, "profile"))), _rows(profile_columns(records)))
    named = spark.read.parquet(os.path.join(out, "charity_rows"))
    assert named.count() == records.where(F.col("charityName") == "Lantern Harbor Relief").count()


def test_report_job_reads_only_named_objects(spark, small_dir, scratch):
    from donata.plans.report_job import run_donation_report

    lines = landing_lines(spark, small_dir)
    bucket = lines.select("bucket").first()[0]
    out = os.path.join(scratch, "report")
    got = _rows(run_donation_report(spark, lines, out, buckets=[bucket]))
    one_bucket = landed_records(lines.where(F.col("bucket") == bucket))
    assert got == _rows(category_totals(one_bucket))
