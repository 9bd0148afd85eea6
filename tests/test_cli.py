import os

from compare import assert_same_rows
from donata import cli
from donata.plans import reports
from donata.plans.current_records import read_current_donations
from donata.plans.hourly_store import HourlyTotalsStore


def test_report_command_writes_the_report(spark, small_dir, scratch):
    out = os.path.join(scratch, "category_totals")
    cli.main(["report", "category_totals", "--tables", small_dir, "--out", out])
    written = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert_same_rows(written, [tuple(r) for r in reports.category_totals(spark, small_dir).collect()])


def test_every_report_is_offered():
    names = cli.report_names()
    assert {"hourly_totals", "quarantine_report", "donor_sessions"} <= set(names)
    assert "donations" not in names


def test_job_commands(spark, small_dir, scratch):
    from donata.plans import storage
    from donata.sources.json_lines import landed_records

    records = landed_records(reports.landing_lines(spark, small_dir))
    landed = os.path.join(scratch, "landed")
    cli.main(["ingest", "--tables", small_dir, "--out", landed])
    assert storage.read_ingested(spark, landed).count() == records.count()

    store = os.path.join(scratch, "store")
    cli.main(["upsert", "--tables", small_dir, "--store", store])
    cli.main(["upsert", "--tables", small_dir, "--store", store])
    cli.main(["compact", "--store", store, "--keep-days", "2"])
    totals = [tuple(r) for r in HourlyTotalsStore(spark, store).totals().collect()]
    from donata.operators.totals import hourly_totals

    assert_same_rows(totals, [tuple(r) for r in hourly_totals(records, ordered=False).collect()])

    current = os.path.join(scratch, "current")
    cli.main(["current", "--tables", small_dir, "--store", current])
    assert read_current_donations(spark, current).count() == records.select("id").where("id is not null").distinct().count()

    out = os.path.join(scratch, "job")
    cli.main(["report-job", "--tables", small_dir, "--out", out])
    assert os.path.isdir(os.path.join(out, "category_totals"))
