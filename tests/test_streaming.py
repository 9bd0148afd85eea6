"""Streaming jobs: final results equal the batch answer, across a restart."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from compare import assert_same_rows
from donata.operators.totals import category_totals, hourly_totals
from donata.plans.storage import read_ingested
from donata.sources.json_lines import landed_records
from donata.sources.tables import LANDING_SCHEMA, read_landing
from donata.streaming.landing_stream import (
    current_totals,
    landing_stream,
    start_ingest,
    start_running_totals,
    start_watermarked_hourly_totals,
)


def _write_landing_files(small_dir, folder, parts, first=0, last=None):
    """Write files ``first``..``last`` of the landing table split in ``parts``, by arrival."""
    table = pq.read_table(os.path.join(small_dir, "donation_json.parquet")).sort_by("arrived_at")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(first, parts if last is None else last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture()
def landing(spark, small_dir, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    return folder


def _batch_records(spark, small_dir):
    return landed_records(read_landing(spark, os.path.join(small_dir, "donation_json.parquet")))


def test_hourly_totals_survive_restart(spark, small_dir, landing, scratch):
    _write_landing_files(small_dir, landing, 6, last=3)
    changes, cp = os.path.join(scratch, "changes"), os.path.join(scratch, "cp")
    keys = ["date", "hour"]
    start_running_totals(landing_stream(spark, landing, 1), keys, changes, cp).awaitTermination()
    _write_landing_files(small_dir, landing, 6, first=3)
    start_running_totals(landing_stream(spark, landing, 1), keys, changes, cp).awaitTermination()
    got = current_totals(spark, changes, keys, {"date": T.DateType(), "hour": T.IntegerType()})
    expected = hourly_totals(_batch_records(spark, small_dir), ordered=False)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_totals_start_from_the_last_snapshot(spark, small_dir, landing, scratch):
    _write_landing_files(small_dir, landing, 6, last=3)
    changes, cp = os.path.join(scratch, "changes"), os.path.join(scratch, "cp")
    run = lambda: start_running_totals(landing_stream(spark, landing, 1), ["charityCategory"], changes, cp, snapshot_every=2).awaitTermination()
    run()
    _write_landing_files(small_dir, landing, 6, first=3, last=5)
    run()
    got = current_totals(spark, changes, ["charityCategory"], {"charityCategory": T.StringType()})
    landed = landed_records(spark.read.schema(LANDING_SCHEMA).parquet(landing))
    expected = category_totals(landed).select("charityCategory", "count", "amount")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    scans = got._jdf.queryExecution().executedPlan().toString()
    assert "_snapshots/version=2" in scans and "(batch_id#" in scans and "> 3)" in scans


def test_ingest_survives_restart(spark, small_dir, landing, scratch):
    _write_landing_files(small_dir, landing, 4, last=2)
    root, cp = os.path.join(scratch, "landed"), os.path.join(scratch, "cp")
    start_ingest(landing_stream(spark, landing, 1), root, cp).awaitTermination()
    _write_landing_files(small_dir, landing, 4, first=2)
    start_ingest(landing_stream(spark, landing, 1), root, cp).awaitTermination()
    got = read_ingested(spark, root)
    expected = _batch_records(spark, small_dir).drop("arrived_at")
    assert got.count() == expected.count()
    assert got.select("bucket", "object_key", "line_no").distinct().count() == got.count()


def test_watermarked_totals_never_exceed_full_totals(spark, small_dir, landing, scratch):
    _write_landing_files(small_dir, landing, 4)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    start_watermarked_hourly_totals(landing_stream(spark, landing, 1), out, cp).awaitTermination()
    final = {(r.date, r.hour): r["count"] for r in spark.read.parquet(out).collect()}
    full = {(r.date, r.hour): r["count"] for r in hourly_totals(_batch_records(spark, small_dir)).collect()}
    assert final and all(count <= full[key] for key, count in final.items())


def test_a_far_future_time_does_not_finalize_other_hours(spark, scratch):
    # Made-up landing log: one object an hour, and one record dated 2099 in the third.
    def finalized(name, extra):
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        for i in range(12):
            at = dt.datetime(2025, 5, 1, i, 30)
            times = [f"2025-05-01 {i:02d}:10:00.000"] + (["2099-01-01 00:00:00.000"] if extra and i == 2 else [])
            rows = [("b", f"o{i}", k, at, json.dumps({"id": i, "dateCompleted": t, "amount": 1.0})) for k, t in enumerate(times)]
            part = os.path.join(folder, f"part-{i:03d}.parquet")
            spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).toPandas().to_parquet(part, coerce_timestamps="us")
            os.utime(part, (1_000_000 + i, 1_000_000 + i))
        out = os.path.join(scratch, f"{name}-out")
        start_watermarked_hourly_totals(
            landing_stream(spark, folder, 1), out, os.path.join(scratch, f"{name}-cp"), lateness="2 hours"
        ).awaitTermination()
        return sorted((r.hour, r["count"]) for r in spark.read.parquet(out).collect())

    assert finalized("clean", False) == finalized("future", True) == [(h, 1) for h in range(9)]


def test_current_totals_before_anything_lands(spark, scratch):
    got = current_totals(spark, os.path.join(scratch, "none"), ["charityCategory"],
                         {"charityCategory": T.StringType()})
    assert got.collect() == [] and got.columns == ["charityCategory", "count", "amount"]
