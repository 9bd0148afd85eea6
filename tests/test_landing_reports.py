"""Landing-log reports against plain-Python brute force on the dirty landing table."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from donata.plans import reports
from test_json_lines import brute_force
from test_time_properties import reference as parse_time


@pytest.fixture(scope="module")
def lines(odd_dir):
    table = pq.read_table(os.path.join(odd_dir, "donation_json.parquet")).to_pylist()
    for row in table:
        row["status"], row["fields"] = brute_force(row["line"])
    return table


def test_object_record_counts(spark, odd_dir, lines):
    expected = defaultdict(lambda: [0, 0])
    for r in lines:
        counts = expected[(r["bucket"], r["object_key"])]
        counts[0] += r["status"] != "blank"
        counts[1] += r["status"] in ("not_json", "bad_type")
    got = [tuple(r) for r in reports.object_record_counts(spark, odd_dir).collect()]
    assert_same_rows(got, [(b, k, n, bad) for (b, k), (n, bad) in expected.items()])


def test_quarantine_report(spark, odd_dir, lines):
    expected = [
        (r["bucket"], r["object_key"], r["line_no"], r["status"], r["line"])
        for r in lines
        if r["status"] in ("not_json", "bad_type")
    ]
    got = [tuple(r) for r in reports.quarantine_report(spark, odd_dir).collect()]
    assert_same_rows(got, expected)


def test_declared_read(spark, odd_dir, lines):
    names = ["id", "charityName", "charityCategory", "dateCompleted", "amount", "donorFirstName", "donorLastName"]
    expected = []
    for r in lines:
        if r["status"] == "blank":
            continue
        fields = r["fields"] or {}
        corrupt = None if r["status"] == "valid" else r["line"]
        expected.append((r["bucket"], r["object_key"], r["line_no"], *[fields.get(n) for n in names], corrupt))
    got = [tuple(r) for r in reports.read_json_declared(spark, odd_dir).collect()]
    assert_same_rows(got, expected)


def test_late_arrivals(spark, odd_dir, lines):
    expected = defaultdict(lambda: [0, 0])
    for r in lines:
        if r["status"] != "valid":
            continue
        arrived = r["arrived_at"].astimezone(dt.timezone.utc)
        counts = expected[arrived.date()]
        counts[0] += 1
        done = parse_time(r["fields"]["dateCompleted"])
        if done is not None:
            counts[1] += (arrived.replace(tzinfo=None) - done) > dt.timedelta(hours=24)
    got = [tuple(r) for r in reports.late_arrivals(spark, odd_dir).collect()]
    assert_same_rows(got, [(d, n, late) for d, (n, late) in expected.items()])


def test_duplicate_objects(spark, odd_dir, lines):
    objects = defaultdict(list)
    arrived = {}
    for r in lines:
        key = (r["bucket"], r["object_key"])
        objects[key].append((r["line_no"], r["line"]))
        arrived[key] = r["arrived_at"]
    first = {}
    expected = []
    for key in sorted(objects, key=lambda k: (arrived[k], k[1])):
        content = (key[0], tuple(sorted(objects[key])))
        if content in first:
            expected.append((key[0], key[1], first[content]))
        else:
            first[content] = key[1]
    got = [tuple(r) for r in reports.duplicate_objects(spark, odd_dir).collect()]
    assert expected
    assert Counter(got) == Counter(expected)


def test_arrival_lag_profile(spark, odd_dir, lines):
    bands = [("under_1h", 1), ("1h_to_6h", 6), ("6h_to_24h", 24), ("1d_to_7d", 168), ("7d_to_30d", 720)]
    expected = defaultdict(lambda: [0, 0])
    for r in lines:
        if r["status"] != "valid":
            continue
        done = parse_time(r["fields"]["dateCompleted"])
        if done is None:
            band = "no_time"
        else:
            arrived = r["arrived_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            hours = (arrived - done) / dt.timedelta(hours=1)
            band = "early" if hours < 0 else next((b for b, top in bands if hours < top), "30d_plus")
        amount = r["fields"]["amount"]
        expected[band][0] += 1
        expected[band][1] += 0 if amount is None else round(amount * 100)
    got = {r.band: (r.records, r.amount) for r in reports.arrival_lag_profile(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    for band, (n, cents) in expected.items():
        assert got[band][0] == n and round(got[band][1] * 100) == cents


def test_landed_donations(spark, odd_dir, lines):
    names = ["id", "charityName", "charityCategory", "dateCompleted", "amount", "donorFirstName", "donorLastName"]
    expected = [
        (r["bucket"], r["object_key"], r["line_no"], r["arrived_at"], *[r["fields"][n] for n in names])
        for r in lines
        if r["status"] == "valid"
    ]
    got = [tuple(r) for r in reports.landed_donations(spark, odd_dir).collect()]
    assert_same_rows(got, expected)
