"""Totals by charity, donor, group, month and hour on eight made-up gifts, worked out by hand."""

import datetime as dt
import tempfile

import pytest

from compare import assert_same_rows
from donata.plans import reports
from donata.sources.tables import DONATIONS_SCHEMA, TAXONOMY_SCHEMA
from test_fixture_reports import MAJOR_GROUPS

# All rows are invented for this test. One is a repeat, one has no id, one no valid time, one no amount.
GIFTS = [
    (1, "Harbour Choir", "A", "2025-01-31 23:10:00", 5.0, "Ada", "Quill"),
    (2, "Otter Rescue", "D", "2025-01-31 23:50:00", 120.0, "Ada", "Quill"),
    (2, "Otter Rescue", "D", "2025-01-31 23:50:00", 120.0, "Ada", "Quill"),
    (None, "Otter Rescue", "d", "2025-02-01 01:00:00", -20.0, "Bo", "Reed"),
    (4, "Harbour Choir", "A", "2025-02-01 23:20:00", None, "Ada", "Quill"),
    (5, None, None, "2025-02-01 23:59:59", 9.99, "Anonymous", None),
    (6, "Harbour Choir", "A", "no time", 1000.0, "Bo", "Reed"),
    (7, "Harbour Choir", "Z", "2025-02-02", 0.0, "Ada", "Quill"),
]
DAY1, DAY2, DAY3 = dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 2, 2)
ARTS, NATURE, UNKNOWN = "Arts, Culture, and Humanities", "Environment and Animals", "Unknown, Unclassified"
PIVOT = [
    "arts", "education", "environment", "health", "human_services", "international",
    "public_benefit", "religion", "mutual_benefit", "unknown", "unlabeled",
]


def _hour(date, hour, **money):
    return (date, hour, *(money.get(group) for group in PIVOT))


EXPECTED = {
    "amount_bands": [
        ("negative", 1, -20.0), ("zero", 1, 0.0), ("under_10", 2, 14.99),
        ("100_to_500", 2, 240.0), ("1000_plus", 1, 1000.0), ("missing", 1, None),
    ],
    "charity_hourly_totals": [
        ("Harbour Choir", DAY1, 23, 1, 5.0), ("Harbour Choir", DAY2, 23, 1, None), ("Harbour Choir", DAY3, 0, 1, 0.0),
        ("Harbour Choir", None, None, 1, 1000.0), ("Otter Rescue", DAY1, 23, 2, 240.0), ("Otter Rescue", DAY2, 1, 0, -20.0),
        (None, DAY2, 23, 1, 9.99),
    ],
    "donor_retention": [("2025-01", 1, 1, 1.0), ("2025-02", 2, 0, 0.0)],
    "donor_totals": [("Ada", "Quill", 5, 245.0, 2), ("Bo", "Reed", 1, 980.0, 2), ("Anonymous", None, 1, 9.99, 0)],
    "hour_of_day_profile": [(0, 1, 0.0, 0.0), (1, 0, -20.0, -20.0), (23, 5, 254.99, 63.7475), (None, 1, 1000.0, 1000.0)],
    "hourly_major_group_pivot": [
        _hour(DAY1, 23, arts=5.0, environment=240.0), _hour(DAY2, 1, unlabeled=-20.0), _hour(DAY2, 23, unlabeled=9.99),
        _hour(DAY3, 0, unknown=0.0), _hour(None, None, arts=1000.0),
    ],
    "hourly_totals_by_major_group": [
        (ARTS, DAY1, 23, 1, 5.0), (NATURE, DAY1, 23, 2, 240.0), (None, DAY2, 1, 0, -20.0), (ARTS, DAY2, 23, 1, None),
        (None, DAY2, 23, 1, 9.99), (UNKNOWN, DAY3, 0, 1, 0.0), (ARTS, None, None, 1, 1000.0),
    ],
    "labeled_category_totals": [("A", ARTS, 3, 1005.0), ("D", NATURE, 2, 240.0), (None, None, 1, 9.99), ("Z", UNKNOWN, 1, 0.0), ("d", None, 0, -20.0)],
    "monthly_category_totals": [
        ("2025-01", "A", 1, 5.0), ("2025-01", "D", 2, 240.0), ("2025-02", "A", 1, None), ("2025-02", "Z", 1, 0.0),
        ("2025-02", "d", 0, -20.0), ("2025-02", None, 1, 9.99), (None, "A", 1, 1000.0),
    ],
    "running_daily_totals": [(DAY1, 3, 245.0, 3, 245.0), (DAY2, 2, -10.01, 5, 234.99), (DAY3, 1, 0.0, 6, 234.99)],
    "trailing_24h_totals": [
        (DAY1, 23, 3, 245.0), (DAY2, 0, 3, 245.0), *[(DAY2, hour, 3, 225.0) for hour in range(1, 23)],
        (DAY2, 23, 2, -10.01), (DAY3, 0, 3, -10.01),
    ],
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    letters = [(chr(c), group) for low, high, group in MAJOR_GROUPS for c in range(ord(low), ord(high) + 1)]
    spark.createDataFrame(GIFTS, DONATIONS_SCHEMA).write.parquet(f"{folder}/donations.parquet")
    spark.createDataFrame(letters, TAXONOMY_SCHEMA).write.parquet(f"{folder}/category_groups.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, tables, name):
    got = getattr(reports, name)(spark, tables)
    assert_same_rows([tuple(r) for r in got.collect()], EXPECTED[name])


def test_labeled_totals_are_ordered_by_amount(spark, tables):
    got = reports.labeled_category_totals(spark, tables).collect()
    assert [r.charityCategory for r in got] == [row[0] for row in EXPECTED["labeled_category_totals"]]
