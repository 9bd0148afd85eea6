"""The five reports on ten gifts made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from donata.operators.profile import profile_columns
from donata.operators.ranking import leading_category
from donata.operators.totals import category_totals, hourly_totals, hourly_totals_for_category
from donata.plans import reports
from donata.sources.tables import DONATIONS_SCHEMA, TAXONOMY_SCHEMA
from donata.sources.views import register_view, select_by_value

# (id, charity, category, completed, amount); all rows are invented for this test.
GIFTS = [
    (501, "Harbour Choir", "A", "2023-03-04 09:05:00.000", 12.50),
    (502, "Pine Street School", "B", "2023-03-04 09:40:00.000", 200.00),
    (503, "Harbour Choir", "A", "2023-03-04 17:15:00.000", 7.25),
    (504, "Otter Rescue", "D", "2023-03-04 17:20:00.000", 31.00),
    (505, "Pine Street School", "B", "2023-03-05 00:00:00.000", 18.75),
    (506, "Otter Rescue", "D", "2023-03-05 09:59:59.000", 250.00),
    (507, "Night Clinic", "E", "2023-03-05 09:10:00.000", 64.10),
    (508, "Otter Rescue", "D", "2023-03-05 23:30:00.000", 3.90),
    (509, "Night Clinic", "E", "2023-03-05 23:31:00.000", 5.90),
    (510, "Pine Street School", "B", "2023-03-05 23:32:00.000", 6.60),
]

# Major groups of the category letters (the public NTEE taxonomy), by letter range.
MAJOR_GROUPS = [
    ("A", "A", "Arts, Culture, and Humanities"),
    ("B", "B", "Education"),
    ("C", "D", "Environment and Animals"),
    ("E", "H", "Health"),
    ("I", "P", "Human Services"),
    ("Q", "Q", "International, Foreign Affairs"),
    ("R", "W", "Public, Societal Benefit"),
    ("X", "X", "Religion Related"),
    ("Y", "Y", "Mutual/Membership Benefit"),
    ("Z", "Z", "Unknown, Unclassified"),
]


@pytest.fixture(scope="module")
def fixture(spark):
    return spark.createDataFrame([(*g, "Ada", "Quill") for g in GIFTS], DONATIONS_SCHEMA)


@pytest.fixture(scope="module")
def taxonomy(spark):
    rows = [
        (chr(c), group)
        for lo, hi, group in MAJOR_GROUPS
        for c in range(ord(lo), ord(hi) + 1)
    ]
    return spark.createDataFrame(rows, TAXONOMY_SCHEMA)


def test_row_count(fixture):
    assert fixture.count() == 10


def test_rows_of_one_charity_through_sql(spark, fixture):
    register_view(fixture, "donations")
    found = select_by_value(spark, "donations", "charityName", "Otter Rescue").collect()
    assert sorted(r.id for r in found) == [504, 506, 508]


def test_hourly_totals(fixture):
    d1, d2 = dt.date(2023, 3, 4), dt.date(2023, 3, 5)
    expected = [(d1, 9, 2, 212.5), (d1, 17, 2, 38.25), (d2, 0, 1, 18.75), (d2, 9, 2, 314.1), (d2, 23, 3, 16.4)]
    assert [tuple(r) for r in hourly_totals(fixture).collect()] == expected


def test_hourly_totals_for_category(fixture):
    d1, d2 = dt.date(2023, 3, 4), dt.date(2023, 3, 5)
    expected = [(d1, 9, 1, 200.0), (d2, 0, 1, 18.75), (d2, 23, 1, 6.6)]
    assert [tuple(r) for r in hourly_totals_for_category(fixture, "B").collect()] == expected


def test_category_totals(fixture):
    expected = [("D", 3, 284.9), ("B", 3, 225.35), ("E", 2, 70.0), ("A", 2, 19.75)]
    assert [tuple(r) for r in category_totals(fixture).collect()] == expected


def test_leading_category(fixture, taxonomy):
    (row,) = leading_category(fixture, taxonomy).collect()
    assert (row.charityCategory, row.majorGroup, row["count"], row.amount) == ("D", "Environment and Animals", 3, 284.9)
    assert round(row.share, 6) == 0.474833


def test_profile(fixture):
    rows = {r.column_name: r for r in profile_columns(fixture).collect()}
    assert rows["amount"]["count"] == 10 and rows["amount"].mean == pytest.approx(60.0)
    assert (rows["amount"].min_num, rows["amount"].max_num) == (3.9, 250.0)
    assert rows["id"].mean == 505.5 and round(rows["id"].stddev, 4) == 3.0277
    assert (rows["charityCategory"].min_text, rows["charityCategory"].max_text) == ("A", "E")
    assert rows["charityName"].mean is None


def test_profile_of_one_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "B", "2025-01-01", 5.0, "x", "y")], DONATIONS_SCHEMA)
    assert {r.column_name: r.stddev for r in profile_columns(one).collect()}["amount"] is None
    none = spark.createDataFrame([], DONATIONS_SCHEMA)
    rows = profile_columns(none).collect()
    assert len(rows) == 7 and all(r["count"] == 0 and r.mean is None and r.min_text is None for r in rows)


def test_counts_and_preview_from_a_folder_of_tables(spark, scratch):
    """Thirty made-up gifts in 25 hours: the preview stops after the first twenty hours."""
    rows = [(i if i % 10 else None, "C", "A", f"2023-03-{4 + h // 24:02} {h % 24:02}:10:00", 1.5, "Ada", "Quill") for i, h in enumerate([*range(25), 0, 0, 3, 24, 24])]
    spark.createDataFrame([*rows, (99, None, None, "nope", None, None, None)], DONATIONS_SCHEMA).write.parquet(f"{scratch}/donations.parquet")
    assert [tuple(r) for r in reports.count_rows(spark, scratch).collect()] == [(31,)]
    first, day = (None, None, 1, None), dt.date(2023, 3, 4)
    counts = {0: (2, 4.5), 3: (2, 3.0), 10: (0, 1.5)}
    expected = [first] + [(day, h, *counts.get(h, (1, 1.5))) for h in range(19)]
    assert [tuple(r) for r in reports.preview_hourly_totals(spark, scratch).collect()] == expected
