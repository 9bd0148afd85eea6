"""Every report runs on empty tables and gives empty or zero answers."""

import inspect
import os

import pytest

from donata.plans import reports
from donata.sources.tables import DONATIONS_SCHEMA, LANDING_SCHEMA, TAXONOMY_SCHEMA

_NOT_REPORTS = {"donations", "landing_lines", "category_groups"}
NAMES = sorted(
    name
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and name not in _NOT_REPORTS
)

# Reports that answer with one row (or a fixed set of rows) even with no input.
FIXED = {
    "count_rows": [(0,)],
    "fetch_local_count": [(0,)],
    "grand_totals": [(0, None)],
    "validate_donations": [
        ("id_null", 0), ("id_repeated", 0), ("time_invalid", 0), ("amount_null", 0),
        ("amount_negative", 0), ("category_invalid", 0), ("charity_missing", 0),
    ],
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (
        ("donations", DONATIONS_SCHEMA),
        ("donation_json", LANDING_SCHEMA),
        ("category_groups", TAXONOMY_SCHEMA),
    ):
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_report_on_empty_tables(spark, empty_dir, name):
    rows = [tuple(r) for r in getattr(reports, name)(spark, empty_dir).collect()]
    if name == "profile_columns":
        assert len(rows) == 7 and all(r[1] == 0 for r in rows)
    else:
        assert rows == FIXED.get(name, [])
