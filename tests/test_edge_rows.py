"""Reports on small, deliberately dirty rows built in the test (all made up)."""

import datetime as dt

from donata.operators import quality, ranking, sketches, totals
from donata.sources.tables import DONATIONS_SCHEMA, TAXONOMY_SCHEMA

ROWS = [
    (1, "Red Cross", "B", "2020-03-01 10:15:00.000", 0.10, "Ann", "Lee"),
    (1, "Red Cross", "B", "2020-03-01 10:15:00.000", 0.10, "Ann", "Lee"),   # exact repeat
    (1, "red cross ", "b", "2020-03-01 10:40:00", 0.20, "Ann", "Lee"),      # same id, other values
    (None, "Red Cross", "B", "2020-03-01 11:30:00", 5.0, "Ann", "Lee"),      # NULL id
    (2, None, None, "nope", None, "Anonymous", None),
    (3, "Zoo", "?", "2020-03-01", -1.5, "Bo", "Ng"),
    (4, "Zoo", "Z", "2020-03-01T23:30:00-08:00", 2.0, "Bo", "Ng"),
    (5, "Zoo", "Z", None, None, "Bo", "Ng"),
]


def _df(spark):
    return spark.createDataFrame(ROWS, DONATIONS_SCHEMA)


def test_hourly_totals_null_bucket_first(spark):
    got = [tuple(r) for r in totals.hourly_totals(_df(spark)).collect()]
    d = dt.date(2020, 3, 1)
    assert got == [
        (None, None, 2, None),
        (d, 0, 1, -1.5),
        (d, 10, 3, 0.4),
        (d, 11, 0, 5.0),
        (d, 23, 1, 2.0),
    ]


def test_category_totals_ties_and_nulls(spark):
    got = [tuple(r) for r in totals.category_totals(_df(spark)).collect()]
    assert got == [("B", 2, 5.2), ("Z", 2, 2.0), ("b", 1, 0.2), ("?", 1, -1.5), (None, 1, None)]


def test_duplicates_and_conflicts(spark):
    df = _df(spark)
    assert [tuple(r) for r in quality.duplicate_ids(df).collect()] == [(1, 3, 2)]
    assert quality.distinct_donations(df).count() == 7
    conflicts = {r.charityName: list(r.categories) for r in quality.charity_category_conflicts(df).collect()}
    assert conflicts == {"Zoo": ["?", "Z"]}
    variants = {r.normalized_name: (list(r.spellings), r.rows) for r in quality.charity_name_variants(df).collect()}
    assert variants == {"red cross": (["Red Cross", "red cross "], 4)}


def test_validation_rules(spark):
    got = dict(quality.validate_donations(_df(spark)).collect())
    assert got == {
        "id_null": 1, "id_repeated": 3, "time_invalid": 2, "amount_null": 2,
        "amount_negative": 1, "category_invalid": 3, "charity_missing": 1,
    }


def test_label_keeps_every_row(spark):
    from donata.operators.taxonomy import label_categories

    tax = spark.createDataFrame([("B", "Education"), ("Z", "Unknown, Unclassified")], TAXONOMY_SCHEMA)
    got = label_categories(_df(spark), tax).collect()
    assert len(got) == len(ROWS)
    assert {r.charityCategory: r.majorGroup for r in got} == {
        "B": "Education", "b": None, None: None, "?": None, "Z": "Unknown, Unclassified"}


def test_median_even_and_odd(spark):
    got = {r.charityCategory: (r.n, r.median) for r in sketches.median_amount_by_category(_df(spark)).collect()}
    assert got["B"] == (3, 0.10) and got["Z"] == (1, 2.0)


def test_largest_keeps_boundary_ties(spark):
    got = sorted((r.amount, r.rank) for r in ranking.largest_donations(_df(spark), k=2).collect())
    assert got == [(2.0, 2), (5.0, 1)]
    got = sorted((r.amount, r.rank) for r in ranking.largest_donations(_df(spark), k=4).collect())
    assert got == [(0.1, 4), (0.1, 4), (0.2, 3), (2.0, 2), (5.0, 1)]


def test_time_column_named_hour(spark):
    df = spark.createDataFrame([(1, "2020-03-01 07:45:00")], "id long, hour string")
    (row,) = totals.add_date_hour(df, "hour").collect()
    assert (row.hour, row.date) == (7, dt.date(2020, 3, 1))


def test_share_is_null_when_money_sums_to_zero(spark):
    rows = [(1, "x", "B", "2020-03-01", 5.0, "a", "b"), (2, "y", "C", "2020-03-01", -5.0, "a", "b")]
    df = spark.createDataFrame(rows, DONATIONS_SCHEMA)
    tax = spark.createDataFrame([("B", "Education")], TAXONOMY_SCHEMA)
    (lead,) = ranking.leading_category(df, tax).collect()
    assert (lead.charityCategory, lead.amount, lead.share) == ("B", 5.0, None)
    shares = {r.charityCategory: r.amount_share for r in ranking.category_shares(df).collect()}
    assert shares == {"B": None, "C": None}


def test_median_matches_python_on_random_groups(spark):
    import random
    import statistics

    rng = random.Random(7)
    rows = []
    for cat in ["A", "B", None, "c"]:
        n = rng.choice([1, 2, 5, 6, 101, 1000])
        for _ in range(n):
            value = rng.choice([round(rng.uniform(-500, 5000), 2), 10.0, 25.0, 0.0, 1_000_000.0])
            rows.append((1, "x", cat, "2020-03-01", value, "a", "b"))
    rows.append((2, "x", "B", "2020-03-01", None, "a", "b"))
    df = spark.createDataFrame(rows, DONATIONS_SCHEMA)
    got = {r.charityCategory: (r.n, r.median) for r in sketches.median_amount_by_category(df).collect()}
    for cat in ["A", "B", None, "c"]:
        values = [r[4] for r in rows if r[2] == cat and r[4] is not None]
        assert got[cat] == (len(values), statistics.median(values))


def test_equal_totals_are_ordered_by_category(spark):
    rows = [(1, "x", "T", "2020-03-01", 7.5, "a", "b"), (2, "y", "C", "2020-03-01", 7.5, "a", "b"),
            (3, "z", "M", "2020-03-01", 9.0, "a", "b")]
    df = spark.createDataFrame(rows, DONATIONS_SCHEMA)
    assert [r.charityCategory for r in totals.category_totals(df).collect()] == ["M", "C", "T"]
    tax = spark.createDataFrame([("C", "Environment and Animals")], TAXONOMY_SCHEMA)
    tied = df.where("charityCategory != 'M'")
    (lead,) = ranking.leading_category(tied, tax).collect()
    assert (lead.charityCategory, lead.majorGroup, lead.share) == ("C", "Environment and Animals", 0.5)


def test_heavy_hitter_at_exactly_one_percent(spark):
    # 700 made-up rows: 'edge' holds exactly 7 (1%), 'below' holds 6.
    rows = [(i, "edge" if i < 7 else "below" if i < 13 else f"tail{i}", "B", None, 1.0, "a", "b")
            for i in range(700)]
    df = spark.createDataFrame(rows, DONATIONS_SCHEMA)
    got = dict(sketches.heavy_hitter_charities(df).collect())
    assert got == {"edge": 7}


def test_name_filter_is_exact(spark):
    from donata.sources.views import register_view, select_by_value

    register_view(_df(spark), "donations")
    got = select_by_value(spark, "donations", "charityName", "Red Cross").collect()
    assert sorted((r.id is None, r.charityName, r.amount) for r in got) == [
        (False, "Red Cross", 0.1), (False, "Red Cross", 0.1), (True, "Red Cross", 5.0)]
