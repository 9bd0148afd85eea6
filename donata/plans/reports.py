"""Reports over a folder of tables, one function per report.

Each function takes the SparkSession and the folder holding the tables
(``donations.parquet``, ``donation_json.parquet``, ``category_groups.parquet``)
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.operators import donors, landing, quality, ranking, sketches, taxonomy, timeseries, totals
from donata.functions.timeparse import completion_date, completion_hour
from donata.operators.profile import profile_columns as _profile
from donata.plans import storage
from donata.plans.current_records import merge_current_donations
from donata.plans.hourly_store import HourlyTotalsStore, upsert_hourly_totals
from donata.plans.report_job import run_donation_report
from donata.plans.workspace import fresh_dir
from donata.sources.json_lines import landed_records
from donata.sources.json_lines import read_json_declared as _read_json_declared
from donata.sources.tables import read_donations, read_landing, read_taxonomy, table_path
from donata.sources.views import register_view, select_by_value

# The charity the project's name filter looks for, and the category of its category report.
DEFAULT_CHARITY = "Lantern Harbor Relief"
DEFAULT_CATEGORY = "B"


def donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The donations table, one row per landed donation record."""
    return read_donations(spark, table_path(tables_dir, "donations"))


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing log: one row per line of each landed JSON Lines object."""
    return read_landing(spark, table_path(tables_dir, "donation_json"))


def category_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category taxonomy: one major group per upper-case letter."""
    return read_taxonomy(spark, table_path(tables_dir, "category_groups"))


# Core reports -------------------------------------------------------------


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and money per completion (date, hour), in time order."""
    return totals.hourly_totals(donations(spark, tables_dir))


def hourly_totals_for_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals of category 'B' rows, selected through SQL on the donations view."""
    register_view(donations(spark, tables_dir), "donations")
    chosen = select_by_value(spark, "donations", "charityCategory", DEFAULT_CATEGORY)
    return totals.hourly_totals(chosen)


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and money per category as stored, largest amount first."""
    return totals.category_totals(donations(spark, tables_dir))


def preview_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 hourly totals in time order (the printed report preview)."""
    return totals.hourly_totals(donations(spark, tables_dir)).limit(20)


def add_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every donation with its completion hour and date appended."""
    return totals.add_date_hour(donations(spark, tables_dir))


def donations_for_charity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of one named charity, selected with SQL through the donations view."""
    register_view(donations(spark, tables_dir), "donations")
    return select_by_value(spark, "donations", "charityName", DEFAULT_CHARITY)


def register_donations_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every donation, read back through SQL from the session view ``donations``."""
    register_view(donations(spark, tables_dir), "donations")
    return spark.sql("SELECT * FROM donations")


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of every column."""
    return _profile(donations(spark, tables_dir))


def label_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each donation's id and category with the category's major group."""
    labeled = taxonomy.label_categories(
        donations(spark, tables_dir), category_groups(spark, tables_dir)
    )
    return labeled.select("id", "charityCategory", "majorGroup")


def leading_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category with the most money, its major group and share of all money."""
    return ranking.leading_category(
        donations(spark, tables_dir), category_groups(spark, tables_dir)
    )


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how many donation records the table holds, whatever they contain."""
    return totals.count_rows(donations(spark, tables_dir))


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ids counted and money given over the whole table, under the report names."""
    return totals.grand_totals(donations(spark, tables_dir))


def extract_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each donation's id with the hour of day of its completion time."""
    return donations(spark, tables_dir).select("id", completion_hour("dateCompleted").alias("hour"))


def extract_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each donation's id with the calendar date of its completion time."""
    return donations(spark, tables_dir).select("id", completion_date("dateCompleted").alias("date"))


def sort_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every donation's id, date and hour, sorted by date, hour, id (NULLs first)."""
    dated = totals.add_date_hour(donations(spark, tables_dir)).select("id", "date", "hour")
    return totals.order_chronological(dated, ("date", "hour", "id"))


# Totals by other keys -----------------------------------------------------


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and money per completion date."""
    return totals.daily_totals(donations(spark, tables_dir))


def charity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and money per charity name, largest amount first."""
    return totals.charity_totals(donations(spark, tables_dir))


def hourly_totals_all_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count and money for every category at once."""
    return totals.hourly_totals_by(donations(spark, tables_dir), "charityCategory")


def charity_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count and money for every charity at once."""
    return totals.hourly_totals_by(donations(spark, tables_dir), "charityName")


def hourly_totals_by_major_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count and money per major group of the taxonomy."""
    return taxonomy.hourly_totals_by_major_group(
        donations(spark, tables_dir), category_groups(spark, tables_dir)
    )


def major_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, money and share of all money per major group."""
    return taxonomy.major_group_totals(
        donations(spark, tables_dir), category_groups(spark, tables_dir)
    )


def labeled_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals with each category's major group."""
    return taxonomy.labeled_category_totals(
        donations(spark, tables_dir), category_groups(spark, tables_dir)
    )


def hourly_major_group_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hour with each major group's money side by side."""
    return taxonomy.hourly_major_group_pivot(
        donations(spark, tables_dir), category_groups(spark, tables_dir)
    )


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of all counted ids and of all money."""
    return ranking.category_shares(donations(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, money and mean gift per hour of day over all dates."""
    return totals.hour_of_day_profile(donations(spark, tables_dir))


def weekday_hour_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and money per ISO weekday and hour of day."""
    return totals.weekday_hour_totals(donations(spark, tables_dir))


def monthly_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and money per calendar month and category."""
    return totals.monthly_category_totals(donations(spark, tables_dir))


def amount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and money per amount band (negative, zero, under 10, ..., missing)."""
    return totals.amount_bands(donations(spark, tables_dir))


def donor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, money and distinct charities per donor name pair."""
    return totals.donor_totals(donations(spark, tables_dir))


def repeat_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors giving on two or more dates, with first and last date."""
    return totals.repeat_donors(donations(spark, tables_dir))


# Rankings -----------------------------------------------------------------


def top_charities_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five charities with the most money in each category."""
    return ranking.top_charities_per_category(donations(spark, tables_dir))


def leading_category_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the category with the most money and its share of the day."""
    return ranking.leading_category_per_day(donations(spark, tables_dir))


def category_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, every category's rank by money received."""
    return ranking.category_daily_rank(donations(spark, tables_dir))


def largest_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred largest gifts, ties at the boundary included."""
    return ranking.largest_donations(donations(spark, tables_dir))


# Time series --------------------------------------------------------------


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals with a subtotal per date and a grand total."""
    return timeseries.hourly_rollup(donations(spark, tables_dir))


def hourly_totals_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals on a gap-free hour grid, empty hours as zero."""
    return timeseries.hourly_totals_filled(donations(spark, tables_dir))


def trailing_24h_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hour, count and money over it and the 23 hours before."""
    return timeseries.trailing_24h_totals(donations(spark, tables_dir))


def sliding_hour_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and money in one-hour windows starting every fifteen minutes."""
    return timeseries.sliding_hour_totals(donations(spark, tables_dir))


def running_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals with running totals since the first day."""
    return timeseries.running_daily_totals(donations(spark, tables_dir))


def monthly_category_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and month, money given and its change on the month before."""
    return timeseries.monthly_category_growth(donations(spark, tables_dir))


def donor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, donors who gave and how many of them gave again the next month."""
    return timeseries.donor_retention(donations(spark, tables_dir))


def donor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each donor's gifts grouped into sessions split by gaps over thirty minutes."""
    return timeseries.donor_sessions(donations(spark, tables_dir))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or fewer donations than the same hour had in the four weeks before."""
    return timeseries.unusual_hours(donations(spark, tables_dir))


def forecast_hourly_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected donations per hour of the coming week, and of the last known week to prove the method."""
    return timeseries.forecast_hourly_donations(donations(spark, tables_dir))


def charity_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each charity's monthly payout, debts from refunds carried into later months."""
    return totals.charity_payouts(donations(spark, tables_dir))


def donor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every donor scored by how recently, how often and how much they gave."""
    path = fresh_dir(spark, "donor-giving")
    giving = donors.donor_giving(donations(spark, tables_dir))
    giving.write.parquet(path)
    return donors.donor_segments(spark.read.schema(giving.schema).parquet(path))


# Sketches -----------------------------------------------------------------


def approx_distinct_donors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct donors per completion hour."""
    return sketches.approx_distinct_donors_hourly(donations(spark, tables_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of amounts per category."""
    return sketches.approx_amount_quantiles_by_category(donations(spark, tables_dir))


def approx_distinct_charities_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct charities per category."""
    return sketches.approx_distinct_charities_per_category(donations(spark, tables_dir))


def heavy_hitter_charities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charities holding at least one percent of all rows."""
    return sketches.heavy_hitter_charities(donations(spark, tables_dir))


def median_amount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median amount per category."""
    return sketches.median_amount_by_category(donations(spark, tables_dir))


# Data quality -------------------------------------------------------------


def distinct_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The donations with exact repeated rows removed."""
    return quality.distinct_donations(donations(spark, tables_dir))


def validate_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each of seven validity rules."""
    return quality.validate_donations(donations(spark, tables_dir))


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carried by two or more rows, with how many distinct versions."""
    return quality.duplicate_ids(donations(spark, tables_dir))


def charity_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charities recorded under two or more category codes."""
    return quality.charity_category_conflicts(donations(spark, tables_dir))


def charity_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charity names that differ only in case or surrounding white space."""
    return quality.charity_name_variants(donations(spark, tables_dir))


def unparseable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored time text that gives no valid time, with its row count."""
    return quality.unparseable_times(donations(spark, tables_dir))


# Landing log --------------------------------------------------------------


def read_json_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank landed line read with the declared schema and a corrupt-record column."""
    return _read_json_declared(landing_lines(spark, tables_dir))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid non-blank landed line with its location and reason."""
    return landing.quarantine_report(landing_lines(spark, tables_dir))


def object_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed object, its records and invalid lines."""
    return landing.object_record_counts(landing_lines(spark, tables_dir))


def fetch_local_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records (non-blank lines) the landed JSON Lines hold."""
    return landing.non_blank_line_count(landing_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date, records that landed over a day after completing."""
    return landing.late_arrivals(landing_lines(spark, tables_dir))


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed records and their money per band of completion-to-landing time."""
    return landing.arrival_lag_profile(landing_lines(spark, tables_dir))


def duplicate_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose lines repeat an earlier object's lines exactly."""
    return landing.duplicate_objects(landing_lines(spark, tables_dir))


def landed_key_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of the landed JSON objects with its value types and when each was seen."""
    return landing.landed_key_types(landing_lines(spark, tables_dir))


def landed_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the landing log with their location."""
    return landed_records(landing_lines(spark, tables_dir))


# Jobs that write ----------------------------------------------------------
#
# These store their output in a new folder under the session's shared
# checkpoint folder and return what was stored, read back from storage.


def write_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hourly totals partitioned by date; return the stored table."""
    return storage.write_hourly_totals(
        donations(spark, tables_dir), fresh_dir(spark, "hourly-totals")
    )


def clean_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the clean donations table: no repeats, typed times, one name and category per charity."""
    path = fresh_dir(spark, "clean-donations")
    return storage.store_clean_donations(donations(spark, tables_dir), category_groups(spark, tables_dir), path)


def donor_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every donor's yearly receipts to storage; return what was written."""
    return storage.store_donor_receipts(donations(spark, tables_dir), fresh_dir(spark, "donor-receipts"))


def export_category_totals_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write category totals as JSON Lines; return what was written."""
    return storage.export_category_totals_json(
        donations(spark, tables_dir), fresh_dir(spark, "category-totals-json")
    )


def ingest_donation_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load valid landed records by date and quarantine invalid lines; return the records."""
    return storage.ingest_donation_json(landing_lines(spark, tables_dir), fresh_dir(spark, "ingest"))


def repair_quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing log, then load the quarantined lines that can be mended; return those records."""
    root = fresh_dir(spark, "repair")
    storage.ingest_donation_json(landing_lines(spark, tables_dir), root)
    return storage.repair_quarantine(spark, root)


def current_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a table with the current record of every id: merge the first half of the landing days, then the rest."""
    lines, store = landing_lines(spark, tables_dir), fresh_dir(spark, "current-donations")
    later = F.coalesce(landing.arrival_date() > F.lit(landing.landing_day_at(lines, 0.5)).cast("date"), F.lit(False))
    merge_current_donations(lines.where(~later), store)
    return merge_current_donations(lines.where(later), store)


def hourly_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep stored hourly totals current: merge the first half of the landing days, then the rest."""
    lines, store = landing_lines(spark, tables_dir), fresh_dir(spark, "hourly-upsert")
    middle = landing.landing_day_at(lines, 0.5)
    if middle is not None:
        upsert_hourly_totals(lines, store, through_day=middle)
    return upsert_hourly_totals(lines, store)


def compact_hourly_totals_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the last seven landing days of stored hourly totals readable; return the totals at the end of each.

    The store is filled in two runs, as objects land, and compacted after each.
    """
    lines, store = landing_lines(spark, tables_dir), HourlyTotalsStore(spark, fresh_dir(spark, "hourly-store"))
    store.merge(lines, through_day=landing.landing_day_at(lines, 0.9))
    store.compact(keep=7)
    store.merge(lines)
    store.compact(keep=7)
    return store.versions()


def donation_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job over the landing log; returns category totals."""
    return run_donation_report(
        spark, landing_lines(spark, tables_dir), fresh_dir(spark, "donation-report")
    )
