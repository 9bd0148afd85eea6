"""Jobs that write tables and files.

* ``write_hourly_totals``  - hourly totals stored partitioned by date; a rerun
  replaces only the dates it recomputes (dynamic partition overwrite).
* ``store_donor_receipts`` - yearly receipts of every donor, by year.
* ``store_clean_donations`` - the clean donations table.
* ``export_category_totals_json`` - category totals as JSON Lines files.
* ``ingest_donation_json`` - valid landed records into a table partitioned by
  completion date and invalid lines into a quarantine, from one parse in one
  job; a rerun on the same input replaces both, so it never duplicates rows.
* ``repair_quarantine`` - records recovered from quarantined lines, added to the
  ingested table.

Each returns the stored result read back from storage with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donata.functions.timeparse import completion_date
from donata.operators.cleaning import clean_donations
from donata.operators.donors import donor_receipts
from donata.operators.landing import split_landed_lines
from donata.operators.totals import category_totals, hourly_totals
from donata.plans.versions import VersionedTable
from donata.sources.json_lines import repaired_records
from donata.sources.tables import DONATIONS_SCHEMA

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

CATEGORY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("charityCategory", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *DONATIONS_SCHEMA.fields,
        T.StructField("date", T.DateType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# What identifies a landed line.
LOCATION = ["bucket", "object_key", "line_no"]

# One ingested dataset holds both tables: kind=record (partitioned by date) and kind=quarantine.
LANDED_SCHEMA = T.StructType(
    [f for f in INGESTED_SCHEMA.fields if f.name != "date"]
    + [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


def _ingested(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(root).where(F.col("kind") == kind)


def _repaired(spark: SparkSession, root: str) -> VersionedTable:
    """The records recovered from an ingested dataset's quarantine, stored beside it."""
    return VersionedTable(spark, f"{root.rstrip('/')}-repaired", INGESTED_SCHEMA)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The records table of an ingested dataset, repaired records included."""
    records = _ingested(spark, root, "record").select(*INGESTED_SCHEMA.fieldNames())
    repaired = _repaired(spark, root)
    return records.unionByName(repaired.read()) if repaired.versions() else records


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines of an ingested dataset that have not been repaired."""
    lines = _ingested(spark, root, "quarantine").select(*QUARANTINE_SCHEMA.fieldNames())
    repaired = _repaired(spark, root)
    return lines.join(repaired.read(), LOCATION, "left_anti") if repaired.versions() else lines


def repair_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load what can be repaired of an ingested dataset's quarantine; returns the repaired records.

    The whole quarantine is gone through each time and the repaired records are stored
    anew, so a rerun adds none twice, and one after a new ingest takes up its lines.
    """
    lines = _ingested(spark, root, "quarantine").select(*LOCATION, "line")
    records = repaired_records(lines).withColumn("date", completion_date("dateCompleted"))
    table = _repaired(spark, root)
    table.replace(records)
    return table.read().drop("date")


def read_hourly_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(path).select("date", "hour", "count", "amount")


def write_hourly_totals(donations: DataFrame, path: str) -> DataFrame:
    """Store hourly totals partitioned by date, replacing only recomputed dates.

    Rows are rebalanced by date before writing, so each date partition gets one
    file (or a few, for a very large date) instead of one per task.
    """
    hourly = hourly_totals(donations, ordered=False)
    (
        hourly.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    return read_hourly_totals(donations.sparkSession, path)


def store_donor_receipts(donations: DataFrame, path: str) -> DataFrame:
    """Store every donor's yearly receipts by year; a rerun replaces the receipts of the years that it finds.

    Each task writes the receipts that it put together, in one file a year. They hold every
    gift, so gathering them by year first would move all gifts once more.
    """
    receipts = donor_receipts(donations)
    receipts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
    return donations.sparkSession.read.schema(receipts.schema).parquet(path).select(*receipts.columns)


def store_clean_donations(donations: DataFrame, taxonomy: DataFrame, path: str) -> DataFrame:
    """Store the clean donations as a table at ``path``; a rerun replaces its rows."""
    rows = clean_donations(donations, taxonomy)
    table = VersionedTable(donations.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def export_category_totals_json(donations: DataFrame, path: str) -> DataFrame:
    """Write category totals as JSON Lines (replacing earlier output) and read them back.

    NULL values are written as explicit JSON nulls so every object carries
    the keys charityCategory, count and amount.
    """
    totals = category_totals(donations)
    totals.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return donations.sparkSession.read.schema(CATEGORY_TOTALS_SCHEMA).json(path)


def ingest_donation_json(lines: DataFrame, root: str) -> DataFrame:
    """Load valid landed records into a date-partitioned table; quarantine invalid lines.

    Blank lines are skipped. Records keep their location and the seven fields
    exactly as given, plus ``date`` of completion (NULL without a valid time,
    stored in the default partition). Records land under ``root/kind=record``
    partitioned by date and invalid lines under ``root/kind=quarantine``,
    written together from one parse by one job. The dataset is overwritten, so
    running twice on the same input leaves it unchanged. Returns the records.
    """
    (
        split_landed_lines(lines)
        # Few, evenly sized files per date; adaptive execution splits a date
        # that holds an outsized share of rows.
        .hint("rebalance", "kind", "date")
        .write.mode("overwrite")
        .partitionBy("kind", "date")
        .parquet(root)
    )
    return read_ingested(lines.sparkSession, root)
