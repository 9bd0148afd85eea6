"""Declared schemas and readers for the three tables the jobs use.

Reading with a declared schema skips inference (no extra pass over the data)
and keeps column types stable from run to run. All readers return lazy
DataFrames, so Catalyst prunes unused columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per donation record, as landed: every column may be NULL.
DONATIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("charityName", T.StringType()),
        T.StructField("charityCategory", T.StringType()),
        T.StructField("dateCompleted", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("donorFirstName", T.StringType()),
        T.StructField("donorLastName", T.StringType()),
    ]
)

# One row per line of a landed JSON Lines object in object storage.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# The category taxonomy: one row per upper-case letter.
TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("letter", T.StringType()),
        T.StructField("major_group", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_donations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DONATIONS_SCHEMA).parquet(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TAXONOMY_SCHEMA).parquet(path)
