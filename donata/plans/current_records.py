"""A stored table with the current record of every donation id.

A donation is delivered again when its source corrects it, and objects reach the
landing log in any order. The record that arrived last counts, whole: its NULLs
replace earlier values. Each stored row keeps the place that its record came from,
so a merge picks the same record whatever was merged before it, and merging the
same lines again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donata.plans.versions import VersionedTable
from donata.sources.json_lines import landed_records
from donata.sources.tables import DONATIONS_SCHEMA, LANDING_SCHEMA

# What decides between two deliveries of an id, most significant first.
DELIVERY = ["arrived_at", "bucket", "object_key", "line_no"]

CURRENT_SCHEMA = T.StructType([*DONATIONS_SCHEMA.fields, *[LANDING_SCHEMA[c] for c in DELIVERY]])


def last_deliveries(records: DataFrame) -> DataFrame:
    """One record per non-NULL ``id``: the one delivered last.

    Deliveries are ordered by arrival, then by bucket and object key (by code point) and
    line number. Each task first keeps one record of an id, so an id that fills many
    lines doesn't gather in one place.
    """
    latest = Window.partitionBy("id").orderBy(*[F.desc(c) for c in DELIVERY])
    return records.where("id is not null").withColumn("__rank", F.row_number().over(latest)).where("__rank = 1").drop("__rank")


def merge_current_donations(lines: DataFrame, store_path: str) -> DataFrame:
    """Merge the valid records of landed ``lines`` into the table at ``store_path``; returns the merged table.

    Ids are matched exactly; lines may be merged in any order and more than once.
    A run passes over the stored table once and writes its next version.
    """
    table = VersionedTable(lines.sparkSession, store_path, CURRENT_SCHEMA)
    fresh = landed_records(lines, keep=DELIVERY)
    table.replace(last_deliveries(table.read().unionByName(fresh)))
    return read_current_donations(lines.sparkSession, store_path)


def read_current_donations(spark: SparkSession, store_path: str) -> DataFrame:
    """The seven fields of each id's current record and when it arrived."""
    return VersionedTable(spark, store_path, CURRENT_SCHEMA).read().select(*DONATIONS_SCHEMA.names, "arrived_at")
