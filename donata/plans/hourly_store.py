"""Stored hourly totals that stay current as objects land, with a few past days readable.

The store holds a change log: one row per landing day (the UTC date on which lines
arrived), date and hour. The totals of all records that had arrived by the end of a
landing day are the sums of the rows up to that day, so every day in the log is a
version of the table that can still be read. Compacting the store folds the days
before the last few into one set of totals and removes what they took.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donata.functions.money import minor_units
from donata.functions.timeparse import completion_time
from donata.operators.landing import arrival_date
from donata.plans.versions import VersionedTable
from donata.sources.json_lines import parse_landed_lines

# One row per landing day, date and hour. ``landed`` is NULL for days folded together.
# A day without any valid record keeps a row with no ``records``, so it stays known.
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("landed", T.DateType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("records", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("cents", T.DoubleType()),
    ]
)


def landed_changes(lines: DataFrame) -> DataFrame:
    """What the records of each landing day add to the hourly totals."""
    valid = F.col("status") == "valid"
    time = F.when(valid, completion_time("dateCompleted"))
    timed = parse_landed_lines(lines).withColumn("__ts", time)
    return timed.groupBy(arrival_date().alias("landed"), F.to_date("__ts").alias("date"), F.hour("__ts").alias("hour")).agg(
        F.count_if(valid).alias("records"),
        F.count(F.when(valid, F.col("id"))).alias("count"),
        F.sum(F.when(valid, minor_units("amount"))).alias("cents"),
    )


def _midnight(day: datetime.date | Column) -> Column:
    """The instant at which a UTC day begins."""
    return F.timestamp_seconds(F.unix_date(F.lit(day).cast("date")).cast("long") * 86_400)


class HourlyTotalsStore:
    """Hourly totals of landed records under one path, merged by date and hour."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, CHANGES_SCHEMA)

    def recent(self, lines: DataFrame, since: datetime.date | None = None, through_day: str | None = None) -> DataFrame:
        """The lines that a merge reads: those that landed from day ``since`` to ``through_day``."""
        if since is not None:
            lines = lines.where(F.col("arrived_at") >= _midnight(since))
        if through_day is not None:
            lines = lines.where(F.col("arrived_at") < _midnight(F.date_add(F.lit(through_day).cast("date"), 1)))
        return lines

    @staticmethod
    def _latest_days(stored: DataFrame, n: int) -> list[datetime.date]:
        """The last ``n`` landing days in the log, latest first."""
        days = stored.where("landed is not null").select("landed").distinct().orderBy(F.desc("landed"))
        return [r.landed for r in days.limit(n).collect()]

    def merge(self, lines: DataFrame, through_day: str | None = None, again_days: int = 1) -> None:
        """Merge the lines that landed since the last merge, one batch per landing day.

        The last ``again_days`` landing days in the store are read again, as more objects
        may have landed on them or reached the log late, and replace what the store
        held for them. A day merged twice therefore counts once, and a run reads only
        recent lines. ``through_day`` (``yyyy-MM-dd``) leaves later days for another run.
        """
        stored = self.table.read()
        known = self._latest_days(stored, again_days)
        since = known[-1] if known else None
        if since is not None and through_day is not None and through_day < since.isoformat():
            return
        again = F.lit(since).cast("date") <= F.col("landed")
        if through_day is not None:
            again &= F.col("landed") <= F.lit(through_day).cast("date")
        kept = stored.where(~F.coalesce(again, F.lit(False)))
        fresh = landed_changes(self.recent(lines, since, through_day))
        # Totals are few: the hours of the dates that records name. One file appears whole or not at all.
        self.table.replace(kept.unionByName(fresh).repartition(1))

    def compact(self, keep: int = 7) -> None:
        """Fold all but the last ``keep`` landing days together and remove replaced versions.

        Totals don't change. Running it again changes nothing and writes nothing.
        """
        stored = self.table.read()
        days = self._latest_days(stored, keep + 1)
        if len(days) > keep:
            landed = F.when(F.col("landed") >= F.lit(days[keep - 1]), F.col("landed"))
            folded = stored.groupBy(landed.alias("landed"), "date", "hour").agg(*[F.sum(c).alias(c) for c in ("records", "count", "cents")])
            self.table.replace(folded.repartition(1))
        self.table.expire()

    def totals(self) -> DataFrame:
        """Current totals: ``date``, ``hour``, ``count`` and ``amount``."""
        return _summed(self.table.read(), "date", "hour")

    def versions(self) -> DataFrame:
        """The totals as they stood at the end of each landing day in the log, its date in ``version``."""
        stored = self.table.read()
        # A day's totals go on into every later version, so each hour is summed along the few days kept.
        days = stored.where("landed is not null").select("landed").distinct().agg(F.array_sort(F.collect_list("landed")).alias("days"))
        seen_in = F.filter("days", lambda d: F.col("landed").isNull() | (d >= F.col("landed")))
        return _summed(stored.join(F.broadcast(days)).withColumn("version", F.explode(seen_in)), "version", "date", "hour")


def _summed(changes: DataFrame, *keys: str) -> DataFrame:
    sums = changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("records", "count", "cents")])
    return sums.where("records > 0").select(*keys, "count", (F.col("cents") / 100.0).alias("amount"))


def upsert_hourly_totals(lines: DataFrame, store_path: str, through_day: str | None = None) -> DataFrame:
    """Merge newly landed lines into the totals stored at ``store_path``; returns the current totals."""
    store = HourlyTotalsStore(lines.sparkSession, store_path)
    store.merge(lines, through_day)
    return store.totals()
