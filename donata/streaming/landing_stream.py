"""Structured Streaming jobs fed by newly landed objects.

The landing log arrives as Parquet files of lines (``bucket``, ``object_key``,
``line_no``, ``arrived_at``, ``line``), one or more files per landing batch, in
arrival order. Every job keeps its progress (and, for aggregations, its state)
in a checkpoint folder, so a stopped or failed job restarts where it left
off, neither losing nor repeating a record.

* ``start_ingest``          - valid records appended to a table partitioned by
  date and invalid non-blank lines to a quarantine, in one file sink whose
  log commits each batch exactly once.
* ``start_running_totals``  - running count and amount per key (date and hour,
  or category); late records update their old key. Changed keys of each batch
  are written to a change log keyed by batch id (rewriting a batch replaces
  it, so a replayed batch is not counted twice). Every so many batches the
  totals of all keys are stored too; ``current_totals`` starts from the last of
  these snapshots and reads only the changes after it.
* ``start_watermarked_hourly_totals`` - hourly totals by completion time that
  are emitted once an hour is older than the lateness bound, dropping records
  that arrive later than that.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from donata.functions.money import minor_units
from donata.functions.timeparse import (
    completion_epoch_micros,
    completion_time,
    with_completion_time,
)
from donata.operators.landing import split_landed_lines
from donata.plans.versions import VersionedTable
from donata.sources.json_lines import parse_landed_lines
from donata.sources.tables import LANDING_SCHEMA

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Batches of running totals from one snapshot of all keys to the next.
SNAPSHOT_EVERY = 100


def landing_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the landing log's files from ``path`` (files are taken oldest first)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(
    stream: DataFrame,
    root: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append records and quarantined lines of newly landed files to one dataset.

    Same layout as the batch ingest: ``root/kind=record`` partitioned by date
    and ``root/kind=quarantine``, from one parse per line and one file sink,
    whose log commits each micro-batch exactly once. Read the tables with
    ``storage.read_ingested`` / ``read_quarantine`` on ``root``, which go
    through that log.
    """
    return _trigger(
        split_landed_lines(stream)
        .writeStream.format("parquet")
        .partitionBy("kind", "date")
        .option("path", root)
        .option("checkpointLocation", checkpoint_dir),
        available_now,
    ).start()


def _stream_records(stream: DataFrame) -> DataFrame:
    parsed = parse_landed_lines(stream)
    return parsed.where(F.col("status") == "valid")


def with_hour_keys(records: DataFrame) -> DataFrame:
    ts = completion_time("dateCompleted")
    return records.withColumn("__ts", ts).withColumns(
        {"date": F.to_date("__ts"), "hour": F.hour("__ts")}
    )


def start_running_totals(
    stream: DataFrame,
    keys: list[str],
    changes_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Maintain count and cents per key; write each batch's changed keys to a change log.

    ``keys`` may name ``date`` and ``hour`` (derived from the completion time)
    or any record column. Without a watermark every key stays in the state
    store, which is what lets a record arriving weeks late still update its
    hour; the state is one row per key, bounded by the keys, not the records.

    After every ``snapshot_every`` batches the totals of all keys are stored beside
    the changes. Nothing is removed: changes and snapshots before the last snapshot
    can be expired by the storage's own retention rule.
    """
    records = with_hour_keys(_stream_records(stream))
    totals = records.groupBy(*keys).agg(
        F.count("id").alias("count"), F.sum(minor_units("amount")).alias("cents")
    )

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        # Rewriting a replayed batch replaces its earlier output.
        changed.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            schema = _log_schema([changed.schema[k] for k in keys])
            latest = _latest_totals(changed.sparkSession, changes_path, schema)
            _snapshots(changed.sparkSession, changes_path, schema).replace(latest.withColumn("batch_id", F.lit(batch_id).cast("long")))

    return _trigger(
        totals.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint_dir),
        available_now,
    ).start()


def _log_schema(keys: list[T.StructField]) -> T.StructType:
    figures = {"count": T.LongType(), "cents": T.DoubleType(), "batch_id": T.LongType()}
    return T.StructType([*keys, *[T.StructField(name, kind) for name, kind in figures.items()]])


def _snapshots(spark: SparkSession, changes_path: str, schema: T.StructType) -> VersionedTable:
    """Stored totals of all keys; ``batch_id`` is the last batch that they include."""
    # Spark passes over folders with a leading underscore when it reads the changes.
    return VersionedTable(spark, f"{changes_path}/_snapshots", schema)


def _latest_totals(spark: SparkSession, changes_path: str, schema: T.StructType) -> DataFrame:
    """The latest ``count`` and ``cents`` of every key, from the last snapshot and the changes after it."""
    snapshot = _snapshots(spark, changes_path, schema).read()
    through = snapshot.agg(F.max("batch_id")).first()[0]
    try:
        changes = spark.read.schema(schema).parquet(changes_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        # Nothing has landed yet: no batch has written a change.
        changes = spark.createDataFrame([], schema)
    if through is not None:
        changes = snapshot.unionByName(changes.where(F.col("batch_id") > through))
    keys = [name for name in schema.names if name not in ("count", "cents", "batch_id")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct("count", "cents"), "batch_id").alias("__v"))
    return latest.select(*keys, "__v.*")


def current_totals(
    spark: SparkSession, changes_path: str, keys: list[str], key_types: dict[str, T.DataType]
) -> DataFrame:
    """The latest count and amount of every key in a change log."""
    schema = _log_schema([T.StructField(k, key_types[k]) for k in keys])
    latest = _latest_totals(spark, changes_path, schema)
    return latest.select(*keys, "count", (F.col("cents") / 100.0).alias("amount"))


def start_watermarked_hourly_totals(
    stream: DataFrame,
    output_path: str,
    checkpoint_dir: str,
    lateness: str = "6 hours",
    ahead: str = "26 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly totals by completion time, final once the watermark passes the hour.

    The completion wall clock is read as UTC to give an event time; the
    watermark trails the largest event time seen by ``lateness``. An hour is
    written once, when the watermark passes its end; records for an hour
    that is already final are dropped, as are records without a valid time.

    Completion times are typed in by donors' systems. One far in the future would
    move the watermark past every real hour, so records dated more than ``ahead``
    after their own arrival are left out here (the default allows for any time
    zone); :func:`donata.operators.landing.dated_after_arrival` lists them.
    """
    records = with_completion_time(_stream_records(stream))
    timed = records.where(F.col("__ts").isNotNull()).withColumn(
        "event_time", F.timestamp_micros(completion_epoch_micros("__ts"))
    )
    timed = timed.where(F.col("event_time") <= F.col("arrived_at") + F.expr(f"interval {ahead}"))
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count("id").alias("count"), F.sum(minor_units("amount")).alias("cents"))
    )
    start_micros = F.unix_micros(F.col("window.start"))
    out = hourly.select(
        F.date_from_unix_date(F.floor(start_micros / _MICROS_PER_DAY).cast("int")).alias("date"),
        F.floor(F.pmod(start_micros, F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR)
        .cast("int")
        .alias("hour"),
        "count",
        (F.col("cents") / 100.0).alias("amount"),
    )
    return _trigger(
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_dir),
        available_now,
    ).start()
