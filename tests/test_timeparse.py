import datetime as dt

import pytest

from donata.functions.timeparse import completion_epoch_micros, completion_time
from pyspark.sql import functions as F

CASES = [
    ("2016-01-26 12:00:00.000", dt.datetime(2016, 1, 26, 12, 0)),
    ("2025-03-01T23:30:00-08:00", dt.datetime(2025, 3, 1, 23, 30)),
    ("2025-10-08T21:49:54Z", dt.datetime(2025, 10, 8, 21, 49, 54)),
    ("2025-03-01", dt.datetime(2025, 3, 1)),
    ("  2025-01-17 04:56:44.000 ", dt.datetime(2025, 1, 17, 4, 56, 44)),
    ("2025-01-01\t", dt.datetime(2025, 1, 1)),
    ("2024-02-29 10:00:00", dt.datetime(2024, 2, 29, 10)),
    ("2025-12-31 23:59:59.9999999", dt.datetime(2025, 12, 31, 23, 59, 59, 999999)),
    ("2025-03-09 02:30:00.000", dt.datetime(2025, 3, 9, 2, 30)),
    ("2025-02-30 01:00:00.000", None),
    ("2025-01-01 24:00:00", None),
    ("2025-12-31 23:59:60", None),
    ("0000-00-00 00:00:00", None),
    ("31/01/2025 10:15", None),
    ("2025-1-01", None),
    ("nope", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_wall_clock_ignores_zones(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = [r[0] for r in df.select(completion_time("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [want for _, want in CASES]


def test_epoch_micros_reads_wall_clock_as_utc(spark):
    df = spark.createDataFrame([("2025-03-01 00:00:00.5",)], "t string")
    (micros,) = df.select(completion_epoch_micros(completion_time(F.col("t")))).first()
    assert micros == 1740787200 * 1_000_000 + 500_000


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Europe/Berlin"])
def test_epoch_micros_ignores_daylight_saving(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2025-07-01 12:00:00.25",), ("2025-03-09 02:30:00",)], "t string")
        got = [r[0] for r in df.select(completion_epoch_micros(completion_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1751371200 * 1_000_000 + 250_000, 1741487400 * 1_000_000]
