"""Completion-time parsing agrees with a plain-Python reading of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from donata.functions.timeparse import completion_time

_LAYOUT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?")


def reference(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not _LAYOUT.fullmatch(t):
        return None
    year, month, day = int(t[0:4]), int(t[5:7]), int(t[8:10])
    hour = minute = second = micro = 0
    if len(t) > 10 and t[10] in " T":
        hour, minute, second = int(t[11:13]), int(t[14:16]), int(t[17:19])
        if len(t) > 19 and t[19] == ".":
            digits = re.match(r"[0-9]+", t[20:]).group(0)
            micro = int((digits + "000000")[:6])
    try:
        return dt.datetime(year, month, day, hour, minute, second, micro)
    except ValueError:
        return None


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


texts = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.tuples(
        st.integers(0, 9999).map(lambda v: f"{v:04d}"),
        _two(0, 13),
        _two(0, 32),
        st.sampled_from(["", " ", "T", "x"]),
        _two(0, 25),
        _two(0, 61),
        _two(0, 61),
        st.sampled_from(["", ".5", ".123", ".1234567", "."]),
        st.sampled_from(["", "Z", "+05:30", "-08:00", "+0530", " "]),
        st.sampled_from(["", " ", "\t", "  "]),
    ).map(
        lambda p: f"{p[9]}{p[0]}-{p[1]}-{p[2]}"
        + ("" if p[3] == "" else f"{p[3]}{p[4]}:{p[5]}:{p[6]}{p[7]}")
        + p[8]
        + p[9]
    ),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=200, max_size=400))
def test_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(completion_time("t")).collect()]
    assert got == [reference(v) for v in values]
