"""Parse completion-time text into a wall-clock time.

Donation times arrive as text. Accepted forms, after trimming white space:

    yyyy-MM-dd
    yyyy-MM-dd HH:mm:ss[.fraction]
    yyyy-MM-ddTHH:mm:ss[.fraction]

each optionally followed by ``Z`` or ``+HH:MM`` / ``-HH:MM``. The zone suffix is
ignored: the clock as written counts, so a gift made at 23:30 local time stays
in hour 23 of its own date whatever the session time zone is. A date alone
means midnight. NULL, any other text, and impossible dates or clock values
(``2025-02-30``, ``24:00:00``, second 60) give no time (NULL).

The text is matched once with an anchored pattern, stripped of its zone
suffix and cast to ``timestamp_ntz`` with ``try_cast``, Spark's native
parser, which returns NULL for impossible dates and clock values. Everything
stays inside Spark's generated code: there is no Python in the row path and
the result never depends on the session time zone. Fractions beyond
microseconds are truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donata.functions.once import evaluate_once
from donata.functions.text import trimmed

# The accepted layout of a trimmed completion time.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completion_time(text: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of a completion-time text, or NULL."""
    t = trimmed(text)
    n = F.length(t)
    # Drop a zone suffix: 'Z', or '+HH:MM' / '-HH:MM' (its sign sits six from the end).
    zoned = F.substring(t, -6, 1).isin("+", "-") & (F.substring(t, -3, 1) == ":")
    clock = (
        F.when(t.endswith("Z"), F.substring(t, 1, n - 1))
        .when(zoned, F.substring(t, 1, n - 6))
        .otherwise(t)
    )
    # The layout is checked strictly first; the cast then only sees accepted forms
    # and returns NULL for impossible dates and clock values.
    valid = t.rlike(TIME_PATTERN) & ~t.startswith("0000")
    return F.when(valid, clock.try_cast("timestamp_ntz"))


def completion_date(text: Column | str) -> Column:
    """Calendar date of a completion-time text, or NULL."""
    return F.to_date(completion_time(text))


def completion_hour(text: Column | str) -> Column:
    """Hour of day (0-23) of a completion-time text, or NULL."""
    return F.hour(completion_time(text))


def completion_epoch_micros(ts_ntz: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time read as UTC.

    Built from the time's own fields (date, hour, minute, second with its
    fraction), so no time-zone conversion is involved.
    """
    ts = _col(ts_ntz)
    days = F.unix_date(F.to_date(ts)).cast("long")
    clock = F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
    second_micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return (days * 86_400 + clock) * 1_000_000 + second_micros


def with_completion_time(
    df: DataFrame, time_col: str = "dateCompleted", name: str = "__ts"
) -> DataFrame:
    """Append the parsed wall-clock time as column ``name``, parsed once per row.

    Use this when later steps filter on the time (or on anything derived from
    it): the parse then runs once, not once in the filter and again after it.
    """
    return evaluate_once(df, **{name: completion_time(time_col)})
