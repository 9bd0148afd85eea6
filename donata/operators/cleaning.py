"""The clean donations table: repeats removed, times typed, one name and category per charity.

The source writes one charity's name in several ways and files it under several
codes. Each charity takes the spelling and the code that most of its distinct
records carry, so that reports neither split nor mix charities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donata.functions.text import trimmed, trimmed_or_null
from donata.functions.timeparse import completion_time
from donata.operators.taxonomy import label_categories

# A charity is dealt out in parts, so that none holds more rows than this, nor more than this share of all rows.
ROWS_PER_TASK = 1_000_000
PARTS = 1000

CLEAN_COLUMNS = [
    "id", "charityName", "charityCategory", "majorGroup", "completedAt", "amount", "donorFirstName", "donorLastName",
]


def _by_charity(donations: DataFrame) -> DataFrame:
    """Distinct rows with their charity's ``key`` and ``part``; the rows that share both lie in one task.

    Rows without a charity have an empty key. As no key is NULL, joins filter none out, and
    all readers of these rows share one shuffle.
    """
    key = F.coalesce(F.lower(trimmed("charityName")), F.lit(""))
    keyed = donations.withColumn("key", key)
    most = donations.agg(F.least(F.lit(ROWS_PER_TASK), F.count("*") / PARTS).alias("most"))
    counts = keyed.groupBy("key").agg(F.count("*").alias("n")).join(F.broadcast(most))
    large = counts.where("n > most").select("key", F.ceil(F.col("n") / F.col("most")).cast("int").alias("parts"))
    # Equal rows get the same part, so each part can drop its own repeats.
    part = F.pmod(F.hash("id", "dateCompleted", "amount"), F.coalesce("parts", F.lit(1))).alias("part")
    dealt = keyed.join(F.broadcast(large), "key", "left").select(*donations.columns, part)
    # The key is as long as the name, so it is taken from the name again instead of being sent along.
    dealt = dealt.repartition(key, "part").withColumn("key", key)
    # The order in which repeats are found is the one in which charities are joined, so rows are sorted once.
    repeats = Window.partitionBy("key", "part", *donations.columns).orderBy("id")
    return dealt.withColumn("copy", F.row_number().over(repeats)).where("copy = 1")


def _tidied(donations: DataFrame) -> DataFrame:
    """Distinct rows with trimmed texts, the category's upper-case letter in ``code`` and the charity's ``key`` and ``part``."""
    letter = trimmed("charityCategory")
    return _by_charity(donations).select(
        "key",
        "part",
        "id",
        (F.col("amount") + 0.0).alias("amount"),  # -0.0 equals 0.0 and becomes it
        trimmed_or_null("charityName").alias("name"),
        F.when(letter.rlike(r"\A[A-Za-z]\z"), F.upper(letter)).alias("code"),
        completion_time("dateCompleted").alias("completedAt"),
        trimmed_or_null("donorFirstName").alias("donorFirstName"),
        trimmed_or_null("donorLastName").alias("donorLastName"),
    )


def charity_majorities(tidied: DataFrame) -> DataFrame:
    """Per charity ``key``, its ``last_part`` and the name and code of most of its rows; the smallest by code point wins a tie."""
    votes = tidied.groupBy("key", "name", "code").agg(F.count("*").alias("n"), F.max("part").alias("part"))
    ballots = F.array(
        F.struct(F.lit("name").alias("field"), F.col("name").alias("value")),
        F.struct(F.lit("code").alias("field"), F.col("code").alias("value")),
    )
    counted = votes.select("key", "n", "part", F.inline(ballots)).where("value is not null")
    counted = counted.groupBy("key", "field", "value").agg(F.sum("n").alias("n"), F.max("part").alias("part"))
    first = F.struct(-F.col("n"), "value")
    winner = lambda field: F.min(F.when(F.col("field") == field, first))["value"]
    return counted.groupBy("key").agg(
        F.max("part").alias("last_part"),
        winner("name").alias("charityName"),
        winner("code").alias("charityCategory"),
    )


def clean_donations(donations: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One clean row per distinct row of ``donations``, with the columns of ``CLEAN_COLUMNS``.

    Rows that become equal only by cleaning all stay. Ids and amounts stay as they are.
    Texts lose outer white space, and are NULL if nothing is left. Categories are one
    upper-case letter or NULL; rows without a charity name keep their own.
    """
    tidied = _tidied(donations)
    charities = charity_majorities(tidied)
    copies = charities.withColumn("part", F.explode(F.sequence(F.lit(0), "last_part")))
    joined = tidied.join(copies, ["key", "part"], "left")
    code = F.when(F.col("key") == "", F.col("code")).otherwise(F.col("charityCategory"))
    return label_categories(joined.withColumn("charityCategory", code), taxonomy).select(*CLEAN_COLUMNS)
