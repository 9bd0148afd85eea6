"""Rankings, leaders and top-k reports.

Top-k per group uses ``row_number() <= k``: Spark rewrites that filter into a
per-task group limit ahead of the shuffle, so each task sends at most k rows
per group however many members the group has. Global top-k uses a
``limit`` after ``orderBy``, which runs as a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donata.functions.money import count_and_amount, minor_units
from donata.functions.timeparse import completion_time, with_completion_time
from donata.operators.taxonomy import label_categories
from donata.sources.tables import DONATIONS_SCHEMA

RECORD_COLUMNS = [f.name for f in DONATIONS_SCHEMA.fields]


def top_charities_per_category(
    df: DataFrame,
    k: int = 5,
    name_col: str = "charityName",
    category_col: str = "charityCategory",
) -> DataFrame:
    """The ``k`` charities with the most money in each category, ranked 1..k.

    Order: amount descending with NULL last, ties by name (code point order).
    """
    totals = (
        df.where(F.col(name_col).isNotNull())
        .groupBy(category_col, name_col)
        .agg(*count_and_amount())
    )
    w = Window.partitionBy(category_col).orderBy(
        F.desc_nulls_last("amount"), F.asc(name_col)
    )
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(category_col, "rank", name_col, "count", "amount")
    )


def category_daily_rank(
    df: DataFrame, time_col: str = "dateCompleted", category_col: str = "charityCategory"
) -> DataFrame:
    """Per date, each category's rank by money (equal amounts share a rank).

    Groups with a NULL amount rank after all others and share one rank.
    """
    daily = (
        df.withColumn("date", F.to_date(completion_time(time_col)))
        .groupBy("date", category_col)
        .agg(*count_and_amount())
    )
    w = Window.partitionBy("date").orderBy(F.desc_nulls_last("amount"))
    return daily.select("date", category_col, "amount", F.rank().over(w).alias("rank"))


def leading_category_per_day(
    df: DataFrame, time_col: str = "dateCompleted", category_col: str = "charityCategory"
) -> DataFrame:
    """Per date, the category with the most money and its share of that date's money.

    Candidates are non-NULL categories with a non-NULL amount; ties go to the
    smaller category text. The share's denominator is all money of the date,
    whatever the category.
    """
    daily = (
        with_completion_time(df, time_col)
        .groupBy(F.to_date("__ts").alias("date"), category_col)
        .agg(F.count("id").alias("count"), F.sum(minor_units("amount")).alias("cents"))
        .where(F.col("date").isNotNull())
    )
    per_date = Window.partitionBy("date")
    ranked = daily.withColumn("day_cents", F.sum("cents").over(per_date)).where(
        F.col(category_col).isNotNull() & F.col("cents").isNotNull()
    )
    w = per_date.orderBy(F.desc("cents"), F.asc(category_col))
    return (
        ranked.withColumn("__pos", F.row_number().over(w))
        .where(F.col("__pos") == 1)
        .select(
            "date",
            category_col,
            "count",
            (F.col("cents") / 100.0).alias("amount"),
            F.try_divide(F.col("cents"), F.nullif(F.col("day_cents"), F.lit(0))).alias("share"),
        )
    )


def leading_category(
    df: DataFrame, taxonomy: DataFrame, category_col: str = "charityCategory"
) -> DataFrame:
    """The category with the most money, its major group and share of all money.

    Ranks category letters as stored (not major groups). Ties go to the
    smaller category text; groups with a NULL amount rank last.
    """
    # One row per category value: the grand total is a window over those rows,
    # so the table is scanned and aggregated once.
    totals = df.groupBy(category_col).agg(
        F.count("id").alias("count"), F.sum(minor_units("amount")).alias("cents")
    ).withColumn("__all", F.sum("cents").over(Window.partitionBy()))
    everything = F.col("__all")
    leader = totals.orderBy(F.desc_nulls_last("cents"), F.asc_nulls_first(category_col)).limit(1)
    return label_categories(leader, taxonomy, category_col).select(
        category_col,
        "majorGroup",
        "count",
        (F.col("cents") / 100.0).alias("amount"),
        F.try_divide(F.col("cents"), F.nullif(everything, F.lit(0))).alias("share"),
    )


def category_shares(df: DataFrame, category_col: str = "charityCategory") -> DataFrame:
    """Each category's count and amount with its share of all ids and all money."""
    totals = df.groupBy(category_col).agg(
        F.count("id").alias("count"), F.sum(minor_units("amount")).alias("cents")
    )
    # Grand totals are windows over the category rows: one scan, one aggregation.
    everything = Window.partitionBy()
    all_ids = F.sum("count").over(everything)
    all_cents = F.sum("cents").over(everything)
    return totals.select(
        category_col,
        "count",
        (F.col("cents") / 100.0).alias("amount"),
        F.try_divide(F.col("cents"), F.nullif(all_cents, F.lit(0))).alias("amount_share"),
        F.try_divide(F.col("count"), F.nullif(all_ids, F.lit(0))).alias("count_share"),
    )


def largest_donations(df: DataFrame, k: int = 100, amount_col: str = "amount") -> DataFrame:
    """Rows whose amount ranks in the top ``k`` (rank = 1 + rows strictly larger).

    Ties at the boundary are all kept. The k-th largest amount is found with
    a distributed take-ordered (each task keeps its own top k); the rows at or
    above it are then ranked against the at most k distinct amounts that
    qualify, a lookup small enough to broadcast.
    """
    present = df.where(F.col(amount_col).isNotNull())
    top = present.select(amount_col).orderBy(F.desc(amount_col)).limit(k)
    threshold = top.select(F.min(amount_col)).scalar()
    kept = present.where(F.col(amount_col) >= threshold)
    per_amount = kept.groupBy(amount_col).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.desc(amount_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_amount.select(
        F.col(amount_col).alias("__amount"),
        (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    return kept.join(F.broadcast(ranks), F.col(amount_col) == F.col("__amount")).select(
        *RECORD_COLUMNS, "rank"
    )
