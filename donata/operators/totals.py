"""Grouped counts and money totals.

Every report here is one ``groupBy().agg()``: Spark plans it as a partial
aggregate inside each scan task, one shuffle of at most one row per key and
task, and a final aggregate. The partial step is what makes a hot key - one
charity or category holding a large share of all rows - cheap: it never moves
more than one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donata.functions.money import count_and_amount, from_minor_units, minor_units, money_sum
from donata.functions.text import trimmed_or_null
from donata.functions.timeparse import completion_time, with_completion_time


def add_date_hour(df: DataFrame, time_col: str = "dateCompleted") -> DataFrame:
    """Append ``hour`` (0-23) and then ``date`` parsed from ``time_col``.

    All rows and columns are kept; rows without a valid time get NULLs. The
    text is parsed once and both columns derive from the parsed value, in one
    projection, so a time column that is itself named ``hour`` is read before
    it is replaced.
    """
    ts = "__completion_ts"
    return (
        df.withColumn(ts, completion_time(time_col))
        .withColumns({"hour": F.hour(F.col(ts)), "date": F.to_date(F.col(ts))})
        .drop(ts)
    )


def group_totals(
    df: DataFrame,
    keys: list[str],
    id_col: str = "id",
    amount_col: str = "amount",
    scale: int | None = 2,
) -> DataFrame:
    """``count`` of non-NULL ids and exact ``amount`` total per group.

    NULL keys form their own group; repeated rows count each time.
    """
    return df.groupBy(*keys).agg(*count_and_amount(id_col, amount_col, scale))


def order_chronological(df: DataFrame, keys: tuple[str, ...] = ("date", "hour")) -> DataFrame:
    """Ascending order on the time keys, NULLs first."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])


def order_by_amount_desc(df: DataFrame, tie_key: str) -> DataFrame:
    """Largest ``amount`` first, NULL amounts last, ties by ``tie_key`` ascending."""
    return df.orderBy(F.desc_nulls_last("amount"), F.asc_nulls_first(tie_key))


def hourly_totals(
    df: DataFrame, time_col: str = "dateCompleted", ordered: bool = True
) -> DataFrame:
    """Count and amount per (date, hour) of completion, in time order.

    Hours without donations get no row; rows without a valid time form the
    (NULL, NULL) group, which sorts first.
    """
    out = group_totals(add_date_hour(df, time_col), ["date", "hour"]).select(
        "date", "hour", "count", "amount"
    )
    return order_chronological(out) if ordered else out


def hourly_totals_for_category(
    df: DataFrame,
    category: str,
    category_col: str = "charityCategory",
    time_col: str = "dateCompleted",
) -> DataFrame:
    """Hourly totals of the rows whose category equals ``category`` exactly.

    The equality filter sits below the parsing and the aggregate, so on a
    stored category column it reaches the Parquet scan as a pushed filter.
    """
    return hourly_totals(df.where(F.col(category_col) == F.lit(category)), time_col)


def category_totals(df: DataFrame, category_col: str = "charityCategory") -> DataFrame:
    """Count and amount per category as stored, largest amount first."""
    out = group_totals(df, [category_col])
    return order_by_amount_desc(out, category_col)


def charity_totals(df: DataFrame, name_col: str = "charityName") -> DataFrame:
    """Count and amount per charity name as stored, largest amount first."""
    return order_by_amount_desc(group_totals(df, [name_col]), name_col)


def daily_totals(df: DataFrame, time_col: str = "dateCompleted") -> DataFrame:
    """Count and amount per completion date; rows without a time form date NULL."""
    dated = df.withColumn("date", F.to_date(completion_time(time_col)))
    return group_totals(dated, ["date"])


def hourly_totals_by(
    df: DataFrame, key: str, time_col: str = "dateCompleted"
) -> DataFrame:
    """Hourly totals for every value of ``key`` at once: (key, date, hour)."""
    out = group_totals(add_date_hour(df, time_col), [key, "date", "hour"])
    return out.select(key, "date", "hour", "count", "amount")


def hour_of_day_profile(df: DataFrame, time_col: str = "dateCompleted") -> DataFrame:
    """Count, amount and mean amount per hour of day over all dates."""
    hourly = df.withColumn("hour", F.hour(completion_time(time_col)))
    return hourly.groupBy("hour").agg(
        F.count("id").alias("count"),
        from_minor_units(F.sum(minor_units("amount"))).alias("amount"),
        (F.sum(minor_units("amount")) / F.count(minor_units("amount")) / F.lit(100.0)).alias(
            "avg_amount"
        ),
    )


def weekday_hour_totals(df: DataFrame, time_col: str = "dateCompleted") -> DataFrame:
    """Count and amount per ISO weekday (1 Monday .. 7 Sunday) and hour of day."""
    ts = completion_time(time_col)
    keyed = df.withColumn("__ts", ts).withColumns(
        {"weekday": F.weekday(F.col("__ts")) + 1, "hour": F.hour(F.col("__ts"))}
    )
    return group_totals(keyed, ["weekday", "hour"])


def monthly_category_totals(
    df: DataFrame, time_col: str = "dateCompleted", category_col: str = "charityCategory"
) -> DataFrame:
    """Count and amount per calendar month ('yyyy-MM') and category."""
    keyed = df.withColumn("month", F.date_format(completion_time(time_col), "yyyy-MM"))
    return group_totals(keyed, ["month", category_col])


def amount_bands(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Rows and money per amount band.

    Bands: negative (< 0), zero, under_10, 10_to_50, 50_to_100, 100_to_500,
    500_to_1000, 1000_plus, missing (NULL). Every row counts, NULL ids and
    repeats included.
    """
    a = F.col(amount_col)
    band = (
        F.when(a.isNull(), "missing")
        .when(a < 0, "negative")
        .when(a == 0, "zero")
        .when(a < 10, "under_10")
        .when(a < 50, "10_to_50")
        .when(a < 100, "50_to_100")
        .when(a < 500, "100_to_500")
        .when(a < 1000, "500_to_1000")
        .otherwise("1000_plus")
    )
    return (
        df.withColumn("band", band)
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("rows"), money_sum(amount_col).alias("amount"))
    )


def grand_totals(df: DataFrame) -> DataFrame:
    """One row: ``count`` of non-NULL ids and ``amount`` total over all rows."""
    return df.agg(*count_and_amount())


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows, whatever they hold."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def donor_totals(
    df: DataFrame,
    donor_cols: tuple[str, str] = ("donorFirstName", "donorLastName"),
    name_col: str = "charityName",
) -> DataFrame:
    """Per donor (first, last as stored; NULL equals NULL): count, amount, charities.

    Totals are first taken per (donor, charity), which also makes the
    charities distinct, then summed per donor: two partial aggregates, no
    distinct-aggregate expansion.
    """
    first, last = donor_cols
    per_charity = df.groupBy(first, last, name_col).agg(
        F.count("id").alias("n"), F.sum(minor_units("amount")).alias("cents")
    )
    return per_charity.groupBy(first, last).agg(
        F.sum("n").alias("count"),
        from_minor_units(F.sum("cents")).alias("amount"),
        F.count(name_col).alias("charities"),
    )


def repeat_donors(
    df: DataFrame,
    time_col: str = "dateCompleted",
    donor_cols: tuple[str, str] = ("donorFirstName", "donorLastName"),
) -> DataFrame:
    """Donors (both names non-NULL) giving on two or more dates, with first and last date."""
    first, last = donor_cols
    days = (
        with_completion_time(df.where(F.col(first).isNotNull() & F.col(last).isNotNull()), time_col)
        .select(first, last, F.to_date("__ts").alias("date"))
        .distinct()
        .where(F.col("date").isNotNull())
    )
    return (
        days.groupBy(first, last)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .where(F.col("days") >= 2)
    )


def charity_payouts(donations: DataFrame) -> DataFrame:
    """Each charity's account by calendar month: what comes in, the debt carried in, and what is paid out.

    Refunds are negative amounts. A month that ends below zero pays nothing and leaves its
    debt to the charity's next month with rows. Exact repeats count once; rows without a
    time, an amount or a charity are left out. Names differ by neither case nor outer white
    space. The debt after a month is how far the running total lies below its highest
    point so far, or below zero, so one ordered pass over the months settles all of them.
    """
    named = donations.distinct().withColumn("charity", F.lower(trimmed_or_null("charityName")))
    timed = with_completion_time(named.where("charity is not null and amount is not null")).where("__ts is not null")
    months = timed.groupBy("charity", F.trunc("__ts", "month").alias("month")).agg(F.rint(F.sum(minor_units("amount"))).alias("net"))
    by_month = Window.partitionBy("charity").orderBy("month")
    totals = months.withColumn("total", F.sum("net").over(by_month))
    debts = totals.withColumn("debt", F.col("total") - F.greatest(F.lit(0.0), F.max("total").over(by_month)))
    carried = F.coalesce(F.lag("debt").over(by_month), F.lit(0.0))
    settled = debts.withColumn("carried_in", carried).withColumn("payout", F.greatest(F.lit(0.0), F.col("net") + F.col("carried_in")))
    return settled.select("charity", "month", *[from_minor_units(c).alias(c) for c in ("net", "carried_in", "payout")])
