"""Approximate and exact distribution statistics.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
sketch per group, merged map-side, so memory per group is constant however
large the group. Quantiles use Spark's Greenwald-Khanna summary
(``percentile_approx``), also mergeable and bounded per group. The exact
median never gathers a group's values: it counts rows per distinct amount and
walks those counts in order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donata.functions.timeparse import completion_time

# Size of the distinct-count sketches: 2**14 registers give a standard error of
# about 1%. A sketch starts small and grows with its group.
DISTINCT_BITS = 14


def _distinct(value: Column | str) -> Column:
    """Estimated number of distinct non-NULL values, as a double."""
    sketch = F.hll_sketch_agg(value, DISTINCT_BITS)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_charities_per_category(
    df: DataFrame, name_col: str = "charityName", category_col: str = "charityCategory"
) -> DataFrame:
    """Estimated number of distinct non-NULL charity names per category."""
    return df.groupBy(category_col).agg(
        _distinct(name_col).alias("charities")
    )


def approx_distinct_donors_hourly(
    df: DataFrame,
    time_col: str = "dateCompleted",
    donor_cols: tuple[str, str] = ("donorFirstName", "donorLastName"),
) -> DataFrame:
    """Estimated number of distinct donors (first, last) per completion (date, hour).

    A donor with either name NULL is not counted. The pair is hashed to one
    64-bit value (each column seeds the next, so ('ab', 'c') and ('a', 'bc')
    differ) before it enters the sketch.
    """
    first, last = donor_cols
    ts = completion_time(time_col)
    donor = F.when(
        F.col(first).isNotNull() & F.col(last).isNotNull(), F.xxhash64(first, last)
    )
    return (
        df.withColumn("__ts", ts)
        .groupBy(F.to_date("__ts").alias("date"), F.hour("__ts").alias("hour"))
        .agg(_distinct(donor).alias("donors"))
    )


def approx_amount_quantiles_by_category(
    df: DataFrame, amount_col: str = "amount", category_col: str = "charityCategory"
) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of amounts per category."""
    q = F.percentile_approx(amount_col, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        df.where(F.col(amount_col).isNotNull())
        .groupBy(category_col)
        .agg(F.count(amount_col).alias("n"), q.alias("__q"))
        .select(
            category_col,
            "n",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def heavy_hitter_charities(
    df: DataFrame, share: float = 0.01, name_col: str = "charityName"
) -> DataFrame:
    """Charities holding at least ``share`` of all rows, with their row counts.

    Counts are exact: a grouped count is one partial aggregate per task, so
    it costs no more than a sketch and has no error to bound. The threshold
    is compared in decimal arithmetic, so a charity holding exactly the given
    share is kept (in doubles 0.01 * 700 exceeds 7).
    """
    total = df.select(F.count(F.lit(1)).cast("decimal(20,0)")).scalar()
    threshold = F.lit(Decimal(str(share))) * total
    return (
        df.where(F.col(name_col).isNotNull())
        .groupBy(name_col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows").cast("decimal(20,0)") >= threshold)
    )


def _value_bucket(amount: F.Column) -> F.Column:
    """A coarse bucket number that never decreases as the amount grows.

    Buckets are about 1% of the magnitude wide (64 per doubling of |amount| + 1),
    so any amount lands in one of at most ~131,000 buckets.
    """
    magnitude = F.floor(F.log2(F.abs(amount) + 1) * 64)
    return F.signum(amount).cast("long") * magnitude


def median_amount_by_category(
    df: DataFrame, amount_col: str = "amount", category_col: str = "charityCategory"
) -> DataFrame:
    """Exact median amount per category (mean of the two middle values when n is even).

    Rows are counted per distinct (category, amount). Those counts are folded
    into a coarse histogram of value buckets whose order follows the amounts;
    running counts over at most ~131,000 buckets per category locate the one
    or two buckets holding the middle positions, and only the distinct amounts
    inside them are ordered to pick the exact middle values. No step orders
    all of a category's values, however many rows or distinct amounts a
    category holds.
    """
    cat = category_col
    counts = (
        df.where(F.col(amount_col).isNotNull())
        .groupBy(cat, amount_col)
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("b", _value_bucket(F.col(amount_col)))
    )
    hist = counts.groupBy(cat, "b").agg(F.sum("c").alias("bc"))
    group = Window.partitionBy(cat)
    running = group.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hist.withColumns(
        {"hi": F.sum("bc").over(running), "n": F.sum("bc").over(group)}
    ).withColumns(
        {
            "before": F.col("hi") - F.col("bc"),
            "k1": F.floor((F.col("n") + 1) / 2),
            "k2": F.floor(F.col("n") / 2) + 1,
        }
    )
    holds_k1 = (F.col("before") < F.col("k1")) & (F.col("k1") <= F.col("hi"))
    holds_k2 = (F.col("before") < F.col("k2")) & (F.col("k2") <= F.col("hi"))
    targets = placed.where(holds_k1 | holds_k2).select(
        F.col(cat).alias("__cat"), F.col("b").alias("__b"), "before", "n", "k1", "k2"
    )
    inside = counts.join(
        targets, F.col(cat).eqNullSafe(F.col("__cat")) & (F.col("b") == F.col("__b"))
    )
    # The one or two target buckets are adjacent in position order, so one walk
    # per category over (bucket, amount), starting after the first target
    # bucket's predecessors, numbers their rows; the final aggregate reuses
    # the window's partitioning.
    by_cat = Window.partitionBy(cat)
    ordered = by_cat.orderBy("b", amount_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    walked = inside.withColumn(
        "hi", F.min("before").over(by_cat) + F.sum("c").over(ordered)
    ).withColumn("lo", F.col("hi") - F.col("c") + 1)
    covers_k1 = (F.col("lo") <= F.col("k1")) & (F.col("k1") <= F.col("hi"))
    covers_k2 = (F.col("lo") <= F.col("k2")) & (F.col("k2") <= F.col("hi"))
    return (
        walked.where(covers_k1 | covers_k2)
        .groupBy(cat)
        .agg(
            F.first("n").alias("n"),
            (
                (
                    F.sum(F.when(covers_k1, F.col(amount_col)))
                    + F.sum(F.when(covers_k2, F.col(amount_col)))
                )
                / 2.0
            ).alias("median"),
        )
    )
