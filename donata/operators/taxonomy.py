"""The charity category taxonomy: one upper-case letter per category, ten major groups.

The lookup is joined by exact letter, each of which the taxonomy holds once. Reports
total the donations by category first and label the totals, so the join sees few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donata.functions.money import count_and_amount, from_minor_units, minor_units
from donata.operators.totals import add_date_hour, order_by_amount_desc

# Column names of the major groups in the side-by-side hourly pivot, by major group.
MAJOR_GROUP_COLUMNS: list[tuple[str, str]] = [
    ("Arts, Culture, and Humanities", "arts"),
    ("Education", "education"),
    ("Environment and Animals", "environment"),
    ("Health", "health"),
    ("Human Services", "human_services"),
    ("International, Foreign Affairs", "international"),
    ("Public, Societal Benefit", "public_benefit"),
    ("Religion Related", "religion"),
    ("Mutual/Membership Benefit", "mutual_benefit"),
    ("Unknown, Unclassified", "unknown"),
]


def taxonomy_lookup(taxonomy: DataFrame) -> DataFrame:
    """The taxonomy as ``(__letter, majorGroup)``."""
    return taxonomy.select(
        F.col("letter").alias("__letter"), F.col("major_group").alias("majorGroup")
    )


def label_categories(
    df: DataFrame, taxonomy: DataFrame, category_col: str = "charityCategory"
) -> DataFrame:
    """Append ``majorGroup`` for each row's category (NULL unless an exact letter)."""
    lookup = taxonomy_lookup(taxonomy)
    return df.join(lookup, F.col(category_col) == F.col("__letter"), "left").drop("__letter")


def labeled_category_totals(
    df: DataFrame, taxonomy: DataFrame, category_col: str = "charityCategory"
) -> DataFrame:
    """Category totals with each category's major group, largest amount first.

    Totals are computed first and labelled afterwards, so the lookup joins
    one row per category instead of one per donation.
    """
    totals = df.groupBy(category_col).agg(*count_and_amount())
    labeled = label_categories(totals, taxonomy, category_col).select(
        category_col, "majorGroup", "count", "amount"
    )
    return order_by_amount_desc(labeled, category_col)


def major_group_totals(
    df: DataFrame, taxonomy: DataFrame, category_col: str = "charityCategory"
) -> DataFrame:
    """Count, amount and share of all money per major group (NULL: unlabelled)."""
    by_category = df.groupBy(category_col).agg(
        F.count("id").alias("count"), F.sum(minor_units("amount")).alias("cents")
    )
    labeled = label_categories(by_category, taxonomy, category_col)
    groups = labeled.groupBy("majorGroup").agg(
        F.sum("count").alias("count"), F.sum("cents").alias("cents")
    )
    # The grand total comes from the (at most a few dozen) group rows, not another scan.
    everything = F.sum("cents").over(Window.partitionBy())
    out = groups.select(
        "majorGroup",
        "count",
        (F.col("cents") / 100.0).alias("amount"),
        F.try_divide(F.col("cents"), F.nullif(everything, F.lit(0))).alias("share"),
    )
    return out.orderBy(F.desc_nulls_last("amount"), F.asc_nulls_first("majorGroup"))


def _labeled_hours(
    df: DataFrame, taxonomy: DataFrame, category_col: str, time_col: str
) -> DataFrame:
    """``count`` and ``cents`` per date, hour and category, with the category's major group."""
    totals = add_date_hour(df, time_col).groupBy("date", "hour", category_col).agg(
        F.count("id").alias("count"), F.sum(minor_units("amount")).alias("cents")
    )
    return label_categories(totals, taxonomy, category_col)


def hourly_totals_by_major_group(
    df: DataFrame,
    taxonomy: DataFrame,
    category_col: str = "charityCategory",
    time_col: str = "dateCompleted",
) -> DataFrame:
    """Count and money per major group (NULL: unlabelled) and completion (date, hour)."""
    return (
        _labeled_hours(df, taxonomy, category_col, time_col)
        .groupBy("majorGroup", "date", "hour")
        .agg(F.sum("count").alias("count"), from_minor_units(F.sum("cents")).alias("amount"))
    )


def hourly_major_group_pivot(
    df: DataFrame,
    taxonomy: DataFrame,
    category_col: str = "charityCategory",
    time_col: str = "dateCompleted",
) -> DataFrame:
    """One row per completion (date, hour) with the money of each major group side by side.

    Columns follow ``MAJOR_GROUP_COLUMNS``, plus ``unlabeled`` for categories
    that are not an exact taxonomy letter. A column is NULL when no amount
    falls in it. The pivot values are fixed, so it is one aggregate with one
    conditional sum per column rather than a pivot that first scans for values.
    """
    labeled = _labeled_hours(df, taxonomy, category_col, time_col)
    cents = F.col("cents")
    sums = [
        (F.sum(F.when(F.col("majorGroup") == F.lit(group), cents)) / 100.0).alias(name)
        for group, name in MAJOR_GROUP_COLUMNS
    ]
    sums.append((F.sum(F.when(F.col("majorGroup").isNull(), cents)) / 100.0).alias("unlabeled"))
    return labeled.groupBy("date", "hour").agg(*sums)
