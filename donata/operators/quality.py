"""Data-quality checks on the donations table.

Each check is a grouped aggregate, usually two stacked ones: the first level
collapses exact repeats with map-side partial aggregation, so a key that holds
a large share of the rows (a hot charity, a double-loaded batch) moves at most
one row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donata.functions.timeparse import completion_time
from donata.sources.tables import DONATIONS_SCHEMA

RECORD_COLUMNS = [f.name for f in DONATIONS_SCHEMA.fields]

# Leading and trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def distinct_donations(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all seven columns (NULL equals NULL)."""
    return df.select(*RECORD_COLUMNS).dropDuplicates()


def duplicate_ids(df: DataFrame) -> DataFrame:
    """Non-NULL ids carried by two or more rows, with rows and distinct versions."""
    versions = df.where(F.col("id").isNotNull()).groupBy(*RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy("id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def charity_category_conflicts(
    df: DataFrame, name_col: str = "charityName", category_col: str = "charityCategory"
) -> DataFrame:
    """Charities recorded under two or more distinct category codes."""
    pairs = (
        df.where(F.col(name_col).isNotNull() & F.col(category_col).isNotNull())
        .groupBy(name_col, category_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy(name_col)
        .agg(
            F.array_sort(F.collect_list(category_col)).alias("categories"),
            F.sum("n").alias("rows"),
        )
        .where(F.size("categories") >= 2)
    )


def normalize_name(col: str) -> F.Column:
    """Name without surrounding white space, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(F.col(col), _EDGE_SPACE, ""))


def charity_name_variants(df: DataFrame, name_col: str = "charityName") -> DataFrame:
    """Normalised names that are stored under two or more spellings."""
    spellings = (
        df.where(F.col(name_col).isNotNull())
        .groupBy(name_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalized_name", normalize_name(name_col))
    )
    return (
        spellings.groupBy("normalized_name")
        .agg(
            F.array_sort(F.collect_list(name_col)).alias("spellings"),
            F.sum("n").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def unparseable_times(df: DataFrame, time_col: str = "dateCompleted") -> DataFrame:
    """Each stored time text (NULL included) that gives no valid time, with its rows.

    Texts are counted first and parsed afterwards, so each distinct text is
    parsed once however often it repeats.
    """
    texts = df.groupBy(time_col).agg(F.count(F.lit(1)).alias("rows"))
    return texts.where(completion_time(time_col).isNull())


def validate_donations(df: DataFrame) -> DataFrame:
    """Rows failing each validity rule; always seven rows, one per rule.

    id_null, id_repeated (non-NULL id on more than one row; every such row
    counts), time_invalid, amount_null, amount_negative, category_invalid (not
    exactly one upper-case letter A-Z), charity_missing (NULL or blank name).
    The six per-row rules are one global aggregate (no shuffle of rows); only
    the repeat rule groups by id, and it shuffles just (id, count) pairs.
    """
    flags = {
        "id_null": F.col("id").isNull(),
        "time_invalid": completion_time("dateCompleted").isNull(),
        "amount_null": F.col("amount").isNull(),
        "amount_negative": F.col("amount") < 0,
        "category_invalid": ~F.coalesce(F.col("charityCategory").rlike(r"\A[A-Z]\z"), F.lit(False)),
        "charity_missing": F.coalesce(
            F.regexp_replace(F.col("charityName"), _EDGE_SPACE, "") == "", F.lit(True)
        ),
    }
    repeated = (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.coalesce(F.sum("n"), F.lit(0)))
        .scalar()
    )
    counts = df.agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in flags.items()]
    ).withColumn("id_repeated", repeated)
    order = [
        "id_null",
        "id_repeated",
        "time_invalid",
        "amount_null",
        "amount_negative",
        "category_invalid",
        "charity_missing",
    ]
    rows = F.array(
        *[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("failing"))
            for r in order
        ]
    )
    return counts.select(F.inline(rows))
