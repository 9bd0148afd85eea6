"""Session views and SQL selection.

A view only names a logical plan: registering stores no data, and a query on
the view is optimised together with whatever the caller chains after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_view(df: DataFrame, name: str = "donations") -> DataFrame:
    """Name ``df`` as a session view (replacing an earlier one) and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def select_by_value(
    spark: SparkSession, view: str, column: str, value: str
) -> DataFrame:
    """``SELECT *`` rows of a view whose ``column`` equals ``value`` exactly.

    The value is a bound parameter, never spliced into the SQL text; the
    equality is case- and space-sensitive and NULL never matches.
    """
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:view) WHERE IDENTIFIER(:col) = :value",
        args={"view": view, "col": column, "value": value},
    )
