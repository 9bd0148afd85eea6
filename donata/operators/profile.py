"""Column profile: count, mean, sample standard deviation, minimum and maximum.

All statistics of all columns come from one global aggregate - one scan, a
partial aggregate per task and a one-row final merge - and the row is then
turned into one row per column. Unlike ``DataFrame.describe`` the statistics
stay typed and text columns report their text minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: column_name, count, mean, stddev, min/max as numbers or text.

    Numeric columns fill mean, stddev (n-1), min_num and max_num; text columns
    fill min_text and max_text by code-point order. stddev is NULL with fewer
    than two values; every statistic but count is NULL with none.
    """
    aggs = []
    rows = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        numeric = isinstance(field.dataType, _NUMERIC)
        aggs.append(F.count(c).alias(f"c{i}"))
        if numeric:
            aggs += [
                F.avg(c).cast("double").alias(f"m{i}"),
                F.stddev_samp(c).cast("double").alias(f"s{i}"),
                F.min(c).cast("double").alias(f"lo{i}"),
                F.max(c).cast("double").alias(f"hi{i}"),
            ]
        else:
            text = c.cast("string")
            aggs += [F.min(text).alias(f"lo{i}"), F.max(text).alias(f"hi{i}")]
        null_num = F.lit(None).cast("double")
        null_text = F.lit(None).cast("string")
        rows.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                (F.col(f"m{i}") if numeric else null_num).alias("mean"),
                (F.col(f"s{i}") if numeric else null_num).alias("stddev"),
                (F.col(f"lo{i}") if numeric else null_num).alias("min_num"),
                (F.col(f"hi{i}") if numeric else null_num).alias("max_num"),
                (null_text if numeric else F.col(f"lo{i}")).alias("min_text"),
                (null_text if numeric else F.col(f"hi{i}")).alias("max_text"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
