"""The end-to-end batch job: landed JSON Lines in, the donation reports out.

Steps, in order:

1. read the JSON Lines objects named by bucket and object-key prefix from the
   landing log, keeping the valid records (strict JSON, typed fields);
2. write those records once as Parquet - every later step reads that table,
   so the raw text is parsed once however many reports follow;
3. profile every record column;
4. register the records as the session view ``donations``;
5. select one charity's rows through SQL on that view;
6. hourly totals by date and hour;
7. hourly totals for one category, selected through SQL on the view;
8. category totals, largest amount first.

Every report is written under the output folder; the category totals are
returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.operators.profile import profile_columns
from donata.operators.totals import category_totals, hourly_totals, order_by_amount_desc
from donata.plans.storage import CATEGORY_TOTALS_SCHEMA
from donata.sources.json_lines import valid_records
from donata.sources.tables import read_donations
from donata.sources.views import register_view, select_by_value


def select_objects(
    lines: DataFrame, buckets: list[str] | None = None, key_prefix: str | None = None
) -> DataFrame:
    """Lines of the objects in ``buckets`` whose key starts with ``key_prefix``.

    ``None`` means every bucket, or every key. Both are plain column filters,
    pushed into the scan of the landing log.
    """
    if buckets is not None:
        lines = lines.where(F.col("bucket").isin(*buckets))
    if key_prefix is not None:
        lines = lines.where(F.col("object_key").startswith(key_prefix))
    return lines


def run_donation_report(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    charity: str = "Lantern Harbor Relief",
    category: str = "B",
    buckets: list[str] | None = None,
    key_prefix: str | None = None,
) -> DataFrame:
    """Run the whole job, writing each report under ``output_dir``; return category totals."""
    records_path = f"{output_dir}/records"
    valid_records(select_objects(lines, buckets, key_prefix)).write.mode("overwrite").parquet(
        records_path
    )
    donations = read_donations(spark, records_path)

    profile_columns(donations).write.mode("overwrite").parquet(f"{output_dir}/profile")
    register_view(donations, "donations")
    select_by_value(spark, "donations", "charityName", charity).write.mode("overwrite").parquet(
        f"{output_dir}/charity_rows"
    )
    hourly_totals(donations, ordered=False).write.mode("overwrite").parquet(
        f"{output_dir}/hourly_totals"
    )
    in_category = select_by_value(spark, "donations", "charityCategory", category)
    hourly_totals(in_category, ordered=False).write.mode("overwrite").parquet(
        f"{output_dir}/hourly_totals_for_category"
    )
    category_totals(donations).write.mode("overwrite").parquet(f"{output_dir}/category_totals")
    stored = spark.read.schema(CATEGORY_TOTALS_SCHEMA).parquet(f"{output_dir}/category_totals")
    return order_by_amount_desc(stored, "charityCategory")
