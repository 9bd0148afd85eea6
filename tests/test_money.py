import math

from donata.functions.money import money_sum
from pyspark.sql import functions as F


def test_cents_sum_is_exact_and_null_aware(spark):
    rows = [("a", 0.10), ("a", 0.20), ("b", None), ("c", -5.25), ("c", 5.25)]
    df = spark.createDataFrame(rows, "k string, amount double")
    got = dict(df.groupBy("k").agg(money_sum("amount").alias("s")).collect())
    assert got == {"a": 0.3, "b": None, "c": 0.0}


def test_large_and_fine_amounts_stay_in_the_sum(spark):
    groups = {"big": [1e17, 5.0], "fine": [0.004, 0.004], "many": [9e16] * 3, "endless": [float("inf"), 1.5]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, amount double")
    got = dict(df.groupBy("k").agg(money_sum("amount").alias("s")).collect())
    assert got == {"big": 1e17 + 5.0, "fine": 0.008, "many": 2.7e17, "endless": float("inf")}


def test_a_total_with_an_undefined_amount_is_undefined(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "amount double")
    assert math.isnan(df.agg(money_sum("amount")).first()[0])


def test_total_is_independent_of_partitioning(spark):
    df = spark.range(0, 20000).select((F.col("id") % 997 / 100.0 + 0.01).alias("amount"))
    one = df.coalesce(1).agg(money_sum("amount")).first()[0]
    many = df.repartition(13).agg(money_sum("amount")).first()[0]
    assert one == many
