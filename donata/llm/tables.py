"""Small helpers that the operators share: extra columns and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from donata.plans.workspace import fresh_dir


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the cluster's shared work folder and read back.

    It cuts the lineage where a result is read more than once, and survives lost
    executors. The files stay until the folder's owner expires them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **used) -> DataFrame:
    """Each row as one struct named ``row``, beside the columns that an operator works on.

    However the table names its columns, they can't clash with the operator's.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in used.items()])


def extended(schema: StructType, **new: str | DataType) -> StructType:
    """A copy of the schema with further columns; ``schema`` itself stays as it is."""
    out = StructType(list(schema.fields))
    for name, kind in new.items():
        out = out.add(name, kind)
    return out


def unpacked(df: DataFrame, *new: str) -> DataFrame:
    """The original columns of ``packed`` rows and the ``new`` ones, which replace originals of the same name."""
    taken = {n.lower() for n in new}
    old = [F.col("row").getField(c).alias(c) for c in df.schema["row"].dataType.names if c.lower() not in taken]
    return df.select(*old, *new)
