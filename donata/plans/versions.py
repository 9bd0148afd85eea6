"""Tables stored as whole versions, of which the newest finished one counts.

A job that changes a stored table must not leave it half changed when it fails, nor
overwrite rows that it is still reading. Each change therefore writes a complete new
``version=<n>`` folder beside the others. A version counts once Spark has finished
its job and marked the folder; what a failed run left behind is passed over.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """A table of ``schema`` under ``path``, on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: list[int] = []

    def _hadoop(self, pattern: str):
        """The Hadoop path of a pattern below the table, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, pattern: str) -> list[int]:
        """Version numbers of the paths that match, lowest first."""
        path, files = self._hadoop(pattern)
        found = files.globStatus(path) or []
        return sorted(int(m[1]) for f in found if (m := re.search(r"/version=(\d+)(?:/_SUCCESS)?$", f.getPath().toString())))

    def versions(self) -> list[int]:
        """Numbers of the finished versions, oldest first."""
        return self._numbers("version=*/_SUCCESS")

    def read(self) -> DataFrame:
        """The rows of the newest version; none if there is no version yet."""
        found = self.versions()
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={found[-1]}")

    def replace(self, rows: DataFrame) -> int:
        """Store ``rows``, which may be derived from the current version, as the next one."""
        number = max(self._numbers("version=*"), default=0) + 1
        rows.select(*self.schema.names).write.parquet(f"{self.path}/version={number}")
        self._written.append(number)
        return number

    def expire(self) -> list[int]:
        """Remove versions that a newer one replaced, and return those that stay.

        Only folders that this object wrote are removed. Older ones are left to the
        storage's own retention rule, as another job may still read them.
        """
        old = self.versions()[:-1]
        for number in [n for n in old if n in self._written]:
            path, files = self._hadoop(f"version={number}")
            files.delete(path, True)
            self._written.remove(number)
        return self.versions()[:-1]
