"""Where jobs put the tables and files they write.

Jobs that write take explicit output paths. The report functions that have
to write something before they can answer (an export, a stored table, a
stream's checkpoint) put it in a new subfolder per call of a shared work
root: the cluster's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). A cluster has to name one, as its machines don't
share their own folders; a local session without one uses its table warehouse
(``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if one is set."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder under which report functions write."""
    root = checkpoint_dir(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/donata-work"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of ``name``."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
