"""Where jobs put their intermediate tables."""

from types import SimpleNamespace

import pytest

from donata.plans.workspace import fresh_dir


def _session(master, checkpoint=None):
    settings = {"spark.checkpoint.dir": checkpoint, "spark.sql.warehouse.dir": "/warehouse/"}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: settings[name] or default), sparkContext=context)


def test_a_cluster_has_to_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        fresh_dir(_session("spark://head:7077"), "x")
    assert fresh_dir(_session("spark://head:7077", "hdfs:///shared"), "x").startswith("hdfs:///shared/x-")
    assert fresh_dir(_session("local[4]"), "x").startswith("/warehouse/donata-work/x-")
