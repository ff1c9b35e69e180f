import os
from types import SimpleNamespace

import pytest

from trafficgeo import config


def test_finished_tables_are_removed_and_others_stay(spark):
    before = config.materialize(spark, spark.range(3), "before")
    with config.written_tables() as written:
        first = config.materialize(spark, spark.range(5), "first")
        second = config.materialize(spark, first.filter("id > 2"), "second")
    config.materialize(spark, spark.range(1), "after")
    assert len(written) == 2
    config.remove_tables(spark, written[:1])
    assert [os.path.exists(path.removeprefix("file:")) for path in written] == [False, True]
    assert (before.count(), second.count()) == (3, 2)


def test_a_cluster_needs_a_shared_folder():
    def session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None)
        settings = {"spark.sql.warehouse.dir": "/warehouse/"}
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, *default: settings.get(name, *default)))

    assert config.shared_dir(session("local[4]")) == "/warehouse/_work"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            config.shared_dir(session(master))
