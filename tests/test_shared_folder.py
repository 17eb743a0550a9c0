"""Where jobs publish on a cluster that names a checkpoint folder, but no warehouse."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from scorelake import config
from scorelake.plans import queries


class Asked(Exception):
    """Ends a job once it has the folder for its tables."""


@pytest.fixture(params=["yarn", "local-cluster[2,1,1024]"])
def cluster(request, spark, monkeypatch):
    """The session as it looks with executors of its own and the warehouse that Spark makes up."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    monkeypatch.setattr(config, "default_warehouse", lambda: warehouse)
    monkeypatch.setattr(spark.sparkContext, "master", request.param)
    return spark


def test_a_whole_job_publishes_there(cluster, sf0001, tmp_path):
    link = tmp_path / "tables"  # outputs are kept by the path of their input, so a new one starts afresh
    link.symlink_to(os.path.abspath(sf0001))
    assert queries.etl_boards(cluster, str(link)).count() == queries.read_exam_boards(cluster, sf0001).count() > 0


def test_own_checkpoints_do_not_move_the_tables():
    context = SimpleNamespace(getCheckpointDir=lambda: "/tables/scorelake/_checkpoints/1")
    assert config.named_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={})) is None


def test_executors_on_this_machine_need_no_named_folder():
    made_up = config.default_warehouse()
    assert config.shared(made_up, "local-cluster[2,1,1024]") == made_up
    assert config.shared(made_up, "local-cluster[2,1,1024]", "/shared") == "/shared"
