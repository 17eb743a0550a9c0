"""The table of parsed lookups: right rows, and every body parsed once however the logs come in."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.plans import queries
from scorelake.sources.versions import publish, read_current
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


def test_many_publications_are_read_from_a_few_files(spark, tmp_path):
    root = str(tmp_path / "t")
    publish({"b": spark.range(3)}, root)
    for n in range(45):
        publish({"a": spark.range(1).withColumn("part", F.lit(n % 7))}, root, by="part", parts=[n % 7])
    publish({"c": spark.range(4)}, root)
    assert sorted(r["part"] for r in read_current(spark, root, "a").collect()) == list(range(7))
    assert (read_current(spark, root, "b").count(), read_current(spark, root, "c").count()) == (3, 4)
    spans = sorted(p.name for p in (tmp_path / "t" / "log").iterdir() if p.is_dir())
    assert spans == ["span=0", "span=1", "span=2"]
