"""Runs from stored lookups to published tables, guarded replacement, and JSON array files."""

from __future__ import annotations

import json

import pytest

from scorelake import schema as S
from scorelake.plans import queries, refresh
from scorelake.sources.readers import read_any
from scorelake.sources.versions import read_current
from tests.compare import multiset

CLEAN = "year int, id long, board_id int, province string, " + ", ".join(f"{s} double" for s in S.SUBJECTS)


def test_scores_are_replaced_only_if_no_board_loses_too_much(spark, tmp_path):
    def table(sizes, score=5.0):
        rows = [(2022, b * 1_000_000 + i, b, "P", score, *[None] * 8) for b, n in sizes.items() for i in range(n)]
        return spark.createDataFrame(rows, CLEAN)

    root = str(tmp_path / "guarded")
    old = table({1: 10, 2: 30})
    for new, passed in (({1: 9, 2: 27, 3: 1}, {1: True, 2: True, 3: True}), ({1: 8, 2: 30}, {1: False, 2: True}), ({1: 10}, {1: True, 2: False})):
        report = refresh.guarded_refresh(spark, old, table(new), root).collect()
        assert {r["board_id"]: r["passed"] for r in report} == passed
        assert {r["published"] for r in report} == {all(passed.values())}
        kept = table(new) if all(passed.values()) else old
        assert multiset(read_current(spark, root, "scores").select("id").collect()) == multiset(kept.select("id").collect())
    assert read_current(spark, root, "proposed").count() == 10


RECORDS = [{"id": str(1_000_000 + i), "Toán": f"{i % 40 / 4}", "Văn": "a, ] [ {"} for i in range(500)]
LAYOUTS = {
    "comma after": "[\n" + ",\n".join(json.dumps(r, ensure_ascii=False) for r in RECORDS) + "\n]",
    "comma before": "[" + "\n,".join(json.dumps(r) for r in RECORDS) + "]\n",
    "one line": json.dumps(RECORDS),
    "indented": json.dumps(RECORDS, indent=2),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_array_files_in_any_layout(spark, tmp_path, layout):
    (tmp_path / "a.json").write_text(LAYOUTS[layout], encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        frame = read_any(spark, f"{tmp_path}/a.json", S.SCORE_FEED, S.LOCALIZED_RECORD)
        assert sorted(r["id"] for r in frame.collect()) == [r["id"] for r in RECORDS]
        assert {r["Văn"] for r in frame.collect()} == {"a, ] [ {"}
        assert not layout.startswith("comma") or frame.rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("text", ['[{"id": "1"},\n{"id": "2"}', '[{"id": "1"}\n{"id": "2"}]', '[{"id": "1"},\n{"id": 2]'])
def test_broken_array_files_fail(spark, tmp_path, text):
    (tmp_path / "a.json").write_text(text, encoding="utf-8")
    with pytest.raises(Exception):
        read_any(spark, f"{tmp_path}/a.json", S.SCORE_FEED, S.LOCALIZED_RECORD).collect()
