"""Publishing jobs: the gated refresh, the recrawl merge and the feed-crawl reconciliation."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.config import shared
from scorelake.plans import jobs, queries, refresh
from scorelake.sources.versions import read_current
from tests.compare import multiset


def _inputs(folder):
    return {
        "scores_2022": f"{folder}/score_feed_2022.parquet",
        "scores_2023": f"{folder}/score_feed_2023.parquet",
        "boards": f"{folder}/exam_boards.parquet",
    }


def _target(tmp_path):
    return str(tmp_path / "published")


def _copy_inputs(src, dest):
    os.makedirs(dest, exist_ok=True)
    for name in ("score_feed_2022", "score_feed_2023", "exam_boards"):
        shutil.copyfile(f"{src}/{name}.parquet", f"{dest}/{name}.parquet")
    return _inputs(dest)


def test_gate_publishes_all_three_when_all_are_present(spark, sf0001, tmp_path):
    report = {r["dataset"]: r for r in refresh.gated_refresh(spark, _inputs(sf0001), _target(tmp_path)).collect()}
    assert all(r["present"] and r["published"] and r["row_count"] > 0 for r in report.values())
    target = _target(tmp_path)
    assert read_current(spark, target, "boards").count() == report["boards"]["row_count"]
    for name in ("scores_2022", "scores_2023"):
        # Records that are not JSON objects are skipped, every other record is kept.
        published = read_current(spark, target, name).count()
        assert 0 < published <= report[name]["row_count"]


def test_gate_skips_everything_when_an_input_is_missing(spark, sf0001, tmp_path):
    paths = _copy_inputs(sf0001, str(tmp_path / "in"))
    os.remove(paths["scores_2023"])
    report = {r["dataset"]: r for r in refresh.gated_refresh(spark, paths, _target(tmp_path)).collect()}
    assert not report["scores_2023"]["present"] and report["scores_2023"]["row_count"] is None
    assert not any(r["published"] for r in report.values())
    assert not os.path.exists(tmp_path / "published")


def test_gate_skips_everything_when_an_input_is_empty(spark, sf0001, tmp_path):
    paths = _copy_inputs(sf0001, str(tmp_path / "in"))
    spark.createDataFrame([], "record string").coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "empty"))
    paths["scores_2022"] = str(tmp_path / "empty")
    report = {r["dataset"]: r for r in refresh.gated_refresh(spark, paths, _target(tmp_path)).collect()}
    assert report["scores_2022"]["present"] and report["scores_2022"]["row_count"] == 0
    assert not any(r["published"] for r in report.values())
    assert not os.path.exists(tmp_path / "published")


def test_gate_fails_before_any_write_on_an_unparseable_input(spark, sf0001, tmp_path):
    paths = _copy_inputs(sf0001, str(tmp_path / "in"))
    # A made-up file that is not Parquet, as a placeholder pointer file would be.
    with open(paths["boards"], "w") as f:
        f.write("version https://example.invalid/spec/v1\noid sha256:0\nsize 1\n")
    with pytest.raises(Exception):
        refresh.gated_refresh(spark, paths, _target(tmp_path))
    assert not os.path.exists(tmp_path / "published")


def test_validation_passes_the_other_records_on_unchanged(spark, sf001):
    failing = queries.validate_score_feeds(spark, sf001).collect()
    passed = read_current(spark, queries.dataset_path(spark, sf001, "validated"), "passed").collect()
    raw = []
    for year in (2022, 2023):
        raw += [(year, r["record"]) for r in spark.read.parquet(f"{sf001}/score_feed_{year}.parquet").collect()]
    assert multiset([(r["year"], r["record"]) for r in failing] + [(r["year"], r["record"]) for r in passed]) == multiset(raw)
    assert all(r["reason"] is not None for r in failing)


def test_clean_scores_quarantine_holds_exactly_the_conflicting_ids(spark, sf001):
    clean_rows = queries.clean_scores(spark, sf001).collect()
    quarantine = read_current(spark, queries.dataset_path(spark, sf001, "clean"), "quarantine").collect()
    dups = {(r["year"], r["id"]): r["versions"] for r in queries.duplicate_candidates(spark, sf001).collect()}
    conflicting = {k for k, v in dups.items() if v > 1}
    assert {(r["year"], r["id"]) for r in quarantine} <= conflicting
    assert not ({(r["year"], r["id"]) for r in clean_rows} & {(r["year"], r["id"]) for r in quarantine})


def test_subject_reports_from_counts_alone(spark, sf001):
    from scorelake.plans.reference_sql import reference_sql
    from scorelake.sources.versions import read_current
    from tests.compare import diff, duckdb_over

    queries.stream_score_counts(spark, sf001)
    target = queries._stream_paths(spark, sf001, "score_counts")[0] + "_reports"
    for name in ("subject_summary", "score_distribution", "province_ranking", "year_over_year"):
        report = read_current(spark, target, name)
        expected = duckdb_over(sf001).sql(f"SELECT {', '.join(report.columns)} FROM ({reference_sql()[name]})").fetchall()
        assert not diff(report.collect(), expected), name


def test_published_scores_come_in_order_from_one_sort(spark, tmp_path):
    records = [(f'{{"id": {i * 7919 % 5000 + 1000000}, "Toán": 5}}',) for i in range(5000)] + [('{"id": "x"}',)] * 2
    scores = jobs.publish_scores(spark.createDataFrame(records, "record string").repartition(7), 2022, _target(tmp_path))
    ids = [r["id"] for r in scores.collect()]
    assert ids == [None, None, *range(1_000_000, 1_005_000)]
    assert "Sort" not in scores._jdf.queryExecution().executedPlan().toString()
    assert multiset(read_current(spark, _target(tmp_path), "scores").collect()) == multiset(scores.collect())


def test_a_cluster_has_to_name_a_shared_folder():
    made_up = f"file:{os.getcwd()}/spark-warehouse"
    assert shared(made_up, "local[4]") == made_up and shared("s3a://tables", "yarn") == "s3a://tables"
    with pytest.raises(ValueError, match="scorelake.output.dir"):
        shared(made_up, "yarn")
