"""Cases that the stored tables rarely hold, over a few made-up rows each."""

from __future__ import annotations

import datetime
import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.functions import api
from scorelake.operators import clean, models, reports
from scorelake.plans import refresh
from scorelake.sources.versions import publish, read_current
from scorelake.streaming import jobs as streams

BOARDS = "board_id int, province string"
CLEAN = "year int, id long, board_id int, province string, " + ", ".join(f"{s} double" for s in S.SUBJECTS)


def candidate(year, ident, **scores):
    return (year, ident, ident // 1_000_000, "P", *(scores.get(s) for s in S.SUBJECTS))


def ids(frame):
    return sorted(r[0] for r in frame.collect())


def test_a_failed_publication_changes_no_table(spark, tmp_path):
    root = str(tmp_path / "t")
    assert read_current(spark, root, "a") is None
    publish({"a": spark.range(3), "b": spark.range(2)}, root)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        publish({"a": spark.range(5), "b": broken}, root)
    assert (read_current(spark, root, "a").count(), read_current(spark, root, "b").count()) == (3, 2)


def test_partitions_are_replaced_also_by_nothing(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = spark.range(6).withColumn("part", F.col("id") % 3)
    publish({"a": rows}, root, by="part")
    publish({"a": rows.where("id = 3")}, root, by="part", parts=[0, 1])
    assert ids(read_current(spark, root, "a")) == [2, 3, 5]
    publish({"a": rows.where("id = 4")}, root, by="part")
    assert ids(read_current(spark, root, "a")) == [4]
    publish({"a": rows.limit(0)}, root, by="part")
    assert read_current(spark, root, "a").columns == ["id", "part"] and not ids(read_current(spark, root, "a"))


def test_jobs_may_publish_at_the_same_time(spark, tmp_path):
    root = str(tmp_path / "t")
    publish({"a": spark.range(1).withColumn("part", F.lit(0))}, root, by="part")

    def add(part):
        publish({"a": spark.range(part, part + 1).withColumn("part", F.lit(part))}, root, by="part", parts=[part])

    with ThreadPoolExecutor(8) as jobs:
        list(jobs.map(add, range(1, 9)))
    assert ids(read_current(spark, root, "a")) == list(range(9))


def test_of_two_whole_tables_published_at_the_same_time_one_stays(spark, tmp_path):
    root = str(tmp_path / "t")

    def replace(first):
        publish({"a": spark.range(first, first + 2).withColumn("part", F.col("id"))}, root, by="part")

    with ThreadPoolExecutor(4) as jobs:
        list(jobs.map(replace, (0, 10, 20, 30)))
    assert ids(read_current(spark, root, "a")) in [[n, n + 1] for n in (0, 10, 20, 30)]


def test_every_reason_for_a_failed_record(spark):
    records = {
        '{"id": 1000001, "Toán": 8.5, "Văn": " "}': None,
        "{'id': 1000002}": "not_json",
        '{"id": 1000003} and more': "not_json",
        '[{"id": 1000004}]': "not_json",
        '"text"': "not_json",
        "null": "not_json",
        '{"id": 12}': "bad_id",
        '{"id": 9000001}': "unknown_board",
        '{"id": 1000005, "Toán": "abc"}': "bad_score",
        '{"id": 1000006, "Toán": "8,5"}': "bad_score",
        '{"id": 1000007, "Toán": true}': "bad_score",
        '{"id": 1000008, "Toán": 10.5}': "bad_score",
        '{"id": 1000009, "Toán": "\\t"}': None,
        '{"id": 1000010, "Toán": 1}': "conflict",
        '{"id": 1000010, "Toán": 2}': "conflict",
    }
    raw = spark.createDataFrame([(r,) for r in records], "record string")
    boards = spark.createDataFrame([(1, "P")], BOARDS)
    assert {r["record"]: r["reason"] for r in clean.validate_feed(raw, 2022, boards).collect()} == records


def test_api_values_keep_their_text(spark):
    bodies = [
        '{"data": {"scores": {"a": 6.00, "b": 1e2, "c": "7: 1.0,", "d": null, "e": [1.50], "a_b": -0.5}}}',
        '{"data": {"scores": {"a": 1, "a": 2.50}}}',
        '{"data": {"scores": {"a": 1}}} x',
        '{"data": {"scores": {"a": 1}',
    ]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    found = {r[0]: r[1] for r in rows.select("n", api.score_object("body")).collect()}
    kept = {k: v for k, v in found[0].items() if k != "e"}
    assert kept == {"a": "6.00", "b": "1e2", "c": "7: 1.0,", "d": None, "a_b": "-0.5"}
    assert found[1]["a"] == "2.50" and found[2] is None and found[3] is None


def test_an_answer_is_parsed_once_for_all_its_scores(spark):
    answers = {  # made up for this test
        '{"data": {"scores": {"id": "01000001", "mathematics_score": 7.50, "physics_score": " 8 ", "biology_score": "x"}}}': (1000001, 7.5, 8.0),
        '{"data": {"scores": {"mathematics_score": 1, "mathematics_score": 2}}}': (None, 2.0, None),
        '{"data": {"scores": {}}}': (None, None, None),
        '{"data": {"scores": {"id": 1}}}, {"data": {"scores": {"id": 2}}}': None,
        '{"data": {"scores": {"id": 1}}} x': None,
        '{"data": {"scores": null}}': None,
        '{"data": null}': None,
        "[]": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(a,) for a in answers], "body string").select("body", api.score_values("body").alias("v"))
    found = {r["body"]: r["v"] and (r["v"]["id"], r["v"]["mathematics"], r["v"]["physics"]) for r in rows.collect()}
    assert found == answers
    # Equal expressions that are always needed are computed once; this one has two uses, its size and its item.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 2


def test_clusters_of_a_year_with_few_points_leave_other_years_alone(spark):
    def point(year, i, score):
        return candidate(year, 1_000_000 + i, mathematics=score, literature=score, foreign_language=score)

    many = [point(2022, i, float(i % 10)) for i in range(1, 41)]
    few = [point(2023, i, float(i % 3)) for i in range(1, 10)]
    found = models.kmeans_profiles(spark.createDataFrame(many + few, CLEAN)).collect()
    alone = models.kmeans_profiles(spark.createDataFrame(many, CLEAN)).collect()
    assert [r for r in found if r["year"] == 2022] == alone and len(alone) == 5
    assert sorted(r["size"] for r in found if r["year"] == 2023) == [3, 3, 3]


def test_language_scores_follow_the_other_subjects(spark):
    rows = [candidate(2022, 1_000_000 + i, mathematics=i % 9 + 0.5, history=(i * 7) % 10 + 0.0,
                      foreign_language=0.5 * (i % 9 + 0.5) + 2) for i in range(400)]
    rows += [candidate(2022, 2_000_001, mathematics=6.0, history=3.0), candidate(2022, 2_000_002, history=4.0)]
    found = {r["id"]: r for r in models.impute_foreign_language(spark.createDataFrame(rows, CLEAN)).collect()}
    assert found.keys() == {2_000_001, 2_000_002}
    assert abs(found[2_000_001]["predicted_foreign_language"] - 5) < 0.1 and found[2_000_001]["holdout_rmse"] < 0.1


def test_track_predictions_beat_the_larger_track(spark):
    rows = []
    for i in range(600):
        natural = i % 3 > 0
        own = {"physics": 5.0, "chemistry": 5.0, "biology": 5.0} if natural else {
            "history": 5.0, "geography": 5.0, "civic_education": 5.0}
        rows.append(candidate(2022, 1_000_000 + i, mathematics=(7.0 if natural else 4.0) + i % 5 / 2,
                              literature=5.0 + i % 4, foreign_language=4.0 + i % 7 / 2, **own))
    found = models.track_classifier(spark.createDataFrame(rows, CLEAN)).first()
    assert found["accuracy"] > 0.85  # always guessing the larger track gives two thirds


def test_boards_with_equal_means_rank_by_id(spark):
    scores = [0.1, 0.2, 0.3, 8.7, 9.4, 3.3, 0.7]
    rows = [(2022, "history", b, f"P{b}", s) for b, order in ((1, scores), (2, scores[::-1])) for s in order]
    long = spark.createDataFrame(rows, "year int, subject string, board_id int, province string, score double")
    for parts in (1, 5):
        ranked = reports.province_ranking(long.repartition(parts)).orderBy("rank").collect()
        assert [r["board_id"] for r in ranked] == [1, 2] and ranked[0]["mean_score"] == ranked[1]["mean_score"]


def test_merges_one_after_another(spark, tmp_path):
    root, boards = str(tmp_path / "merged"), spark.createDataFrame([(1, "P")], BOARDS)
    start = spark.createDataFrame(
        [candidate(2022, 1_000_001, history=5.0), candidate(2023, 1_000_001, history=6.0), candidate(2022, 1_900_001)], CLEAN)

    def merged(*rows):
        crawl = spark.createDataFrame([candidate(*r[:2], history=r[2]) for r in rows], CLEAN)
        out = refresh.merge_recrawl(spark, root, start, crawl, boards).collect()
        return {(r["year"], r["id"]): (r["history"], r["origin"]) for r in out}

    first = merged((2022, 1_000_001, 7.0))
    assert first == {(2022, 1_000_001): (7.0, "crawl"), (2023, 1_000_001): (6.0, "feed"), (2022, 1_900_001): (None, "feed")}
    files = set(read_current(spark, root, "scores").inputFiles())
    assert merged((2022, 1_000_001, 7.0)) == first and set(read_current(spark, root, "scores").inputFiles()) == files
    start = start.unionByName(spark.createDataFrame([candidate(2022, 3_000_001, history=2.0)], CLEAN))  # a new feed record
    first[2022, 3_000_001] = (2.0, "feed")
    second = merged((2023, 1_000_001, 8.0), (2022, 1_000_002, 1.0))
    assert second == first | {(2023, 1_000_001): (8.0, "crawl"), (2022, 1_000_002): (1.0, "crawl")}


def test_subjects_in_which_any_crawl_row_differs(spark):
    feed = spark.createDataFrame([candidate(2022, 1_000_001, history=5.0, physics=6.0, biology=7.0)], CLEAN)
    crawl = spark.createDataFrame([
        candidate(2022, 1_000_001, history=5.0, physics=6.0, biology=8.0),
        candidate(2022, 1_000_001, history=5.5, physics=None, biology=7.0),
        candidate(2022, 1_000_002, history=1.0), candidate(2022, 1_000_002, history=2.0)], CLEAN)
    found = refresh.feed_crawl_reconciliation(feed, crawl).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(2022, 1_000_001, "different", 3), (2022, 1_000_002, "crawl_only", None)]


def test_refresh_from_json_and_csv_files(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"id": 1000002, "Toán": 5.8}, {"id": 1000001, "Văn": "9.75"}]), encoding="utf-8")
    (tmp_path / "b.json").write_text('{"id": "01000001", "history_score": 4}\n{"id": 2000001}\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text("﻿Mã Hội đồng thi,Tên Hội đồng thi\n1,Sở GDĐT Hà Nội\n", encoding="utf-8")
    inputs = {"scores_2022": f"{tmp_path}/a.json", "scores_2023": f"{tmp_path}/b.json", "boards": f"{tmp_path}/c.csv"}
    report = refresh.gated_refresh(spark, inputs, str(tmp_path / "out")).collect()
    assert [(r["row_count"], r["published"]) for r in report] == [(2, True), (2, True), (1, True)]

    def read(name):
        return read_current(spark, str(tmp_path / "out"), name).collect()

    assert {r["id"]: (r["mathematics"], r["literature"]) for r in read("scores_2022")} == {1000001: (None, 9.75), 1000002: (5.8, None)}
    assert {r["id"]: r["history"] for r in read("scores_2023")} == {1000001: 4.0, 2000001: None}
    assert len(read("boards")) == 1


def test_very_late_fetches_are_counted(spark, tmp_path):
    start = datetime.datetime(2022, 7, 24, 6)
    for n, days in enumerate((60, 0)):  # the late row comes in a batch of its own
        rows = [("http://h/01000001.html", "01000001", 200, start + datetime.timedelta(days=days), "x")]
        spark.createDataFrame(rows, S.HTML_FETCHES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/html")
        api_rows = spark.createDataFrame([], S.API_FETCHES)
        api_rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/api")
        found = streams.crawl_throughput_windows(
            spark, f"{tmp_path}/html", f"{tmp_path}/api", f"{tmp_path}/out", f"{tmp_path}/progress")
        assert found.count() == n + 1
