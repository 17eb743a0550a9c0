"""Raw feeds that several jobs write at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.plans import jobs, queries
from scorelake.sources.versions import current_files


def _scores(spark, ids):
    """Made-up score rows, one per id."""
    return spark.createDataFrame([(i, *[5.0] * len(S.SUBJECTS)) for i in ids], ["id", *S.SUBJECTS])


def test_a_2022_feed_stays_whole_while_another_job_replaces_it(spark, tmp_path):
    target = str(tmp_path / "feed")
    first = jobs.write_localized_feed(_scores(spark, [1000001, 1000002]), target)
    reading = jobs.read_text_feed(spark, first)
    second = jobs.write_localized_feed(_scores(spark, [1000003]), target)
    assert reading.count() == 2
    assert current_files(spark, target, jobs.FEED) == second and jobs.read_text_feed(spark, second).count() == 1


def test_2022_refreshes_run_at_the_same_time(spark, tmp_path):
    def refresh(n):
        rows = _scores(spark, range(1000001, 1000001 + n))
        return jobs.refresh_scores_from_html(spark, rows, f"{tmp_path}/feed", f"{tmp_path}/table").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(refresh, [10, 20, 30, 40])) == [10, 20, 30, 40]


def test_2023_refreshes_run_at_the_same_time(spark, tmp_path):
    def refresh(n):
        rows = spark.range(1000001, 1000001 + n).select(F.create_map(F.lit("id"), F.col("id").cast("string")).alias("fields"))
        return jobs.refresh_scores_from_api(spark, rows, f"{tmp_path}/feed", f"{tmp_path}/table").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(refresh, [10, 20, 30, 40])) == [10, 20, 30, 40]
