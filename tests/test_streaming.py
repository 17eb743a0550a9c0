"""Incremental jobs: fed in two parts with a restart in between, each ends equal to its batch
counterpart over the whole input."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from scorelake import schema as S
from scorelake.operators.boards import clean_board_names
from scorelake.operators.clean import clean_scores, union_years
from scorelake.operators.conform import conform_localized, conform_suffixed
from scorelake.plans import queries
from scorelake.sources import read_exam_boards, read_score_feed
from scorelake.streaming import jobs as sj
from tests.compare import multiset


def _split(src: str, dest_dir, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files of consecutive rows (a log arriving in pieces)."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = dest_dir / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture()
def arriving(tmp_path, sf0001):
    """Folders of the sf0.001 logs and feeds, first holding two thirds, later the rest."""
    names = ("html_fetches", "api_fetches", "score_feed_2022", "score_feed_2023")
    staged, live = {}, {}
    for n in names:
        (tmp_path / "all" / n).mkdir(parents=True)
        (tmp_path / "live" / n).mkdir(parents=True)
        staged[n] = _split(f"{sf0001}/{n}.parquet", tmp_path / "all" / n, 3)
        live[n] = tmp_path / "live" / n

    def deliver(upto: int):
        for n in names:
            for i, p in enumerate(staged[n][:upto]):
                target = live[n] / p.name
                if not target.exists():
                    target.write_bytes(p.read_bytes())

    return {n: str(live[n]) for n in names}, deliver, tmp_path


def test_fetch_archive_resumes_without_loss_or_duplicates(spark, arriving):
    paths, deliver, tmp = arriving
    out, ckpt = str(tmp / "archive"), str(tmp / "ckpt_archive")
    deliver(1)
    sj.stream_fetch_archive(spark, paths["html_fetches"], paths["api_fetches"], out, ckpt, max_files=1)
    deliver(3)
    got = sj.stream_fetch_archive(spark, paths["html_fetches"], paths["api_fetches"], out, ckpt, max_files=1)
    rows = got.collect()
    urls = [r["url"] for r in rows]
    assert len(urls) == len(set(urls))
    from pyspark.sql import functions as F

    log = spark.read.parquet(paths["html_fetches"]).select(F.lit("html").alias("source"), "url", "status", "fetched_at", "body")
    log = log.unionByName(spark.read.parquet(paths["api_fetches"]).select(F.lit("api").alias("source"), "url", "status", "fetched_at", "body"))
    latest = log.where(F.col("status").isNotNull()).groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    expected = log.join(latest, ["url", "fetched_at"]).dropDuplicates(["url"])
    assert multiset(r for r in got.select("url", "status", "fetched_at").collect()) == multiset(
        expected.select("url", "status", "fetched_at").collect()
    )


def test_clean_scores_stream_matches_batch(spark, sf0001, arriving):
    paths, deliver, tmp = arriving
    out, ckpt = str(tmp / "clean"), str(tmp / "ckpt_clean")
    boards = clean_board_names(read_exam_boards(spark, sf0001))
    feeds = {2022: paths["score_feed_2022"], 2023: paths["score_feed_2023"]}
    deliver(2)
    sj.stream_clean_scores(spark, feeds, boards, out, out + "_q", ckpt, max_files=1)
    deliver(3)
    got = sj.stream_clean_scores(spark, feeds, boards, out, out + "_q", ckpt, max_files=1)
    stacked = union_years({2022: conform_localized(read_score_feed(spark, sf0001, 2022)),
                           2023: conform_suffixed(read_score_feed(spark, sf0001, 2023))})
    batch = clean_scores(stacked, boards)
    assert multiset(got.collect()) == multiset(batch.select(*got.columns).collect())


def test_log_reports_stream_match_batch(spark, sf0001, arriving):
    from scorelake.operators import crawl
    from scorelake.sources import read_api_fetches, read_html_fetches

    paths, deliver, tmp = arriving
    deliver(1)
    runs = {
        "windows": lambda: sj.crawl_throughput_windows(spark, paths["html_fetches"], paths["api_fetches"], str(tmp / "w"), str(tmp / "cw"), 1),
        "sessions": lambda: sj.crawl_sessions(spark, paths["html_fetches"], paths["api_fetches"], str(tmp / "s"), str(tmp / "cs"), 1),
        "progress": lambda: sj.stream_board_progress(spark, paths["html_fetches"], paths["api_fetches"], str(tmp / "p"), str(tmp / "cp"), 1),
        "completion": lambda: sj.board_completion_events(spark, paths["html_fetches"], paths["api_fetches"], str(tmp / "c"), str(tmp / "cc"), 1),
    }
    for run in runs.values():
        run()
    deliver(3)
    got = {name: run().collect() for name, run in runs.items()}
    log = crawl.both_logs(read_html_fetches(spark, sf0001), read_api_fetches(spark, sf0001))
    assert multiset(got["windows"]) == multiset(crawl.throughput_windows(log).collect())
    assert multiset(got["sessions"]) == multiset(crawl.crawl_sessions(log).collect())
    assert multiset(got["progress"]) == multiset(crawl.board_progress(crawl.first_found(log)).collect())
    state = log.where(crawl.F.col("candidate_no").isNotNull()).groupBy("source", "candidate_no").agg(
        *crawl.completion_state_aggs()
    )
    assert multiset(got["completion"]) == multiset(crawl.board_completion_events(state).collect())


def test_a_board_whose_hits_are_dropped_later_ends_up_empty(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    # Made-up lookups: first a lone hit at ordinal 30 of board 01 and a hit on board 02; later,
    # 21 misses at ordinals 1-21 of board 01 arrive, which end board 01 before ordinal 30.
    page = "<table><tbody><tr><td>Toán</td><td>8</td></tr></tbody></table>"
    t0 = dt.datetime(2022, 7, 24, 6, 0)

    def rows(items):
        cols = {"url": [], "candidate_no": [], "status": [], "fetched_at": [], "body": []}
        for i, (cand, status) in enumerate(items):
            cols["url"].append(f"https://diemthi.example.vn/giao-duc/diem-thi/2022/{cand}.html")
            cols["candidate_no"].append(cand)
            cols["status"].append(status)
            cols["fetched_at"].append(t0 + dt.timedelta(seconds=i))
            cols["body"].append(page if status == 200 else "")
        return pa.table({
            "url": pa.array(cols["url"]), "candidate_no": pa.array(cols["candidate_no"]),
            "status": pa.array(cols["status"], pa.int32()), "fetched_at": pa.array(cols["fetched_at"], pa.timestamp("us", tz="UTC")),
            "body": pa.array(cols["body"]),
        })

    live = tmp_path / "log"
    live.mkdir()
    pq.write_table(rows([("01000030", 200), ("02000001", 200)]), live / "part-0.parquet")
    out, ckpt = str(tmp_path / "scores"), str(tmp_path / "ckpt")
    first = {r["id"] for r in sj.stream_html_scores(spark, str(live), out, ckpt).collect()}
    assert first == {1000030, 2000001}
    pq.write_table(rows([(f"01{o:06d}", 404) for o in range(1, 22)]), live / "part-1.parquet")
    second = {r["id"] for r in sj.stream_html_scores(spark, str(live), out, ckpt).collect()}
    assert second == {2000001}


def _ranges(log):
    """The longest runs of ordinals with one outcome, by walking each board."""
    from itertools import groupby

    from tests.brute import outcomes

    found = []
    for source in ("html", "api"):
        rows = outcomes((r["candidate_no"], r["status"]) for r in log if r["source"] == source)
        numbers = sorted((int(c[:2]), int(c[-6:]), o) for c, o in rows.items())
        for (board, outcome, _), run in groupby(enumerate(numbers), lambda x: (x[1][0], x[1][2], x[1][1] - x[0])):
            ordinals = [n[1] for _, n in run]
            found.append((source, board, ordinals[0], ordinals[-1], outcome))
    return found


def test_crawl_ranges_resume_and_hold_every_number_once(spark, sf0001, arriving):
    from scorelake.operators import crawl
    from scorelake.sources import read_api_fetches, read_html_fetches
    from scorelake.streaming.crawl_ranges import stream_crawl_ranges

    paths, deliver, tmp = arriving
    logs = paths["html_fetches"], paths["api_fetches"]
    deliver(1)
    stream_crawl_ranges(spark, *logs, str(tmp / "r"), str(tmp / "cr"), 1)
    deliver(3)
    got = stream_crawl_ranges(spark, *logs, str(tmp / "r"), str(tmp / "cr"), 1).collect()
    log = crawl.both_logs(read_html_fetches(spark, sf0001), read_api_fetches(spark, sf0001)).collect()
    assert sorted(map(tuple, got)) == sorted(_ranges(log))


def test_ranges_over_block_ends_and_late_answers(spark):
    from scorelake.streaming import crawl_ranges as cr

    # Made-up lookups: a run of misses over the end of a block, and a number that first fails and is then found.
    rows = [("html", f"01{n:06d}", 404) for n in range(32_760, 32_780)]
    rows += [("html", "01032790", None), ("html", "01032790", 200), ("html", "01032791", 500), ("api", "99999999", 200), ("api", "x", 200)]
    log = spark.createDataFrame(rows, "source string, candidate_no string, status int")
    blocks = cr.bitmaps(log).mapInPandas(cr.block_ranges, f"source string, board_id int, block int, {cr.RANGES}")
    assert sorted(map(tuple, cr.joined(blocks.drop("block")).collect())) == [
        ("api", 99, 999_999, 999_999, "hit"), ("html", 1, 32_760, 32_779, "miss"),
        ("html", 1, 32_790, 32_790, "hit"), ("html", 1, 32_791, 32_791, "error"),
    ]


def test_score_counts_resume_and_match_the_clean_scores(spark, sf0001, arriving):
    from scorelake.streaming.score_counts import stream_score_counts

    paths, deliver, tmp = arriving
    feeds = {2022: paths["score_feed_2022"], 2023: paths["score_feed_2023"]}
    out = str(tmp / "counts")
    for parts in (1, 3):
        deliver(parts)
        got = stream_score_counts(spark, feeds, out, str(tmp / "cc"), max_files=1).collect()
    expected = queries.scores_long(spark, sf0001).groupBy("year", "board_id", "subject", "score").count().collect()
    assert multiset(got) == multiset(expected)
    # Without the stream's own notes, all records come again and change nothing.
    again = stream_score_counts(spark, feeds, out, str(tmp / "other"), max_files=2)
    assert multiset(again.collect()) == multiset(expected)


def test_a_record_that_disagrees_takes_back_what_the_first_one_added(spark, tmp_path):
    from scorelake.streaming.score_counts import stream_score_counts

    # Made-up records, a batch each: the third one disagrees with the first, the fourth comes too late to count.
    batches = [['{"id": 1000001, "Toán": 8}', '{"id": 1000002, "Toán": "8.0"}'], ['{"id": 1000001, "Toán": 8.0}'],
               ['{"id": 1000001, "Toán": 9}'], ['{"id": 1000001, "Toán": 8}', '{"id": 6000001, "Văn": 11}']]
    counts = []
    for n, records in enumerate(batches):
        spark.createDataFrame([(r,) for r in records], S.SCORE_FEED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        found = stream_score_counts(spark, {2022: f"{tmp_path}/feed"}, f"{tmp_path}/out", f"{tmp_path}/progress")
        counts.append([tuple(r)[1:] for r in found.collect()])
    assert counts == [[(1, "mathematics", 8.0, 2)]] * 2 + [[(1, "mathematics", 8.0, 1)]] * 2
