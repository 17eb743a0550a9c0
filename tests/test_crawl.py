"""Crawl-log operators against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from urllib.parse import urlsplit

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake import schema as S
from scorelake.operators import crawl
from scorelake.plans import queries
from tests import brute


def _outcome_frame(spark, outcomes):
    rows = [("log", f"{b:02d}{o:06d}", b, o, out) for (b, o), out in outcomes.items()]
    return spark.createDataFrame(rows, "source string, candidate_no string, board_id int, ordinal int, outcome string")


def _runs(spark, outcomes, block):
    df = crawl.annotate_runs(_outcome_frame(spark, outcomes), block=block)
    return {r["candidate_no"]: (r["miss_run"], r["kept"]) for r in df.collect()}


def test_gap_of_twenty_is_crossed_and_twenty_one_ends_the_board(spark):
    twenty = {(1, 1): "hit", **{(1, o): "miss" for o in range(2, 22)}, (1, 22): "hit"}
    runs = _runs(spark, twenty, block=8)
    assert runs["01000022"] == (0, True)
    twenty_one = {(2, 1): "hit", **{(2, o): "miss" for o in range(2, 23)}, (2, 23): "hit"}
    runs = _runs(spark, twenty_one, block=8)
    assert runs["02000022"] == (21, False) and runs["02000023"] == (0, False)
    with_error = {(3, 1): "hit", **{(3, o): "miss" for o in range(2, 12)}, (3, 12): "error",
                  **{(3, o): "miss" for o in range(13, 24)}, (3, 24): "hit"}
    runs = _runs(spark, with_error, block=8)
    assert runs["03000012"] == (10, True) and runs["03000024"] == (0, False)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 120), st.sampled_from(["hit", "miss", "miss", "error"])),
                max_size=150))
def test_blocked_scan_equals_a_plain_loop(spark, rows):
    outcomes = {(b, o): out for b, o, out in rows}
    expected = brute.stopping_rule({f"{b:02d}{o:06d}": out for (b, o), out in outcomes.items()})
    if outcomes:
        assert _runs(spark, outcomes, block=7) == expected


def _html_rows(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(f"SELECT candidate_no, url, status, fetched_at::TIMESTAMP AS fetched_at, body FROM '{folder}/html_fetches.parquet'").fetchall()


def _api_rows(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(f"SELECT url, status, fetched_at::TIMESTAMP AS fetched_at, body FROM '{folder}/api_fetches.parquet'").fetchall()


def _api_candidate(url):
    m = re.search(r"[?&]id=([^&#]*)", url)
    return m.group(1) if m else None


def _latest_found(rows):
    latest = {}
    for cand, url, status, ts, body in rows:
        if cand is not None and status is not None and 200 <= status <= 299:
            if cand not in latest or (ts, url) > latest[cand][0]:
                latest[cand] = ((ts, url), body)
    return latest


def test_allowed_host_fetches_equals_urllib(spark, sf001):
    hosts = {"html": "diemthi.example.vn", "api": "api.tracuu.example.net"}
    expected = Counter()
    for source, rows in (("html", [(r[1], r[2], r[3]) for r in _html_rows(sf001)]),
                         ("api", [(r[0], r[1], r[2]) for r in _api_rows(sf001)])):
        for url, status, ts in rows:
            host = (urlsplit(url).hostname or "").lower()
            if host == hosts[source] or host.endswith("." + hosts[source]):
                expected[(source, url, status, ts)] += 1
    got = Counter((r["source"], r["url"], r["status"], r["fetched_at"])
                  for r in queries.allowed_host_fetches(spark, sf001).collect())
    assert got == expected


def test_sessions_windows_and_progress_equal_brute_force(spark, sf001):
    logs = [("html", r[0], r[2], r[3]) for r in _html_rows(sf001)] + [
        ("api", _api_candidate(r[0]), r[1], r[2]) for r in _api_rows(sf001)
    ]
    log_df = spark.createDataFrame(logs, "source string, candidate_no string, status int, fetched_at timestamp")
    # Sessions: a gap of more than 15 minutes starts a new one.
    expected = set()
    for source in ("html", "api"):
        rows = sorted((ts, c) for s, c, _, ts in logs if s == source)
        start, last, n, cands = None, None, 0, set()
        for ts, c in rows:
            if last is not None and ts - last > dt.timedelta(minutes=15):
                expected.add((source, start, last, n, len(cands)))
                start, n, cands = None, 0, set()
            start = start or ts
            last, n = ts, n + 1
            if c is not None:
                cands.add(c)
        expected.add((source, start, last, n, len(cands)))
    got = {tuple(r) for r in crawl.crawl_sessions(log_df).collect()}
    assert got == expected
    # Ten-minute windows.
    win = Counter()
    for s, _, status, ts in logs:
        start = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        win[(s, start)] += 1
    got = {(r["source"], r["window_start"]): r["rows"] for r in crawl.throughput_windows(log_df).collect()}
    assert got == dict(win)
    # First finds per board and hour.
    first = {}
    for s, c, status, ts in logs:
        if c is not None and status is not None and 200 <= status <= 299:
            first[(s, c)] = min(first.get((s, c), ts), ts)
    hours = Counter((s, int(c[:2]), ts.replace(minute=0, second=0, microsecond=0)) for (s, c), ts in first.items())
    got = {(r["source"], r["board_id"], r["hour_start"]): r["new_found"]
           for r in crawl.board_progress(crawl.first_found(log_df)).collect()}
    assert got == dict(hours)


def test_request_urls_keep_allowed_hosts_only(spark):
    grid = spark.createDataFrame([("01000001",), ("64000123",)], "candidate_no string")
    urls = [r["url"] for r in crawl.request_urls(grid, "https://api.tracuu.example.net/v2/lookup?id={candidate_no}",
                                                   ("tracuu.example.net",)).collect()]
    assert urls == ["https://api.tracuu.example.net/v2/lookup?id=01000001",
                    "https://api.tracuu.example.net/v2/lookup?id=64000123"]
    assert crawl.request_urls(grid, "https://elsewhere.example.org/{candidate_no}.html", ("example.net",)).count() == 0
    one = spark.createDataFrame([(1,)], "board_id int")
    g = crawl.candidate_grid(one, "https://x.example.vn/{candidate_no}.html", max_ordinal=3).collect()
    assert [(r["candidate_no"], r["url"]) for r in g] == [
        ("01000001", "https://x.example.vn/01000001.html"), ("01000002", "https://x.example.vn/01000002.html"),
        ("01000003", "https://x.example.vn/01000003.html")]
    with pytest.raises(ValueError):
        crawl.candidate_grid(one, "{candidate_no}", max_ordinal=1_000_000)


@pytest.mark.parametrize("refetched", [0, 2, 1000])
def test_latest_answers_with_and_without_early_dropping(spark, monkeypatch, refetched):
    monkeypatch.setattr(crawl, "REFETCHED", refetched)
    rows = [  # made-up fetches: candidate, status, second, page
        ("01000001", 200, 1, "old"), ("01000001", 200, 5, "new"), ("01000001", 200, 5, "new"), ("01000001", None, 9, None),
        ("01000002", 404, 2, "none"), ("01000002", 200, 3, "late"), ("01000003", None, 1, None), ("01000003", None, 2, None),
        ("01000004", 200, None, "undated"), ("01000004", 200, 1, "dated"), ("01000005", 500, 1, "only"),
        ("01000007", 200, 1, "a"), ("01000007", 404, 2, "b"), (None, 200, 1, "a"), (None, 200, 2, "b"),
    ]
    time = dt.datetime(2022, 7, 1)
    fetches = spark.createDataFrame(
        [(c, f"u{c}", s, None if t is None else time + dt.timedelta(seconds=t), b) for c, s, t, b in rows],
        "candidate_no string, url string, status int, fetched_at timestamp, body string",
    )
    grid = spark.range(1, 7).selectExpr("1 AS board_id", "int(id) AS ordinal", "format_string('01%06d', id) AS candidate_no")
    found = {r["ordinal"]: (r["status"], r["body"]) for r in crawl.resolve_responses(grid, fetches).collect()}
    assert found == {1: (200, "new"), 2: (200, "late"), 3: (None, None), 4: (200, "dated"), 5: (500, "only"), 6: (404, None)}
    left = {r["body"] for r in crawl.without_superseded(fetches).where("candidate_no is not null").collect()}
    assert ("old" in left) == (refetched < 1000)
