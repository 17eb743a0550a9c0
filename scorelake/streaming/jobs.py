"""Incremental jobs over the crawl logs and the score feeds, read as streams.

Every job follows the pattern of :mod:`scorelake.streaming.common`: a streaming aggregation keeps
per-key state (so a candidate or URL counts once however often it is fetched, whatever the
arrival order), ``foreachBatch`` upserts the changed keys into a mirror table, and the published
result is derived from the mirror. Each function runs until the input available now is consumed
and returns the published result; calling it again later processes only new input.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.functions import html as H
from scorelake.functions.api import candidate_from_url
from scorelake.operators import crawl
from scorelake.operators.clean import _in_range, with_province
from scorelake.operators.conform import conform_localized, conform_suffixed
from scorelake.streaming.common import (
    ROWS,
    read_buckets,
    read_mirror,
    read_stream,
    replace_buckets,
    run_until_caught_up,
    upsert,
)
from scorelake.sources.versions import publish, read_current


def _log_stream(spark: SparkSession, html_path: str | None, api_path: str | None,
                max_files: int | None = None, with_body: bool = False) -> DataFrame:
    """Both crawl logs as one stream with ``source`` and ``candidate_no``."""
    cols = ["source", "candidate_no", "url", "status", "fetched_at"] + (["body"] if with_body else [])
    parts = []
    if html_path:
        parts.append(read_stream(spark, html_path, S.HTML_FETCHES, max_files).withColumn("source", F.lit("html")))
    if api_path:
        parts.append(
            read_stream(spark, api_path, S.API_FETCHES, max_files)
            .withColumn("source", F.lit("api"))
            .withColumn("candidate_no", candidate_from_url("url"))
        )
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def _board_bucket() -> F.Column:
    """Mirror and result partitions of the crawl jobs: one per log and board."""
    return F.concat_ws("_", F.col("source"), F.coalesce(crawl.board_of("candidate_no"), F.lit(-1)).cast("string"))


def _board_bucket_of_board() -> F.Column:
    """The partition of a per-board result row (same values as :func:`_board_bucket`)."""
    return F.concat_ws("_", F.col("source"), F.coalesce(F.col("board_id"), F.lit(-1)).cast("string"))


def stream_fetch_archive(spark: SparkSession, html_path: str, api_path: str, out: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """The response archive: per URL (compared exactly), its answered fetch with the latest time.

    Rows with a NULL status never enter the archive; exact repeats collapse. The archive itself is
    the only memory between micro-batches, so no page body is kept in streaming state. Its buckets
    hold the URLs of at most 10,000 candidate numbers each, and a micro-batch rewrites only those
    it has fetches for.
    """
    log = _log_stream(spark, html_path, api_path, max_files, with_body=True).where(F.col("status").isNotNull())
    number = F.regexp_extract("url", "[0-9]{8}", 0)
    other = F.concat(F.lit("other"), F.pmod(F.xxhash64("url"), F.lit(64)))
    log = log.withColumn("_bucket", F.when(number != "", F.concat(F.lit("c"), F.left(number, F.lit(4)))).otherwise(other))
    fetch = F.struct("source", "status", "fetched_at", "body")

    def batch(rows: DataFrame, _batch_id: int) -> None:
        s = rows.sparkSession
        touched = [r["_bucket"] for r in rows.select("_bucket").distinct().collect()]
        if not touched:
            return
        fetches = rows.select("_bucket", "url", fetch.alias("_f"))
        archive = read_current(s, out, ROWS)
        if archive is not None:
            known = archive.where(F.col("_bucket").isin(touched))
            fetches = fetches.unionByName(known.select("_bucket", "url", fetch.alias("_f")))
        latest = fetches.groupBy("_bucket", "url").agg(F.max_by("_f", F.col("_f.fetched_at")).alias("_f"))
        replace_buckets(latest.select("_bucket", "url", "_f.*"), out, touched)

    run_until_caught_up(log, checkpoint, batch, output_mode="append")
    return read_mirror(spark, out).select("source", "url", "status", "fetched_at", "body")


def stream_html_scores(spark: SparkSession, html_path: str, out: str, checkpoint: str,
                       max_files: int | None = None, max_misses: int = 20) -> DataFrame:
    """The 2022 score table kept current from the result-page log.

    State per candidate number: whether it was ever found or missing, and the parsed page of its
    latest found fetch (pages are parsed before the state update, so no body is kept in state).
    After each micro-batch the stopping rule is re-applied to the candidate mirror, so hits past a
    board's end are dropped as soon as the end is known, and a late row can still move it.
    """
    log = _log_stream(spark, html_path, None, max_files, with_body=True)
    log = log.withColumn("_page", F.when(crawl.is_found(), H.page_scores("body")))
    state = log.where(F.col("candidate_no").isNotNull()).groupBy("source", "candidate_no").agg(
        *crawl.outcome_aggs(),
        F.max_by("_page", F.when(crawl.is_found(), F.struct("fetched_at", "url"))).alias("_page"),
    )
    mirror = out + "_candidates"

    def batch(changes: DataFrame, _batch_id: int) -> None:
        s = changes.sparkSession
        touched = upsert(s, changes, mirror, ["source", "candidate_no"], bucket=_board_bucket())
        if not touched:
            return
        cands = read_buckets(s, mirror, touched)
        outcomes = cands.select(
            "_bucket", "source", "candidate_no", crawl.board_of("candidate_no").alias("board_id"),
            crawl.ordinal_of("candidate_no").alias("ordinal"), crawl.outcome_from_aggs().alias("outcome"), "_page",
        )
        kept = crawl.annotate_runs(outcomes, max_misses=max_misses).where(
            (F.col("outcome") == "hit") & F.col("kept") & F.col("_page").getField("ok")
        )
        scores = kept.select(
            "_bucket",
            F.col("candidate_no").try_cast("bigint").alias("id"),
            *[F.col("_page").getField(x).alias(x) for x in S.SUBJECTS],
        ).withColumn("board_id", F.floor(F.col("id") / 1_000_000).cast("int"))
        replace_buckets(scores, out, touched)

    run_until_caught_up(state, checkpoint, batch)
    return read_mirror(spark, out).select(*S.SCORE_COLUMNS)


def stream_clean_scores(spark: SparkSession, feed_paths: dict[int, str], boards: DataFrame, out: str,
                        quarantine: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """The clean score table built incrementally from the yearly feeds.

    State per year and id: copies and, per subject, count, min and max. An id is clean while all
    its copies agree; once a differing copy arrives it moves to the quarantine table, even if its
    first version was already published.
    """
    parts = []
    for year, path in sorted(feed_paths.items()):
        raw = read_stream(spark, path, S.SCORE_FEED, max_files)
        conformed = conform_localized(raw) if year == 2022 else conform_suffixed(raw)
        parts.append(conformed.withColumn("year", F.lit(year).cast("int")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("id").isNotNull() & F.col("board_id").isNotNull()).select(
        "year", "id", "board_id", *[_in_range(x).alias(x) for x in S.SUBJECTS]
    )
    aggs = [F.count(F.lit(1)).alias("copies")]
    for x in S.SUBJECTS:
        aggs += [F.count(x).alias(f"_n_{x}"), F.min(x).alias(f"_lo_{x}"), F.max(x).alias(f"_hi_{x}")]
    state = rows.groupBy("year", "id", "board_id").agg(*aggs)
    mirror = out + "_versions"

    # Mirror and outputs are partitioned by year and a hash bucket of the id; a micro-batch
    # re-derives only the buckets it touched.
    bucket = F.col("year") * 100 + F.pmod(F.xxhash64("id"), F.lit(16))

    def batch(changes: DataFrame, _batch_id: int) -> None:
        s = changes.sparkSession
        touched = upsert(s, changes, mirror, ["year", "id"], bucket=bucket)
        if not touched:
            return
        v = read_buckets(s, mirror, touched)
        agree = F.lit(True)
        for x in S.SUBJECTS:
            agree = agree & ((F.col(f"_n_{x}") == 0) | (
                (F.col(f"_n_{x}") == F.col("copies")) & (F.col(f"_lo_{x}") == F.col(f"_hi_{x}"))))
        v = v.withColumn("_agree", agree)
        clean = with_province(
            v.where("_agree").select("_bucket", "year", "id", "board_id",
                                     *[F.col(f"_lo_{x}").alias(x) for x in S.SUBJECTS]),
            boards,
        )
        replace_buckets(clean.select("_bucket", "year", "id", "board_id", "province", *S.SUBJECTS), out, touched)
        replace_buckets(v.where(~F.col("_agree")).select("_bucket", "year", "id", "board_id", "copies"),
                        quarantine, touched)

    run_until_caught_up(state, checkpoint, batch)
    return read_mirror(spark, out).select("year", "id", "board_id", "province", *S.SUBJECTS)


def crawl_throughput_windows(spark: SparkSession, html_path: str, api_path: str, out: str, checkpoint: str,
                             max_files: int | None = None, minutes: int = 10) -> DataFrame:
    """Fetches per ten-minute UTC window and outcome class, per log.

    Windows never close, so a row counts however late it arrives: the state is one small row for
    each log and window. Each micro-batch upserts the windows it changed.
    """
    log = _log_stream(spark, html_path, api_path, max_files)
    counts = log.groupBy("source", F.window("fetched_at", f"{minutes} minutes")).agg(*crawl.window_counts())

    def batch(changes: DataFrame, _batch_id: int) -> None:
        rows = changes.select(
            "source", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "found", "not_found", "server_errors", "timeouts", "rows",
        )
        upsert(changes.sparkSession, rows, out, ["source", "window_start"])

    run_until_caught_up(counts, checkpoint, batch)
    return read_mirror(spark, out).select(
        "source", "window_start", "window_end", "found", "not_found", "server_errors", "timeouts", "rows"
    )


def crawl_sessions(spark: SparkSession, html_path: str, api_path: str, out: str, checkpoint: str,
                   max_files: int | None = None, gap_minutes: float = 15) -> DataFrame:
    """Activity sessions of each log, kept current as fetches arrive.

    Each micro-batch lands its fetch times in a compact table partitioned by log, UTC day and
    batch (a replayed batch replaces itself). A new fetch can only change the sessions within
    ``gap_minutes`` of it, so per log the batch recomputes sessions over one time range: its own
    span widened to the existing sessions it touches, reading only the landed days in that range.
    Sessions outside the range are kept as they are.
    """
    log = _log_stream(spark, html_path, api_path, max_files)
    landing = out + "_fetch_times"
    gap = F.expr(f"INTERVAL {int(gap_minutes * 60 * 1_000_000)} MICROSECONDS")
    cols = ["source", "session_start", "session_end", "rows", "candidates"]

    def batch(rows: DataFrame, batch_id: int) -> None:
        s = rows.sparkSession
        landed = rows.select("source", "candidate_no", "fetched_at").where(F.col("fetched_at").isNotNull()).withColumns(
            {"day": F.to_date(crawl.utc_floor("fetched_at", 86400)), "batch": F.lit(batch_id)}
        )
        (
            landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "day", "batch").parquet(landing)
        )
        spans = s.read.parquet(landing).where(F.col("batch") == batch_id).groupBy("source").agg(
            F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")
        )
        old = read_current(s, out, ROWS)
        if old is not None:
            touched = old.join(spans, "source").where(
                (F.col("session_end") >= F.col("lo") - gap) & (F.col("session_start") <= F.col("hi") + gap)
            )
            widened = touched.groupBy("source").agg(
                F.min("session_start").alias("s_lo"), F.max("session_end").alias("s_hi")
            )
            spans = spans.join(widened, "source", "left").select(
                "source", F.least("lo", F.coalesce("s_lo", "lo")).alias("lo"),
                F.greatest("hi", F.coalesce("s_hi", "hi")).alias("hi"),
            )
        ranges = [(r["source"], r["lo"], r["hi"]) for r in spans.collect()]
        if not ranges:
            return
        parts = []
        for source, lo, hi in ranges:
            # Days only prune the read (widened by a day against time-zone edges); the time
            # range selects the rows.
            day_lo, day_hi = lo.date() - datetime.timedelta(days=1), hi.date() + datetime.timedelta(days=1)
            part = s.read.parquet(landing).where(
                (F.col("source") == source) & F.col("day").between(day_lo, day_hi)
                & F.col("fetched_at").between(lo, hi)
            )
            parts.append(part.select("source", "candidate_no", "fetched_at"))
        fresh = parts[0]
        for p in parts[1:]:
            fresh = fresh.unionByName(p)
        sessions = crawl.crawl_sessions(fresh, gap_minutes).select(*cols)
        if old is not None:
            keep = F.lit(True)
            for source, lo, hi in ranges:
                keep = keep & ~((F.col("source") == source) & F.col("session_start").between(lo, hi))
            sessions = old.where(keep).unionByName(sessions)
        publish({ROWS: sessions}, out)

    run_until_caught_up(log, checkpoint, batch, output_mode="append")
    return read_current(spark, out, ROWS).select(*cols)


def stream_board_progress(spark: SparkSession, html_path: str, api_path: str, out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """New candidates found per log, board and UTC hour. State per candidate: its first found
    time, so re-fetches and repeats never count again and an earlier late row moves it."""
    log = _log_stream(spark, html_path, api_path, max_files)
    state = log.where(crawl.is_found() & F.col("candidate_no").isNotNull()).groupBy("source", "candidate_no").agg(
        F.min("fetched_at").alias("first_found")
    )
    mirror = out + "_first_found"

    def batch(changes: DataFrame, _batch_id: int) -> None:
        s = changes.sparkSession
        touched = upsert(s, changes, mirror, ["source", "candidate_no"], bucket=_board_bucket())
        if not touched:
            return
        progress = crawl.board_progress(read_buckets(s, mirror, touched)).withColumn("_bucket", _board_bucket_of_board())
        replace_buckets(progress, out, touched)

    run_until_caught_up(state, checkpoint, batch)
    return read_mirror(spark, out).select("source", "board_id", "hour_start", "new_found")


def board_completion_events(spark: SparkSession, html_path: str, api_path: str, out: str, checkpoint: str,
                            max_files: int | None = None, max_misses: int = 20) -> DataFrame:
    """Where and when each board's candidate range ended under the stopping rule, per log.

    State per candidate: whether it was found or missing and its earliest 404 time; the run
    state of each board is re-derived from the candidate mirror after every micro-batch.
    """
    log = _log_stream(spark, html_path, api_path, max_files)
    state = log.where(F.col("candidate_no").isNotNull()).groupBy("source", "candidate_no").agg(
        *crawl.completion_state_aggs()
    )
    mirror = out + "_candidates"

    def batch(changes: DataFrame, _batch_id: int) -> None:
        s = changes.sparkSession
        touched = upsert(s, changes, mirror, ["source", "candidate_no"], bucket=_board_bucket())
        if not touched:
            return
        events = crawl.board_completion_events(read_buckets(s, mirror, touched), max_misses)
        replace_buckets(events.withColumn("_bucket", _board_bucket_of_board()), out, touched)

    run_until_caught_up(state, checkpoint, batch)
    return read_mirror(spark, out).select("source", "board_id", "end_ordinal", "last_kept_hit", "ended_at")
