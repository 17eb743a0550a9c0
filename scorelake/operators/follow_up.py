"""What a follow-up crawl still has to ask for, and which found candidates were lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.operators.crawl import MAX_MISSES, annotate_runs, lookup_outcomes, numbered, request_url
from scorelake.operators.extract import latest_found


def resume_crawl(log: DataFrame, boards: DataFrame, templates: dict[str, str], max_misses: int = MAX_MISSES) -> DataFrame:
    """Every lookup a stopped crawl still has to make, with its ``reason``.

    Up to a board's end, or its largest ordinal looked up while the end isn't reached: ordinals that
    only failed (``retry``) and those never asked for (``skipped``). After that, for boards without an
    end: as many ordinals as complete the run of misses that would end them (``next``).

    ``templates`` holds the URL template of each source. Boards are those of ``boards`` and of the log.
    """
    runs = annotate_runs(lookup_outcomes(log), max_misses=max_misses)
    seen = runs.groupBy("source", "board_id").agg(
        F.min("end_ordinal").alias("_end"), F.max("ordinal").alias("_top"), F.max_by("miss_run", "ordinal").alias("_run")
    )
    listed = boards.select("board_id").where(F.col("board_id").isNotNull()).distinct().select(
        F.explode(F.array(*[F.lit(s) for s in templates])).alias("source"), "board_id"
    )
    last = F.coalesce("_end", "_top", F.lit(0))
    more = F.when(F.col("_end").isNull(), max_misses + 1 - F.coalesce("_run", F.lit(0))).otherwise(0)
    spans = listed.join(seen, ["source", "board_id"], "full").select(
        "source", "board_id", last.alias("_last"), F.least(last + more, F.lit(S.MAX_ORDINAL)).alias("_upto")
    )
    asked = runs.groupBy("source", "board_id", "ordinal").agg(F.min(F.col("outcome") == "error").alias("_failed"))
    reason = (
        F.when(F.col("ordinal") > F.col("_last"), "next")
        .when(F.col("_failed").isNull(), "skipped")
        .when(F.col("_failed"), "retry")
    )
    due = numbered(spans, "_upto").join(asked, ["source", "board_id", "ordinal"], "left").withColumn("reason", reason)
    url = F.coalesce(*[F.when(F.col("source") == s, request_url(t)) for s, t in templates.items()])
    return due.where(F.col("reason").isNotNull()).select("source", "board_id", "ordinal", "candidate_no", url.alias("url"), "reason")


def recrawl_priority(log: DataFrame) -> DataFrame:
    """Boards of each source ranked for a follow-up crawl: most unanswered lookups first, then most
    hits dropped after the board's end, then most ordinals missing between two hits."""
    hit = F.col("outcome") == "hit"
    per_board = annotate_runs(lookup_outcomes(log)).groupBy("source", "board_id").agg(
        F.count_if(F.col("outcome") == "error").alias("unanswered"),
        F.count_if(hit & ~F.col("kept")).alias("dropped_hits"),
        F.coalesce(F.sum(F.when(hit, F.col("ordinal") - F.col("prev_hit") - 1)), F.lit(0)).alias("missing_ordinals"),
    )
    worst = [F.col(c).desc() for c in ("unanswered", "dropped_hits", "missing_ordinals")]
    rank = F.row_number().over(Window.partitionBy("source").orderBy(*worst, "board_id"))
    return per_board.select("source", "board_id", rank.alias("rank"), "unanswered", "dropped_hits", "missing_ordinals")


def lost_candidates(answers: DataFrame) -> DataFrame:
    """Found candidates of parsed lookups whose scores reach no score table, with the first reason that applies.

    ``past_end``: found after the board's range ended; ``unreadable``: the latest answer gives no
    record; ``no_scores``: its record holds no score. ``recoverable`` tells whether any stored answer
    of the candidate holds a score.
    """
    readable = F.col("has_body") & F.col("scores").isNotNull()
    scored = readable & F.coalesce(*[F.col("scores").getField(s) for s in S.SUBJECTS]).isNotNull()
    log = answers.select(
        "source", "candidate_no", "url", "status", "fetched_at", readable.alias("_readable"), scored.alias("_scored")
    )
    latest = latest_found(F.struct("fetched_at", "_readable", "_scored"))
    found = lookup_outcomes(log, extra_aggs=[latest.alias("_latest"), F.max("_scored").alias("recoverable")])
    reason = (
        F.when(~F.col("kept"), "past_end")
        .when(~F.col("_latest._readable"), "unreadable")
        .when(~F.col("_latest._scored"), "no_scores")
    )
    hits = annotate_runs(found).where(F.col("outcome") == "hit").withColumn("reason", reason)
    return hits.where(F.col("reason").isNotNull()).select(
        "source", "candidate_no", "reason", F.col("_latest.fetched_at").alias("found_at"), "recoverable"
    )
