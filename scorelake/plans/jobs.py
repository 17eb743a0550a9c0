"""Jobs that publish tables. Each replaces what it published before, in one step, so reruns are idempotent
and a run that fails leaves the earlier tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators.boards import etl_boards
from scorelake.config import materialize
from scorelake.operators.clean import clean_from_versions, clean_versions, conflicts_from_versions, scores_long, validate_feed, with_province
from scorelake.operators.conform import conform_year, sort_by_id
from scorelake.operators.crawl import is_found
from scorelake.operators.extract import LOOKUP, localized_feed, parse_lookups, suffixed_feed
from scorelake.operators.reports import board_dashboard, province_ranking, score_distribution, subject_summary, year_over_year
from scorelake.sources.readers import feed_records
from scorelake.sources.sinks import export_json_feed
from scorelake.sources.versions import publish, publish_files, read_current

SCORES, BOARDS, FEED = "scores", "boards", "feed"


def publish_scores(raw: DataFrame, year: int, target: str) -> DataFrame:
    """Conform a raw feed of ``year``, replace the published score table at ``target`` and return its
    rows in the order of their ids.

    The conformed rows are materialised before the global sort: the sort samples its input to
    choose id ranges, and would otherwise parse every JSON record twice. The sorted rows are too, as
    files of a table are read in any order and would have to be sorted again.
    """
    ordered = materialize(sort_by_id(materialize(conform_year(raw, year))))
    publish({SCORES: ordered}, target)
    return ordered


def publish_boards(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Replace the published board table (legacy layout) at ``target``."""
    publish({BOARDS: etl_boards(raw)}, target)
    return read_current(spark, target, BOARDS)


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """A written JSON Lines feed as ``record`` rows (one JSON object per line)."""
    return feed_records(spark.read.text(path).withColumnRenamed("value", "record"))


def write_localized_feed(scores: DataFrame, target: str) -> str:
    """Replace the raw 2022 feed (JSON Lines keyed by the site's labels) under ``target``; returns its folder."""
    return publish_files(scores.sparkSession, target, FEED, lambda path: export_json_feed(localized_feed(scores), path))


def refresh_scores_from_html(spark: SparkSession, scores: DataFrame, feed_target: str, table_target: str) -> DataFrame:
    """Scores of kept candidates -> raw 2022 feed (JSON Lines keyed by the site's labels) -> published
    2022 score table. The table is built from the written feed, as a later run would read it."""
    return publish_scores(read_text_feed(spark, write_localized_feed(scores, feed_target)), 2022, table_target)


def write_suffixed_feed(fields: DataFrame, target: str) -> str:
    """Replace the raw 2023 feed (one JSON object per candidate) under ``target``; returns its folder."""
    return publish_files(fields.sparkSession, target, FEED, lambda path: suffixed_feed(fields).write.text(path))


def refresh_scores_from_api(spark: SparkSession, fields: DataFrame, feed_target: str, table_target: str) -> DataFrame:
    """Score maps of kept candidates -> raw 2023 feed (one JSON object per candidate) -> published 2023
    score table."""
    return publish_scores(read_text_feed(spark, write_suffixed_feed(fields, feed_target)), 2023, table_target)


def take_in_lookups(log: DataFrame, target: str, name: str) -> DataFrame:
    """The table ``name`` of parsed lookups under ``target``, after adding those of ``log`` that it lacks.

    Only bodies of new lookups are read and parsed; without any, nothing is written. Known lookups are
    told by their URL and time. Jobs that run at the same time may each add the same lookups, so the table is
    returned with every lookup once. That leaves out the log's own repeats too, so they are written as they come,
    without a shuffle of their own.
    """
    spark, found = log.sparkSession, log.where(is_found())
    known = read_current(spark, target, name)
    if known is not None:
        new = materialize(found.select(LOOKUP).distinct().join(known.select(LOOKUP), LOOKUP, "left_anti"))
        time = F.unix_micros("fetched_at")
        first, last = new.agg(F.min(time), F.max(time)).first()
        if first is None:
            return known.dropDuplicates(LOOKUP)
        # Logs are roughly in time order, so the time range spares most of their bodies the join.
        span = F.col("fetched_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        found = found.where(span).join(new, LOOKUP, "left_semi")
    batch = uuid.uuid4().hex
    publish({name: parse_lookups(found, repeats=True).withColumn("batch", F.lit(batch))}, target, by="batch", parts=[batch])
    return read_current(spark, target, name).dropDuplicates(LOOKUP)


def publish_clean_scores(spark: SparkSession, stacked: DataFrame, boards: DataFrame, target: str) -> DataFrame:
    """Publish the clean score table (``scores``) and the conflicting ids (``quarantine``) under
    ``target``, both partitioned by year and together. The per-candidate versions are computed
    once and both tables come from them."""
    versions = materialize(clean_versions(stacked))
    tables = {"scores": clean_from_versions(versions, boards), "quarantine": conflicts_from_versions(versions)}
    publish(tables, target, by="year")
    return read_current(spark, target, "scores")


def publish_dashboard(published: DataFrame, target: str) -> DataFrame:
    """Replace the tables ``dashboard`` and ``score_distribution`` under ``target``, together, with
    figures of the published clean scores."""
    long = scores_long(published)
    publish({"dashboard": board_dashboard(published, long), "score_distribution": score_distribution(long)}, target)
    return read_current(published.sparkSession, target, "dashboard")


def publish_subject_reports(counts: DataFrame, boards: DataFrame, target: str) -> None:
    """Replace the subject reports under ``target``, together, with figures of a table of score counts."""
    counts = with_province(counts, boards)
    reports = (subject_summary, score_distribution, province_ranking, year_over_year)
    publish({report.__name__: report(counts) for report in reports}, target)


def validate_and_quarantine(spark: SparkSession, feeds: dict[int, DataFrame], boards: DataFrame,
                            target: str) -> DataFrame:
    """Validate the raw feeds record by record. Under ``target``, failing records go to
    ``quarantine`` with their first failing reason, the others on unchanged to ``passed``, both
    partitioned by year and published together. Returns the failing records of this run."""
    checked = None
    for year, raw in sorted(feeds.items()):
        v = validate_feed(raw, year, boards)
        checked = v if checked is None else checked.unionByName(v)
    checked = materialize(checked)
    failed = checked.where(F.col("reason").isNotNull()).select("year", "record", "reason")
    passed = checked.where(F.col("reason").isNull()).select("year", "record")
    publish({"quarantine": failed, "passed": passed}, target, by="year")
    return read_current(spark, target, "quarantine")
