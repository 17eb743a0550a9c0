"""One function per published table or report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as Parquet: ``exam_boards``, ``html_fetches``,
``api_fetches``, ``score_feed_2022`` and ``score_feed_2023``. Reports are built from the clean
score table, itself built lazily from the feeds, so each report is a single Spark plan. Jobs that
publish write under :func:`scorelake.config.dataset_path` and return what they published.
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.config import checkpoint_root, dataset_path, table_path
from scorelake.functions import board_id_of
from scorelake.functions.api import fields_scores
from scorelake.operators import approx, blocks, clean, crawl, follow_up, models, reports, sampling
from scorelake.operators.boards import clean_board_names as _clean_board_names
from scorelake.operators.conform import etl_scores_localized as _etl_localized
from scorelake.plans import inputs, jobs, refresh
from scorelake.sources import read_api_fetches, read_exam_boards, read_html_fetches, read_score_feed
from scorelake.sources.versions import publish, read_current
from scorelake.streaming import crawl_ranges, score_counts
from scorelake.streaming import jobs as sj

# The crawled sites: the 2022 result-page site and the 2023 lookup API.
HTML_HOST = "diemthi.example.vn"
API_HOST = "api.tracuu.example.net"
URL_TEMPLATES = {
    2022: "https://diemthi.example.vn/giao-duc/diem-thi/2022/{candidate_no}.html",
    2023: "https://api.tracuu.example.net/v2/lookup?id={candidate_no}",
}


def _logs(spark: SparkSession, data_dir: str, cols=("source", "candidate_no", "url", "status", "fetched_at")) -> DataFrame:
    return crawl.both_logs(read_html_fetches(spark, data_dir), read_api_fetches(spark, data_dir), cols)


def _parsed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """The table of parsed lookups of one log, brought up to date."""
    log = crawl.html_log(read_html_fetches(spark, data_dir)) if source == "html" else crawl.api_log(read_api_fetches(spark, data_dir))
    return jobs.take_in_lookups(log, dataset_path(spark, data_dir, "lookups"), source).drop("batch")


# ---- Board dimension and score tables -------------------------------------------------------


def clean_board_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board dimension with clean ASCII province names, one row per board."""
    return _clean_board_names(read_exam_boards(spark, data_dir))


def etl_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board list in its legacy published layout (id, folded name with 7 characters cut)."""
    return jobs.publish_boards(spark, read_exam_boards(spark, data_dir), dataset_path(spark, data_dir, "boards"))


def etl_scores_localized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 2022 feed conformed and published as the 2022 score table, sorted by id."""
    feed = read_score_feed(spark, data_dir, 2022)
    return jobs.publish_scores(feed, 2022, dataset_path(spark, data_dir, "scores_2022"))


def etl_scores_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 2023 feed conformed and published as the 2023 score table, sorted by id."""
    feed = read_score_feed(spark, data_dir, 2023)
    return jobs.publish_scores(feed, 2023, dataset_path(spark, data_dir, "scores_2023"))


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yearly score tables stacked by column name with the exam year."""
    return inputs.stacked_scores(spark, data_dir)


def with_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked score rows with each candidate's province (NULL when the board is not listed)."""
    return clean.with_province(inputs.stacked_scores(spark, data_dir), inputs.boards(spark, data_dir))


def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trustworthy row per candidate and year, published partitioned by year; conflicting
    ids go to a quarantine table."""
    return jobs.publish_clean_scores(
        spark, inputs.stacked_scores(spark, data_dir), inputs.boards(spark, data_dir),
        dataset_path(spark, data_dir, "clean"),
    ).select("year", "id", "board_id", "province", *S.SUBJECTS)


def scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean scores with one row per candidate and subject taken."""
    return inputs.long(spark, data_dir)


def validate_score_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both feeds that fail validation, with the first reason; the rest pass on."""
    feeds = {y: read_score_feed(spark, data_dir, y) for y in (2022, 2023)}
    return jobs.validate_and_quarantine(
        spark, feeds, inputs.boards(spark, data_dir),
        dataset_path(spark, data_dir, "validated"),
    )


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids exported more than once in a year's feed, and whether the copies agree."""
    return clean.duplicate_candidates(inputs.stacked_scores(spark, data_dir))


def board_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed boards against boards that have candidates, per year."""
    return clean.board_coverage(inputs.clean(spark, data_dir), inputs.boards(spark, data_dir))


# ---- Reports ----------------------------------------------------------------------------------


def province_candidates_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candidates each province had in each year and their mean mathematics score."""
    return reports.province_candidates_math(inputs.clean(spark, data_dir))


def subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takers, mean, median, minimum and maximum per year, subject and province, plus national rows."""
    return reports.subject_summary(inputs.long(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histogram per year and subject in quarter-point bins: the season's score-spectrum charts."""
    return reports.score_distribution(inputs.long(spark, data_dir))


def province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten provinces by mean score per year and subject, ties to the smaller board id."""
    return reports.province_ranking(inputs.long(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in mean score and takers per subject and province from 2022 to 2023."""
    return reports.year_over_year(inputs.long(spark, data_dir))


def subject_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each province's candidates who sat each subject, per year."""
    return reports.subject_participation(inputs.clean(spark, data_dir))


def exam_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates per province and year by combined paper: natural, social, both or core only."""
    return reports.exam_track_split(inputs.clean(spark, data_dir))


def perfect_and_failing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perfect tens and eliminating marks (at most 1.0) per year, subject and province."""
    return reports.perfect_and_failing_scores(inputs.long(spark, data_dir))


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles (10, 25, 50, 75, 90) per year and subject."""
    return reports.score_percentiles(inputs.long(spark, data_dir))


def province_subject_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per year and province with the mean of every subject."""
    return reports.province_subject_pivot(inputs.clean(spark, data_dir))


def subject_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of subjects per year, over candidates who sat both."""
    return reports.subject_correlations(inputs.clean(spark, data_dir))


def candidate_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's share of the year's takers of a subject who scored lower."""
    return reports.candidate_percentile_rank(inputs.long(spark, data_dir))


def score_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent score per year and subject (lowest on ties)."""
    return reports.score_mode(inputs.long(spark, data_dir))


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest gap between each subject's 2022 and 2023 cumulative score shares (KS distance)."""
    return reports.distribution_shift(inputs.long(spark, data_dir))


def score_equating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2022 score mapped to the 2023 score at the same national percentile, per subject."""
    return reports.score_equating(inputs.long(spark, data_dir))


def identical_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of one board and year with identical full score sheets, for review."""
    return reports.identical_score_profiles(inputs.clean(spark, data_dir))


def outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores more than three standard deviations from their board's mean in that subject and year."""
    return reports.outlier_scores(inputs.long(spark, data_dir))


def suspicious_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each board's share of top scores against the rest of the country, to expose tampered results."""
    return reports.suspicious_top_scores(inputs.long(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the clean scores once, then the dashboard and the histogram from that table."""
    return jobs.publish_dashboard(clean_scores(spark, data_dir), dataset_path(spark, data_dir, "dashboard"))


def block_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's totals for the five common admission subject combinations."""
    return blocks.block_scores(inputs.clean(spark, data_dir))


def _blocks_with_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.block_scores(inputs.clean(spark, data_dir), keep=("province",))


def block_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """National top 100 candidates per year and admission block, ties to the smaller id."""
    return blocks.block_top_candidates(_blocks_with_province(spark, data_dir))


def province_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top scorer of each province, year and admission block, ties all kept."""
    return blocks.province_top_scorers(_blocks_with_province(spark, data_dir))


def block_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with exactly, and with at least, each block total: the cut-off table."""
    return blocks.block_score_distribution(blocks.block_scores(inputs.clean(spark, data_dir)))


def block_cutoff_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals needed to be in the top 1%, 5%, 10% and 25% of each year's admission block."""
    return blocks.block_cutoff_bands(blocks.block_scores(inputs.clean(spark, data_dir)))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate national deciles per year and subject in one pass (rank error under 1%)."""
    return approx.approx_score_quantiles(inputs.long(spark, data_dir))


def approx_province_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median per year, subject and province (rank error under 1%)."""
    return approx.approx_province_medians(inputs.long(spark, data_dir))


def approx_distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct found candidates per log and board (HyperLogLog sketch)."""
    found = _logs(spark, data_dir).where(crawl.is_found()).withColumn("board_id", crawl.board_of("candidate_no"))
    return approx.approx_distinct(found.where(F.col("candidate_no").isNotNull()), ["source", "board_id"],
                                  "candidate_no", "approx_candidates")


def stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible sample of the clean table with the same fraction from every board and year."""
    return sampling.stratified_sample(inputs.clean(spark, data_dir), ["year", "board_id"], fraction, seed)


def score_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means score profiles per year over mathematics, literature and foreign language."""
    return models.kmeans_profiles(inputs.clean(spark, data_dir))


def language_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of foreign-language scores on mathematics and literature, per year."""
    return models.ols_fit(inputs.clean(spark, data_dir))


def subject_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each subject's mean would be if every candidate had sat it."""
    return models.subject_difficulty(inputs.clean(spark, data_dir))


def track_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression predicting the natural or social track, scored on held-out candidates."""
    return models.track_classifier(inputs.clean(spark, data_dir))


def missing_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted foreign-language scores for candidates without one, with filled block totals."""
    return models.impute_foreign_language(inputs.clean(spark, data_dir))


# ---- Crawl logs -------------------------------------------------------------------------------


def _listed_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exam_boards(spark, data_dir).select(F.trim("board_code").try_cast("int").alias("board_id"))


def candidate_grid(spark: SparkSession, data_dir: str, year: int = 2022, max_ordinal: int = 1000) -> DataFrame:
    """Every lookup a crawl of ``year`` must make, up to ``max_ordinal`` per board."""
    return crawl.candidate_grid(_listed_boards(spark, data_dir), URL_TEMPLATES[year], max_ordinal)


def resume_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup a stopped crawl still has to make: failed, skipped and next ones."""
    templates = {"html": URL_TEMPLATES[2022], "api": URL_TEMPLATES[2023]}
    return follow_up.resume_crawl(_logs(spark, data_dir), _listed_boards(spark, data_dir), templates)


def recrawl_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards ranked for a follow-up crawl by unanswered lookups, dropped late hits and holes."""
    return follow_up.recrawl_priority(_logs(spark, data_dir))


def resolve_responses(spark: SparkSession, data_dir: str, max_ordinal: int = 1000) -> DataFrame:
    """Each 2022 request of the candidate grid with its stored response."""
    grid = candidate_grid(spark, data_dir, 2022, max_ordinal)
    # Pages outside the grid are left out before any page body is shuffled.
    asked = crawl.ordinal_of("candidate_no").between(1, max_ordinal)
    return crawl.resolve_responses(grid, read_html_fetches(spark, data_dir).where(asked))


def miss_run_cutoff(spark: SparkSession, data_dir: str, max_misses: int = 20) -> DataFrame:
    """The stopping rule over the 2022 log: each candidate's outcome, miss run and whether it is kept."""
    return crawl.miss_run_cutoff(read_html_fetches(spark, data_dir), max_misses)


def response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and board: outcome counts, longest miss run, where the range ends, dropped late hits."""
    return crawl.response_stats(_logs(spark, data_dir))


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups that never got an answer (only 5xx or timeouts), for a follow-up crawl."""
    return crawl.retry_queue(_logs(spark, data_dir))


def ordinal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes inside each board's candidate range, per log."""
    return crawl.ordinal_gaps(_logs(spark, data_dir))


def fetch_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each log: volume, repeats, distinct lookups and outcome classes."""
    return crawl.fetch_log_quality(_logs(spark, data_dir))


def allowed_host_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups made against the expected site or API host or their subdomains."""
    return crawl.allowed_host_fetches(_logs(spark, data_dir), {"html": HTML_HOST, "api": API_HOST})


# ---- Refresh, reconciliation and merge --------------------------------------------------------


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two score tables and the board table only when all three inputs are present."""
    inputs_ = {
        "scores_2022": table_path(data_dir, "score_feed_2022"),
        "scores_2023": table_path(data_dir, "score_feed_2023"),
        "boards": table_path(data_dir, "exam_boards"),
    }
    return refresh.gated_refresh(spark, inputs_, dataset_path(spark, data_dir, "gated"))


# ---- Incremental (streaming) jobs ------------------------------------------------------------


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Output table and streaming checkpoint of an incremental job over ``data_dir``.

    The checkpoint is named after the output table's location, so progress recorded for one
    output never applies to another.
    """
    out = dataset_path(spark, data_dir, "streams", name)
    digest = hashlib.sha1(out.encode("utf-8")).hexdigest()[:16]
    return out, f"{checkpoint_root(spark)}/streams/v2/{name}-{digest}"


def _log_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "html_fetches"), table_path(data_dir, "api_fetches")


def stream_fetch_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response archive (latest answered fetch per URL), kept current from both logs."""
    out, ckpt = _stream_paths(spark, data_dir, "fetch_archive")
    return sj.stream_fetch_archive(spark, *_log_paths(data_dir), out, ckpt)


def stream_html_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2022 score table kept current from the result-page log."""
    out, ckpt = _stream_paths(spark, data_dir, "html_scores")
    return sj.stream_html_scores(spark, _log_paths(data_dir)[0], out, ckpt)


def stream_clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean score table built incrementally from both feeds."""
    out, ckpt = _stream_paths(spark, data_dir, "clean_scores")
    feeds = {y: table_path(data_dir, f"score_feed_{y}") for y in (2022, 2023)}
    return sj.stream_clean_scores(spark, feeds, inputs.boards(spark, data_dir), out, out + "_quarantine", ckpt)


def crawl_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches per ten-minute window and outcome class, per log, counted as they stream in."""
    out, ckpt = _stream_paths(spark, data_dir, "throughput_windows")
    return sj.crawl_throughput_windows(spark, *_log_paths(data_dir), out, ckpt)


def crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions of each log separated by quiet spells of more than 15 minutes."""
    out, ckpt = _stream_paths(spark, data_dir, "crawl_sessions")
    return sj.crawl_sessions(spark, *_log_paths(data_dir), out, ckpt)


def stream_board_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """New candidates found per log, board and hour, as lookups stream in."""
    out, ckpt = _stream_paths(spark, data_dir, "board_progress")
    return sj.stream_board_progress(spark, *_log_paths(data_dir), out, ckpt)


def board_completion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where each board's candidate range ended, per log, as lookups stream in."""
    out, ckpt = _stream_paths(spark, data_dir, "completion_events")
    return sj.board_completion_events(spark, *_log_paths(data_dir), out, ckpt)


def stream_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candidates have each score, kept current from both feeds, with the subject reports built from it."""
    out, ckpt = _stream_paths(spark, data_dir, "score_counts")
    feeds = {y: table_path(data_dir, f"score_feed_{y}") for y in (2022, 2023)}
    counts = score_counts.stream_score_counts(spark, feeds, out, ckpt)
    jobs.publish_subject_reports(counts, inputs.boards(spark, data_dir), f"{out}_reports")
    return counts


def stream_crawl_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of candidate numbers with the same outcome, per log and board, kept current as lookups stream in."""
    out, ckpt = _stream_paths(spark, data_dir, "crawl_ranges")
    return crawl_ranges.stream_crawl_ranges(spark, *_log_paths(data_dir), out, ckpt)
