"""Shared inputs of the jobs: the conformed yearly tables, the board dimension and the clean
score table, each built lazily from the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators.boards import clean_board_names
from scorelake.operators.clean import clean_scores, scores_long, union_years
from scorelake.operators.conform import conform_localized, conform_suffixed
from scorelake.sources import read_exam_boards, read_score_feed


def boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board dimension: one row per board with its clean ASCII province name."""
    return clean_board_names(read_exam_boards(spark, data_dir))


def stacked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yearly score tables, conformed and stacked with ``year``; every record kept."""
    return union_years(
        {
            2022: conform_localized(read_score_feed(spark, data_dir, 2022)),
            2023: conform_suffixed(read_score_feed(spark, data_dir, 2023)),
        }
    )


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean score table (one row per year and candidate), built lazily from the feeds."""
    return clean_scores(stacked_scores(spark, data_dir), boards(spark, data_dir))


def long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean scores with one row per year, candidate and subject taken."""
    return scores_long(clean(spark, data_dir))
