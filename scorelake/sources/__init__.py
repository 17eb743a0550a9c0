"""Readers of the raw inputs and writers of the published tables."""

from scorelake.sources.readers import (
    read_api_fetches,
    read_exam_boards,
    read_html_fetches,
    read_score_feed,
    scan_csv,
    scan_json,
)

__all__ = [
    "read_api_fetches",
    "read_exam_boards",
    "read_html_fetches",
    "read_score_feed",
    "scan_csv",
    "scan_json",
]
