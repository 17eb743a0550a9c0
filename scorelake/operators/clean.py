"""Stacking, cleaning and validating the yearly score tables.

Deduplication groups by ``(year, id)``. Whether a candidate's copies agree is decided with the
minimum and maximum of the score tuple (NULL fields compare equal), which Spark aggregates
partially on the map side, so each candidate costs one small row in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.functions import board_id_of, decimal_or_null, trim_blank, whole_number_or_null
from scorelake.operators.conform import parse_records

YEARS = (2022, 2023)

def _score_struct() -> F.Column:
    return F.struct(*[F.col(s) for s in S.SUBJECTS])


def union_years(tables_by_year: dict[int, DataFrame]) -> DataFrame:
    """Stack yearly score tables by column name and add ``year`` in front. Rows are kept as they are."""
    out = None
    for year, df in sorted(tables_by_year.items()):
        part = df.select(F.lit(year).cast("int").alias("year"), *S.SCORE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def with_province(scores: DataFrame, boards: DataFrame) -> DataFrame:
    """Add the board's province to each score row, keeping rows whose board is not listed.

    ``boards`` is the one-row-per-board dimension (:func:`clean_board_names`), so the join never
    adds rows. It is tiny, and Spark broadcasts it after checking its size.
    """
    cols = scores.columns
    return scores.join(boards.select("board_id", "province"), "board_id", "left").select(*cols, "province")


def _in_range(c: str) -> F.Column:
    return F.when(F.col(c).between(0.0, 10.0), F.col(c))


def _agree(c: str) -> F.Column:
    """True when every copy holds the same value of ``c`` (all NULL, or all equal and non-NULL)."""
    return (F.col(f"_n_{c}") == 0) | (
        (F.col(f"_n_{c}") == F.col("copies")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}"))
    )


def clean_versions(stacked: DataFrame) -> DataFrame:
    """One row per year and id: ``copies``, ``agree`` (all copies hold the same score tuple) and
    the candidate's scores.

    Rows with NULL id or board are dropped and scores outside 0-10 become NULL first. Agreement is
    decided per subject from count, min and max, which are exact and aggregate partially on the
    map side in a hash aggregate.
    """
    valid = stacked.where(F.col("id").isNotNull() & F.col("board_id").isNotNull()).select(
        "year", "id", "board_id", *[_in_range(s).alias(s) for s in S.SUBJECTS]
    )
    aggs = [F.count(F.lit(1)).alias("copies")]
    for s in S.SUBJECTS:
        aggs += [F.count(s).alias(f"_n_{s}"), F.min(s).alias(f"_lo_{s}"), F.max(s).alias(f"_hi_{s}")]
    g = valid.groupBy("year", "id", "board_id").agg(*aggs)
    agree = F.lit(True)
    for s in S.SUBJECTS:
        agree = agree & _agree(s)
    return g.select("year", "id", "board_id", "copies", agree.alias("agree"),
                    *[F.col(f"_lo_{s}").alias(s) for s in S.SUBJECTS])


def clean_from_versions(versions: DataFrame, boards: DataFrame) -> DataFrame:
    """The clean rows of :func:`clean_versions` output, with their province."""
    rows = versions.where("agree").select("year", "id", "board_id", *S.SUBJECTS)
    return with_province(rows, boards).select("year", "id", "board_id", "province", *S.SUBJECTS)


def conflicts_from_versions(versions: DataFrame) -> DataFrame:
    """The candidates of :func:`clean_versions` output whose copies disagree."""
    return versions.where(~F.col("agree")).select("year", "id", "board_id", "copies")


def clean_scores(stacked: DataFrame, boards: DataFrame) -> DataFrame:
    """One trustworthy row per year and candidate.

    Exact repeats collapse; a candidate whose copies hold different score tuples is dropped (see
    :func:`conflicts_from_versions`). The province comes from the board dimension, NULL when unlisted.
    """
    return clean_from_versions(clean_versions(stacked), boards)


def scores_long(clean: DataFrame) -> DataFrame:
    """One row per year, candidate and subject taken (a score of 0 is kept)."""
    return (
        clean.unpivot(["year", "id", "board_id", "province"], S.SUBJECTS, "subject", "score")
        .where(F.col("score").isNotNull())
    )


def duplicate_candidates(stacked: DataFrame) -> DataFrame:
    """Ids exported more than once in a year: ``copies`` and distinct score tuples ``versions``."""
    return (
        stacked.where(F.col("id").isNotNull())
        .groupBy("year", "id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(_score_struct()).alias("versions"))
        .where(F.col("copies") > 1)
    )


def board_coverage(clean: DataFrame, boards: DataFrame, years=YEARS) -> DataFrame:
    """Listed boards against boards that have candidates, per year.

    A listed board without candidates gets 0; a board with candidates that is not listed gets
    ``listed = false`` and a NULL province.
    """
    listed = boards.select(
        F.explode(F.array(*[F.lit(y) for y in years])).alias("year"), "board_id", "province", F.lit(True).alias("listed")
    )
    counts = clean.groupBy("year", "board_id").agg(F.count(F.lit(1)).alias("candidates"))
    return listed.join(counts, ["year", "board_id"], "full").select(
        F.col("year").cast("int").alias("year"),
        "board_id",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "province",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def validate_feed(raw: DataFrame, year: int, boards: DataFrame) -> DataFrame:
    """Each record of a yearly feed with the first reason it fails (NULL when it passes).

    The reasons, in order: ``not_json`` (not a JSON object), ``bad_id`` (no whole-number id from
    1,000,000 to 99,999,999), ``unknown_board`` (board not in the board dimension), ``bad_score``
    (a subject value that is neither null, blank nor a number from 0 to 10) and ``conflict``
    (another record of the year has the same id and different scores).
    """
    record_schema, keys = (
        (S.LOCALIZED_RECORD, S.LOCALIZED_LABELS) if year == 2022 else (S.SUFFIXED_RECORD, S.SUFFIXED_KEYS)
    )
    parsed = parse_records(raw, record_schema, keys).select(
        F.lit(year).cast("int").alias("year"),
        "record",
        F.col("_is_object").alias("is_object"),
        whole_number_or_null("_id_text").alias("id"),
        *[f"_v{i}" for i in range(len(keys))],
    )
    values = [F.col(f"_v{i}") for i in range(len(keys))]
    numbers = [decimal_or_null(v) for v in values]
    blank = [trim_blank(v) == "" for v in values]
    bad_score = F.lit(False)
    for v, n, b in zip(values, numbers, blank):
        ok = v.isNull() | b | n.between(0.0, 10.0)
        bad_score = bad_score | ~F.coalesce(ok, F.lit(False))
    scores = F.struct(*[n.alias(s) for n, s in zip(numbers, S.SUBJECTS)])
    parsed = parsed.select(
        "year", "record", "is_object", "id", bad_score.alias("bad_score"), scores.alias("scores"),
        board_id_of("id").alias("board_id"),
    )
    known = boards.select("board_id", F.lit(True).alias("known"))
    parsed = parsed.join(known, "board_id", "left")
    # Records without an id never conflict; give them spread-out negative keys so that they do not
    # all land in one window partition.
    spread = -1 - F.pmod(F.xxhash64("record"), F.lit(4096))
    parsed = parsed.withColumn("_key", F.coalesce("id", spread))
    by_id = Window.partitionBy("year", "_key")
    conflict = F.col("id").isNotNull() & ~F.min("scores").over(by_id).eqNullSafe(F.max("scores").over(by_id))
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("id").isNull() | ~F.col("id").between(1_000_000, 99_999_999), "bad_id")
        .when(F.col("known").isNull(), "unknown_board")
        .when(F.col("bad_score"), "bad_score")
        .when(conflict, "conflict")
    )
    return parsed.select("year", "record", reason.alias("reason"))
