"""Conforming the two yearly feeds into one score-table schema.

A feed record is one JSON object per row. It is parsed with a declared schema in which every
value is text, then converted: numbers and numeric strings become DOUBLE, anything else NULL
(never 0). The two years differ only in their key mapping, so a new exam year needs only a new
mapping, not a new job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake import schema as S
from scorelake.functions import board_id_of, decimal_or_null, whole_number_or_null


def parse_records(raw: DataFrame, record_schema, keys: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each record once: ``_is_object``, ``_id_text`` and the raw text ``_v0..`` of ``keys``.

    ``raw`` holds the records as JSON text in ``record``, or, as :func:`scan_json` reads them, already
    in columns named by their keys.

    A record counts as an object only if it is exactly one JSON object. It is parsed as the sole
    item of an array, so text after the object is seen as well as a fault inside it. The struct is
    materialised in its own projection so every field comes from that one parse.
    """
    if "record" not in raw.columns:
        text = {k: F.col(f"`{k}`").cast("string") if k in raw.columns else F.lit(None).cast("string") for k in ["id", *keys]}
        values = [text[k].alias(f"_v{i}") for i, k in enumerate(keys)]
        return raw.select(*keep, F.lit(True).alias("_is_object"), text["id"].alias("_id_text"), *values)
    items = F.from_json(
        F.concat(F.lit("["), F.col("record"), F.lit("]")), T.ArrayType(record_schema), {"allowSingleQuotes": "false"}
    )
    staged = raw.select(*keep, "record", F.when(F.size(items) == 1, items[0]).alias("_j"))
    return staged.select(
        *keep,
        "record",
        F.col("_j").isNotNull().alias("_is_object"),
        F.col("_j").getField("id").alias("_id_text"),
        *[F.col("_j").getField(k).alias(f"_v{i}") for i, k in enumerate(keys)],
    )


def _conform(raw: DataFrame, record_schema, keys: list[str]) -> DataFrame:
    p = parse_records(raw, record_schema, keys).where("_is_object")
    ident = whole_number_or_null("_id_text")
    return p.select(
        ident.alias("id"),
        *[decimal_or_null(f"_v{i}").alias(s) for i, s in enumerate(S.SUBJECTS)],
        board_id_of(ident).alias("board_id"),
    )


def conform_localized(raw: DataFrame) -> DataFrame:
    """Records keyed by the Vietnamese labels (Toán, Lí, ...) to the score-table columns."""
    return _conform(raw, S.LOCALIZED_RECORD, S.LOCALIZED_LABELS)


def conform_suffixed(raw: DataFrame) -> DataFrame:
    """Records keyed by ``<subject>_score`` to the score-table columns."""
    return _conform(raw, S.SUFFIXED_RECORD, S.SUFFIXED_KEYS)


def sort_by_id(df: DataFrame) -> DataFrame:
    """Global ascending sort on id, NULL ids first; duplicate ids are kept."""
    return df.orderBy(F.col("id").asc_nulls_first())


def etl_scores_localized(raw: DataFrame) -> DataFrame:
    """The published 2022 score table from the raw 2022 feed: one row per JSON-object record,
    repeats kept, sorted by id."""
    return sort_by_id(conform_localized(raw))


def etl_scores_suffixed(raw: DataFrame) -> DataFrame:
    """The published 2023 score table from the raw 2023 feed, same schema as 2022."""
    return sort_by_id(conform_suffixed(raw))


def conform_year(raw: DataFrame, year: int) -> DataFrame:
    """The feed of ``year`` conformed by the mapping of that year's source."""
    return conform_localized(raw) if year == 2022 else conform_suffixed(raw)
