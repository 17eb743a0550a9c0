"""The board dimension: board id and province name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions import fold_accents, int_or_null, nfc, strip_prefix, tidy_spaces


def conform_boards(raw: DataFrame) -> DataFrame:
    """Rename the board list's two text columns to ``board_code`` and ``board_name``.

    Accepts the stored table (already named so) or a CSV read by
    :func:`scorelake.sources.scan_csv`, whose first two columns are the code and the name.
    """
    if {"board_code", "board_name"} <= set(raw.columns):
        return raw.select("board_code", "board_name")
    code, name = raw.columns[:2]
    return raw.select(F.col(f"`{code}`").alias("board_code"), F.col(f"`{name}`").alias("board_name"))


def etl_boards(raw: DataFrame, clean: bool = False) -> DataFrame:
    """The published board table in its legacy layout (with ``clean=True``,
    the tidy one-row-per-board dimension of :func:`clean_board_names` instead).

    One row per input row, repeats kept. ``board_id`` is the code trimmed of spaces as INT (NULL
    when it is not an integer). ``province`` is the name with Vietnamese letters folded to ASCII
    and the first seven characters cut, so ``"Sở GDĐT Hà Nội"`` gives ``" Ha Noi"`` with a leading
    space. Names are not normalised, so decomposed spellings fold differently.
    """
    if clean:
        return clean_board_names(raw)
    b = conform_boards(raw)
    return b.select(
        int_or_null("board_code").alias("board_id"),
        strip_prefix(fold_accents("board_name")).alias("province"),
    )


def clean_province(name) -> F.Column:
    """A tidy ASCII province name: NFC, folded, every combining mark removed, the department
    prefix removed where present, spaces trimmed and collapsed."""
    folded = F.regexp_replace(fold_accents(nfc(name)), "[\\u0300-\\u036f]", "")
    return tidy_spaces(strip_prefix(folded, clean=True))


def clean_board_names(raw: DataFrame) -> DataFrame:
    """The board dimension the reports join to: one row per integer ``board_id``.

    Codes that are not integers are dropped; ``'07'`` and ``'7'`` are the same board. When a
    board's rows disagree, the smallest province name in code-point order is kept. The result has
    one row per board, so it is small whatever the size of the fact tables.
    """
    b = conform_boards(raw)
    return (
        b.select(int_or_null("board_code").alias("board_id"), clean_province(F.col("board_name")).alias("province"))
        .where(F.col("board_id").isNotNull())
        .groupBy("board_id")
        .agg(F.min("province").alias("province"))
    )
