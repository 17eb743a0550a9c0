"""Column expressions built from Spark built-ins (and one helper that converts DataFrame columns)."""

from scorelake.functions.text import (
    board_id_of,
    coerce_numbers,
    decimal_or_null,
    fold_accents,
    int_or_null,
    nfc,
    strip_marks,
    strip_prefix,
    tidy_spaces,
    trim_blank,
    whole_number_or_null,
)

__all__ = [
    "board_id_of",
    "coerce_numbers",
    "decimal_or_null",
    "fold_accents",
    "int_or_null",
    "nfc",
    "strip_marks",
    "strip_prefix",
    "tidy_spaces",
    "trim_blank",
    "whole_number_or_null",
]
