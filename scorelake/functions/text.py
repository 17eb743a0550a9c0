"""Text, number and id expressions.

All of them are built-in Spark expressions (``translate``, ``regexp_replace``, ``try_cast``), so
they stay inside whole-stage code generation. The one exception is :func:`nfc`, Unicode
composition, which Spark has no built-in for; it is an Arrow-batched pandas UDF and is only
applied to the small board list.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.schema import ORDINAL_DIGITS

# Vietnamese vowels with their plain ASCII base letter, and the five tone marks
# (grave, acute, hook above, tilde, dot below) that can sit on each of them.
_VOWEL_BASES = {
    "a": "a", "ă": "a", "â": "a",
    "e": "e", "ê": "e",
    "i": "i",
    "o": "o", "ô": "o", "ơ": "o",
    "u": "u", "ư": "u",
    "y": "y",
}
_TONE_MARKS = ["", "\u0300", "\u0301", "\u0309", "\u0303", "\u0323"]

# Combining marks deleted after folding: grave, acute, circumflex, tilde, breve, hook above and
# dot below. The horn (U+031B) is not among them.
FOLDED_MARKS = "\u0300\u0301\u0302\u0303\u0306\u0309\u0323"


def _vietnamese_letters() -> tuple[str, str]:
    """Every precomposed Vietnamese letter (134 counting both cases) and its ASCII base letter."""
    letters, bases = [], []
    for vowel, base in _VOWEL_BASES.items():
        for mark in _TONE_MARKS:
            letter = unicodedata.normalize("NFC", vowel + mark)
            if letter == base:
                continue
            for lt, bs in ((letter, base), (letter.upper(), base.upper())):
                letters.append(lt)
                bases.append(bs)
    letters += ["đ", "Đ"]
    bases += ["d", "D"]
    return "".join(letters), "".join(bases)


VIETNAMESE_LETTERS, VIETNAMESE_BASES = _vietnamese_letters()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(text: Column | str) -> Column:
    """Replace each precomposed Vietnamese letter by its ASCII base letter, keeping case, then
    delete the seven combining marks of :data:`FOLDED_MARKS`.

    Letters of other languages (``ñ``, ``ü``, ``ç``) are left alone and NULL stays NULL. Input is
    not normalised first, so a decomposed spelling keeps marks outside the seven (such as the horn).
    """
    return F.translate(_col(text), VIETNAMESE_LETTERS + FOLDED_MARKS, VIETNAMESE_BASES)


def strip_marks(text: Column | str, strip_horn: bool = False) -> Column:
    """Delete the seven combining marks (and the horn U+031B with ``strip_horn``)."""
    marks = FOLDED_MARKS + ("\u031b" if strip_horn else "")
    return F.translate(_col(text), marks, "")


def strip_prefix(text: Column | str, prefix: str = "So GDDT", clean: bool = False) -> Column:
    """Remove a board-name prefix.

    By default this keeps the characters from position ``len(prefix) + 1`` on, whatever the first
    ones are, so ``"So GDDT Ha Noi"`` gives ``" Ha Noi"`` with its leading space and any other
    prefix loses the same number of characters. With ``clean=True`` the prefix is removed only
    where the text starts with it.
    """
    c = _col(text)
    if clean:
        return F.regexp_replace(c, "^" + _regex_quote(prefix), "")
    return F.substring(c, len(prefix) + 1, 2**31 - 1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def tidy_spaces(text: Column | str) -> Column:
    """Trim spaces at both ends and collapse inner runs of spaces to one."""
    return F.trim(F.regexp_replace(_col(text), " {2,}", " "))


@F.pandas_udf(T.StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def nfc(text: Column | str) -> Column:
    """Unicode canonical composition (NFC). A pandas UDF, as Spark has no built-in for it."""
    return _nfc_udf(_col(text))


# White space at either end, including the no-break space.
_EDGE_BLANKS = "^[\\s\u00a0]+|[\\s\u00a0]+$"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def trim_blank(text: Column | str) -> Column:
    """Trim white space, including the no-break space, from both ends."""
    return F.regexp_replace(_col(text), _EDGE_BLANKS, "")


# A decimal number with optional white space (no-break space included) around it; group 1 is
# the number.
_PADDED_DECIMAL = "^[\\s\u00a0]*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+))[\\s\u00a0]*$"


def decimal_or_null(text: Column | str) -> Column:
    """The number written in ``text`` after trimming white space, else NULL (never 0).

    ``"8,5"``, ``""``, ``"NaN"`` and markup give NULL. One regular expression per value.
    """
    number = F.regexp_extract(_col(text), _PADDED_DECIMAL, 1)
    return F.nullif(number, F.lit("")).try_cast("double")


def whole_number_or_null(text: Column | str) -> Column:
    """A candidate id: the text when it is only digits, as BIGINT; else NULL."""
    t = _col(text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def int_or_null(text: Column | str) -> Column:
    """Text trimmed of surrounding spaces, as INT; NULL when it is not an integer."""
    return F.trim(_col(text)).try_cast("int")


def board_id_of(id_col: Column | str, ordinal_digits: int = ORDINAL_DIGITS) -> Column:
    """The board of a candidate id: the id divided by 10^6 and rounded down, as INT.

    NULL when the id is NULL or the result is 0 (an id of six digits or fewer).
    """
    c = _col(id_col)
    board = F.floor(c / F.lit(10**ordinal_digits)).try_cast("int")
    return F.when(board != 0, board)


def coerce_numbers(df, types: dict[str, str]):
    """Convert text columns to numbers without ever raising: ``"int"``/``"bigint"`` columns must be
    whole numbers (surrounding spaces allowed), ``"double"`` columns decimal numbers (white space
    allowed); anything else becomes NULL, never 0."""
    out = {}
    for name, kind in types.items():
        if kind in ("int", "bigint"):
            out[name] = F.trim(F.col(name)).try_cast(kind)
        elif kind == "double":
            out[name] = decimal_or_null(name)
        else:
            raise ValueError(f"unsupported type {kind!r}")
    return df.withColumns(out)
