"""Extraction from stored JSON API responses, as Column expressions."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.functions.text import decimal_or_null, whole_number_or_null

# The score object of a lookup response is read as text values: a string keeps its text without
# quotes, any other value becomes its JSON text as written (6.00 stays "6.00"). Spark rewrites
# numbers that it reads as text, so those that follow a key are put in quotes first. Keys stand after a
# brace or comma, so a quote inside a long string starts no search of its own.
_NUMBER_VALUE = (
    '([{,]\\s*+"(?:[^"\\\\]|\\\\.)*+"\\s*:\\s*)(-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\\s*[,}])'
)

# Keys left out of the score map besides null and empty values.
DROPPED_KEYS = ("subject_group_score",)


def _envelope(path: str) -> str:
    schema = "map<string, string>"
    for part in reversed(path.split(".")):
        schema = f"struct<`{part}`: {schema}>"
    return schema


def _sole_object(body: Column, schema: str, path: str, read: Callable[[Column], Column] = lambda found: found) -> Column:
    """What ``read`` makes of the value at ``path`` of ``body``, parsed as exactly one JSON object, of whose repeated
    keys the last counts; NULL for anything else. Parsed as the sole item of an array, so text after the
    object is seen too.

    ``read`` works on the parsed value, so a body isn't parsed again for each field that is read from it.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    found = F.transform(items, lambda item: read(functools.reduce(Column.getField, path.split("."), item)))
    # Not a condition around the item: Spark computes an expression once only where all its uses are always needed.
    return F.get(found, F.when(F.size(found) == 1, 0))


def score_object(body: Column | str, path: str = "data.scores") -> Column:
    """The object at ``path`` as ``map<string,string>``; NULL when the body is not valid JSON or
    holds no object there."""
    b = F.col(body) if isinstance(body, str) else body
    return _sole_object(F.regexp_replace(b, _NUMBER_VALUE, '$1"$2"'), _envelope(path), path)


def json_envelope(df, body: str = "body", path: str = "data.scores", name: str = "fields"):
    """``df`` with column ``name``: the score object unwrapped from each API answer."""
    return df.withColumn(name, score_object(body, path))


def prune_fields(fields: Column, drop=DROPPED_KEYS) -> Column:
    """Remove entries whose value is null or the empty string, and the ``drop`` keys. Zero,
    white-space-only strings and unknown keys stay."""
    return F.map_filter(
        fields, lambda k, v: v.isNotNull() & (v != F.lit("")) & ~k.isin(*drop)
    )


def fields_scores(fields: Column) -> list[Column]:
    """``id`` and the nine subject scores of a pruned score map, converted as the 2023 feed is."""
    return [whole_number_or_null(fields.getItem("id")).alias("id")] + [
        decimal_or_null(fields.getItem(key)).alias(subject) for key, subject in zip(S.SUFFIXED_KEYS, S.SUBJECTS)
    ]


def candidate_from_url(url: Column | str) -> Column:
    """The ``id`` query parameter of a lookup URL (NULL when the URL cannot be parsed)."""
    u = F.col(url) if isinstance(url, str) else url
    return F.try_parse_url(u, F.lit("QUERY"), F.lit("id"))


def score_values(body: Column | str, path: str = "data.scores") -> Column:
    """``struct<id, mathematics, ..., civic_education>`` read from the score object at ``path``,
    converted as the 2023 feed is; NULL when the body is not valid JSON or holds no object there.

    One ``from_json`` with a struct schema: cheaper than building and pruning the whole map when
    only the id and the nine scores are needed (null and blank values convert to NULL anyway).
    """
    b = F.col(body) if isinstance(body, str) else body
    fields = ", ".join(f"`{k}`: string" for k in ["id", *S.SUFFIXED_KEYS])
    schema = f"struct<{fields}>"
    for part in reversed(path.split(".")):
        schema = f"struct<`{part}`: {schema}>"

    def values(obj: Column) -> Column:
        return F.when(obj.isNotNull(), F.struct(
            whole_number_or_null(obj.getField("id")).alias("id"),
            *[decimal_or_null(obj.getField(k)).alias(s) for k, s in zip(S.SUFFIXED_KEYS, S.SUBJECTS)],
        ))

    return _sole_object(b, schema, path, values)
