"""Subjects, column mappings and declared schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine exam subjects, in the canonical column order of the published score tables.
SUBJECTS = [
    "mathematics",
    "physics",
    "chemistry",
    "foreign_language",
    "literature",
    "history",
    "geography",
    "biology",
    "civic_education",
]

# Subject labels used by the 2022 result pages and feed, in the same order as SUBJECTS
# (Toán = mathematics, Lí = physics, Hóa = chemistry, Ngoại ngữ = foreign language, Văn = literature,
# Sử = history, Địa = geography, Sinh = biology, GDCD = civic education).
LOCALIZED_LABELS = ["Toán", "Lí", "Hóa", "Ngoại ngữ", "Văn", "Sử", "Địa", "Sinh", "GDCD"]


# Keys of the 2023 API and feed: the subject name with a "_score" suffix.
SUFFIXED_KEYS = [f"{s}_score" for s in SUBJECTS]

# Admission subject combinations ("blocks") and the three subjects each one sums.
BLOCKS = {
    "a00": ("mathematics", "physics", "chemistry"),
    "a01": ("mathematics", "physics", "foreign_language"),
    "b00": ("mathematics", "chemistry", "biology"),
    "c00": ("literature", "history", "geography"),
    "d01": ("mathematics", "literature", "foreign_language"),
}

NATURAL_SCIENCES = ("physics", "chemistry", "biology")
SOCIAL_SCIENCES = ("history", "geography", "civic_education")

# Highest ordinal a candidate number can carry: 8 digits = 2-digit board + 6-digit ordinal.
MAX_ORDINAL = 999_999
ORDINAL_DIGITS = 6

SCORE_COLUMNS = ["id", *SUBJECTS, "board_id"]

SCORE_TABLE = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(s, T.DoubleType()) for s in SUBJECTS]
    + [T.StructField("board_id", T.IntegerType())]
)

BOARD_TABLE = T.StructType(
    [T.StructField("board_id", T.IntegerType()), T.StructField("province", T.StringType())]
)

# Raw tables as stored: every column declared, so no job pays for schema inference.
EXAM_BOARDS = T.StructType(
    [T.StructField("board_code", T.StringType()), T.StructField("board_name", T.StringType())]
)
HTML_FETCHES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("candidate_no", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
API_FETCHES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
SCORE_FEED = T.StructType([T.StructField("record", T.StringType())])

# A feed record read with every value as text, converted afterwards (a quoted "7.5" read under a
# DOUBLE schema would silently become NULL).
LOCALIZED_RECORD = T.StructType(
    [T.StructField("id", T.StringType())] + [T.StructField(k, T.StringType()) for k in LOCALIZED_LABELS]
)
SUFFIXED_RECORD = T.StructType(
    [T.StructField("id", T.StringType())] + [T.StructField(k, T.StringType()) for k in SUFFIXED_KEYS]
)
