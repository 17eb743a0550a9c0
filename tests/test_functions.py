"""Column functions: accent folding, prefixes, numbers and ids, on rows the tests build."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorelake.functions import board_id_of, decimal_or_null, fold_accents, strip_marks, strip_prefix, whole_number_or_null
from scorelake.operators.boards import clean_board_names, clean_province, etl_boards


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_fold_accents_vietnamese_only(spark):
    assert _one(spark, fold_accents, "Đắk Lắk") == "Dak Lak"
    assert _one(spark, fold_accents, "é ñ ü") == "e ñ ü"
    assert _one(spark, fold_accents, None) is None
    assert _one(spark, fold_accents, "Sở GDĐT Hà Nội") == "So GDDT Ha Noi"


def test_strip_marks_keeps_horn_unless_asked(spark):
    assert _one(spark, strip_marks, "e\u0302\u0301") == "e"
    assert _one(spark, strip_marks, "o\u031b\u0309") == "o\u031b"
    assert _one(spark, lambda c: strip_marks(c, strip_horn=True), "o\u031b\u0309") == "o"


def test_prefix_is_cut_by_position_by_default(spark):
    assert _one(spark, strip_prefix, "So GDDT Ha Noi") == " Ha Noi"
    assert _one(spark, lambda c: strip_prefix(c, clean=True), "So GDDT Ha Noi") == " Ha Noi"
    assert _one(spark, lambda c: strip_prefix(c, clean=True), "Cuc Nha truong") == "Cuc Nha truong"


def test_etl_boards_keeps_the_legacy_layout(spark):
    raw = spark.createDataFrame(
        [("1", "Sở GDĐT Hà Nội"), (" 07 ", "Cục Nhà trường - Bộ Quốc phòng"), ("x", None), ("1", "Sở GDĐT Hà Nội")],
        "board_code string, board_name string",
    )
    got = [tuple(r) for r in etl_boards(raw).collect()]
    assert got == [(1, " Ha Noi"), (7, " truong - Bo Quoc phong"), (None, None), (1, " Ha Noi")]


def test_clean_board_names_one_row_per_board(spark):
    # Made-up board names, one decomposed (base letters followed by combining marks).
    decomposed = unicodedata.normalize("NFD", "Sở GDĐT Hà  Nội ")
    raw = spark.createDataFrame(
        [("1", decomposed), ("01", "Sở GDĐT Hà Nội"), ("65", "Cục Nhà trường"), ("abc", "x"), ("9", "Sở GDĐT Niño")],
        "board_code string, board_name string",
    )
    got = {r["board_id"]: r["province"] for r in clean_board_names(raw).collect()}
    assert got == {1: "Ha Noi", 65: "Cuc Nha truong", 9: "Niño"}


def test_numbers_and_ids(spark):
    assert _one(spark, decimal_or_null, " 7.5 ") == 7.5
    assert _one(spark, decimal_or_null, "\u00a07.5\u00a0") == 7.5
    for bad in ("8,5", "", "NaN", "<span>7</span>", "true", None):
        assert _one(spark, decimal_or_null, bad) is None
    assert _one(spark, whole_number_or_null, "01000017") == 1000017
    assert _one(spark, whole_number_or_null, "1000017.0") is None
    for value, board in ((1000001, 1), (64000123, 64), (123456, None), (None, None)):
        assert _one(spark, board_id_of, value, "bigint") == board


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="aăâeêioôơuưyđAĂÂEÊIOÔƠUƯYĐ \u0300\u0301\u0303\u0309\u0323ñü", max_size=12))
def test_clean_province_is_the_same_for_composed_and_decomposed(spark, text):
    rows = [(unicodedata.normalize("NFC", text),), (unicodedata.normalize("NFD", text),)]
    got = spark.createDataFrame(rows, "v string").select(clean_province(F.col("v")).alias("p")).collect()
    assert got[0]["p"] == got[1]["p"]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="aăâeêioôơuưyđĐ \u1eac\u0301xñ", max_size=12))
def test_fold_accents_is_idempotent(spark, text):
    once = _one(spark, fold_accents, text)
    assert _one(spark, fold_accents, once) == once


def test_coerce_numbers_never_raises(spark):
    from scorelake.functions import coerce_numbers

    df = spark.createDataFrame([(" 12 ", " 7.5", "x"), ("07", "8,5", "1000001")], "a string, b string, c string")
    got = [tuple(r) for r in coerce_numbers(df, {"a": "int", "b": "double", "c": "bigint"}).collect()]
    assert got == [(12, 7.5, None), (7, None, 1000001)]


def test_etl_boards_clean_option_gives_the_dimension(spark):
    raw = spark.createDataFrame([("1", "Sở GDĐT Hà Nội"), ("1", "Sở GDĐT Hà Nội")], "board_code string, board_name string")
    assert [tuple(r) for r in etl_boards(raw, clean=True).collect()] == [(1, "Ha Noi")]
