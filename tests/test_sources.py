"""Readers and writers: the board CSV, JSON feeds and idempotent publishing."""

from __future__ import annotations

import json

from scorelake import schema as S
from scorelake.operators.boards import etl_boards
from scorelake.operators.conform import conform_localized
from scorelake.sources import  scan_csv, scan_json
from tests.compare import multiset


def test_board_csv_with_bom_and_no_break_space_header(spark, tmp_path):
    # A made-up board list in the board file's layout: byte-order mark, a no-break space inside
    # the first header, plain spaces in the second.
    path = tmp_path / "boards.csv"
    header = "\ufeffMã Hội\u00a0đồng thi,Tên Hội đồng thi\n"
    path.write_text(header + "1,Sở GDĐT Hà Nội\n4,Sở GDĐT Đà Nẵng\n", encoding="utf-8")
    raw = scan_csv(spark, str(path))
    assert raw.columns == ["Mã Hội đồng thi", "Tên Hội đồng thi"]
    assert [tuple(r) for r in etl_boards(raw).collect()] == [(1, " Ha Noi"), (4, " Da Nang")]


def test_json_array_and_json_lines_feeds_read_the_same(spark, tmp_path):
    # Made-up records: sparse keys, a quoted number, a subject missing from every record.
    records = [{"id": 1000021, "Toán": 5.8, "Văn": "9.75"}, {"id": 1000020, "Toán": 4.0}]
    (tmp_path / "array.json").write_text(json.dumps(records, ensure_ascii=False), encoding="utf-8")
    (tmp_path / "lines.json").write_text("\n".join(json.dumps(r, ensure_ascii=False) for r in records), encoding="utf-8")
    text_schema = S.LOCALIZED_RECORD
    a = scan_json(spark, str(tmp_path / "array.json"), text_schema, multiline=True)
    b = scan_json(spark, str(tmp_path / "lines.json"), text_schema)
    assert multiset(a.collect()) == multiset(b.collect())
    rows = {r["id"]: r for r in conform_localized(spark.createDataFrame(
        [(json.dumps(r, ensure_ascii=False),) for r in records], "record string")).collect()}
    assert rows[1000021]["literature"] == 9.75 and rows[1000020]["literature"] is None
    assert all(r["civic_education"] is None for r in rows.values())
