"""Round trips: rendering score sheets as the sites do and extracting them back gives the same
scores, and the id arithmetic inverts the candidate grid."""

from __future__ import annotations

import json
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.functions import board_id_of
from scorelake.operators import crawl

# Scores on the exam's grids: 0.2 steps for mathematics and foreign language, 0.25 otherwise.
_GRID = {s: (0.2 if s in ("mathematics", "foreign_language") else 0.25) for s in S.SUBJECTS}
sheets = st.fixed_dictionaries(
    {s: st.one_of(st.none(), st.integers(0, int(round(10 / step))).map(lambda k, step=step: round(k * step, 2)))
     for s, step in _GRID.items()}
)


def _page(sheet: dict) -> str:
    rows = "".join(
        f"<tr><td>{label}</td><td>{sheet[s]:g}</td></tr>"
        for label, s in zip(S.LOCALIZED_LABELS, S.SUBJECTS)
        if sheet[s] is not None
    )
    # A made-up page in the site's layout: chrome, a commented-out old table, then the scores.
    return (
        "<html><head><script>var t = '<table>';</script></head><body><nav>menu</nav>"
        "<!-- <table><tbody><tr><td>Toán</td><td>0</td></tr></tbody></table> -->"
        "<table class=\"score-table\"><thead><tr><th>Môn</th><th>Điểm</th></tr></thead>"
        f"<tbody>{rows}</tbody></table><footer>&copy;</footer></body></html>"
    )


def _answer(sheet: dict, candidate: str, quoted: bool) -> str:
    scores = {"id": candidate}
    for key, s in zip(S.SUFFIXED_KEYS, S.SUBJECTS):
        v = sheet[s]
        scores[key] = None if v is None else (f"{v:g}" if quoted else v)
    scores["subject_group_score"] = {"a00": 1}
    return json.dumps({"code": 200, "message": "ok", "data": {"scores": scores}}, ensure_ascii=False)


def test_board_id_inverts_the_candidate_grid(spark):
    boards = spark.createDataFrame([(1,), (9,), (64,)], "board_id int")
    grid = crawl.candidate_grid(boards, "https://x.example.vn/{candidate_no}.html", max_ordinal=25)
    back = grid.select(
        "board_id", "ordinal",
        board_id_of(F.col("candidate_no").cast("bigint")).alias("b"),
        crawl.board_of("candidate_no").alias("b2"),
        crawl.ordinal_of("candidate_no").alias("o"),
    )
    rows = back.collect()
    assert len(rows) == 75
    assert all(r["b"] == r["b2"] == r["board_id"] and r["o"] == r["ordinal"] for r in rows)
