"""Plain-Python versions of the crawl rules, used by the tests as brute-force references.

They follow the rules as stated, row by row, with the standard library's HTML parser and JSON
decoder, independently of the Spark expressions.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

LABELS = ["Toán", "Lí", "Hóa", "Ngoại ngữ", "Văn", "Sử", "Địa", "Sinh", "GDCD"]
SUBJECTS = ["mathematics", "physics", "chemistry", "foreign_language", "literature", "history",
            "geography", "biology", "civic_education"]
DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


class _TableRows(HTMLParser):
    """Rows of the tbody of the first table: each cell's own text (direct text only)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = 0
        self.in_table = self.in_tbody = False
        self.done = False
        self.rows: list[list[str]] = []
        self.depth_in_cell = 0
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table" and not self.in_table:
            self.in_table = True
        elif self.in_table and tag == "tbody":
            self.in_tbody = True
        elif self.in_tbody and tag == "tr":
            self.rows.append([])
        elif self.in_tbody and tag == "td" and self.rows:
            self.cell = []
            self.depth_in_cell = 0
        elif self.cell is not None:
            self.depth_in_cell += 1

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "td" and self.cell is not None:
            self.rows[-1].append("".join(self.cell))
            self.cell = None
        elif self.cell is not None:
            self.depth_in_cell -= 1
        elif tag == "tbody":
            self.in_tbody = False
        elif tag == "table" and self.in_table:
            self.done = True

    def handle_data(self, data):
        if self.cell is not None and self.depth_in_cell == 0:
            self.cell.append(data)


def strip_blank(s: str) -> str:
    return re.sub(r"^[\s\u00a0]+|[\s\u00a0]+$", "", s)


def parse_page(body: str | None):
    """(ok, {subject: score}) of a result page, or (True, {}) when it has no table."""
    if body is None:
        return True, {}
    p = _TableRows()
    p.feed(re.sub(r"(?s)<!--.*?-->", "", body))
    scores: dict[str, float] = {}
    for row in p.rows:
        label = row[0] if row else None
        value = strip_blank(row[1]) if len(row) > 1 else None
        if value is None or not DECIMAL.fullmatch(value):
            return False, {}
        if label in LABELS:
            scores[SUBJECTS[LABELS.index(label)]] = float(value)
    return True, scores


def score_object(body: str | None):
    """The pruned ``data.scores`` object of an API answer as text values, or None."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    data = doc.get("data") if isinstance(doc, dict) else None
    scores = data.get("scores") if isinstance(data, dict) else None
    if not isinstance(scores, dict):
        return None
    out = {}
    for k, v in scores.items():
        if v is None or v == "" or k == "subject_group_score":
            continue
        out[k] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return out


def outcomes(rows):
    """{candidate_no: outcome} from (candidate_no, status) pairs."""
    seen: dict[str, set] = {}
    for cand, status in rows:
        if cand is None:
            continue
        seen.setdefault(cand, set()).add(status)
    out = {}
    for cand, statuses in seen.items():
        if any(s is not None and 200 <= s <= 299 for s in statuses):
            out[cand] = "hit"
        elif 404 in statuses:
            out[cand] = "miss"
        else:
            out[cand] = "error"
    return out


def stopping_rule(outcome_by_candidate: dict[str, str], max_misses: int = 20):
    """{candidate_no: (miss_run, kept)} walking each board in ordinal order with a counter."""
    boards: dict[int, list[tuple[int, str, str]]] = {}
    for cand, outcome in outcome_by_candidate.items():
        try:
            board, ordinal = int(cand[:2]), int(cand[-6:])
        except ValueError:
            continue
        boards.setdefault(board, []).append((ordinal, cand, outcome))
    result = {}
    for rows in boards.values():
        run, worst = 0, 0
        for _, cand, outcome in sorted(rows):
            if outcome == "hit":
                run = 0
            elif outcome == "miss":
                run += 1
            worst = max(worst, run)
            result[cand] = (run, worst <= max_misses)
    return result
