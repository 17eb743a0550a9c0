"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state directly.

Each constant is a complete query over the raw tables registered as views under their own names
(``exam_boards``, ``html_fetches``, ``api_fetches``, ``score_feed_2022``, ``score_feed_2023``).
They are written independently of the Spark operators, in the most literal form (plain windows
over whole boards, DISTINCT, UNPIVOT), and the tests compare each Spark query with its SQL.
"""

from __future__ import annotations

from scorelake import schema as S
from scorelake.functions.text import FOLDED_MARKS, VIETNAMESE_BASES, VIETNAMESE_LETTERS

_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _trim_blank(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g')"


def _number(x: str) -> str:
    t = _trim_blank(x)
    return f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN CAST({t} AS DOUBLE) END"


def _board(id_: str) -> str:
    return f"CASE WHEN {id_} // 1000000 <> 0 THEN CAST({id_} // 1000000 AS INTEGER) END"


def _conformed(table: str, keys: list[str]) -> str:
    ident = "CASE WHEN regexp_full_match(record->>'$.id', '[0-9]+') THEN TRY_CAST(record->>'$.id' AS BIGINT) END"
    cols = ", ".join(
        _number(f"json_extract_string(record, '$.\"{k}\"')") + f" AS {s}" for k, s in zip(keys, S.SUBJECTS)
    )
    return (
        f"SELECT id, {', '.join(S.SUBJECTS)}, {_board('id')} AS board_id FROM ("
        f"SELECT {ident} AS id, {cols} FROM {table} "
        f"WHERE CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT')"
    )


_LETTERS = VIETNAMESE_LETTERS.replace("'", "''")
_BASES = VIETNAMESE_BASES

# The 2022 and 2023 feeds conformed to the score table.
SCORES_2022_SQL = _conformed("score_feed_2022", S.LOCALIZED_LABELS)
SCORES_2023_SQL = _conformed("score_feed_2023", S.SUFFIXED_KEYS)

# The board list in its legacy published layout.
ETL_BOARDS_SQL = (
    f"SELECT TRY_CAST(trim(board_code, ' ') AS INTEGER) AS board_id, "
    f"substr(translate(board_name, '{_LETTERS}{FOLDED_MARKS}', '{_BASES}'), 8) AS province FROM exam_boards"
)

# The board dimension: one row per integer board id, clean ASCII province name.
CLEAN_BOARD_NAMES_SQL = (
    "SELECT board_id, min(province) AS province FROM ("
    "SELECT TRY_CAST(trim(board_code, ' ') AS INTEGER) AS board_id, "
    "trim(regexp_replace(regexp_replace(regexp_replace("
    f"translate(nfc_normalize(board_name), '{_LETTERS}', '{_BASES}'), "
    "'[\\x{0300}-\\x{036f}]', '', 'g'), '^So GDDT', ''), ' {2,}', ' ', 'g'), ' ') AS province "
    "FROM exam_boards) WHERE board_id IS NOT NULL GROUP BY board_id"
)

_SUBJ = ", ".join(S.SUBJECTS)

UNION_YEARS_SQL = (
    f"SELECT 2022 AS year, id, {_SUBJ}, board_id FROM ({SCORES_2022_SQL}) "
    f"UNION ALL SELECT 2023 AS year, id, {_SUBJ}, board_id FROM ({SCORES_2023_SQL})"
)

WITH_PROVINCE_SQL = (
    f"SELECT u.*, b.province FROM ({UNION_YEARS_SQL}) u LEFT JOIN ({CLEAN_BOARD_NAMES_SQL}) b USING (board_id)"
)

_RANGED = ", ".join(f"CASE WHEN {s} BETWEEN 0 AND 10 THEN {s} END AS {s}" for s in S.SUBJECTS)

# One row per year and id whose copies all hold the same scores, with its province.
CLEAN_SCORES_SQL = (
    f"WITH v AS (SELECT DISTINCT year, id, board_id, {_RANGED} FROM ({UNION_YEARS_SQL}) "
    "WHERE id IS NOT NULL AND board_id IS NOT NULL), "
    "single AS (SELECT year, id FROM v GROUP BY year, id HAVING count(*) = 1) "
    f"SELECT v.year, v.id, v.board_id, b.province, {', '.join('v.' + s for s in S.SUBJECTS)} "
    f"FROM v JOIN single USING (year, id) LEFT JOIN ({CLEAN_BOARD_NAMES_SQL}) b ON b.board_id = v.board_id"
)

SCORES_LONG_SQL = (
    f"SELECT year, id, board_id, province, subject, score FROM ("
    f"UNPIVOT ({CLEAN_SCORES_SQL}) ON {_SUBJ} INTO NAME subject VALUE score) WHERE score IS NOT NULL"
)

DUPLICATE_CANDIDATES_SQL = (
    f"WITH u AS ({UNION_YEARS_SQL}) "
    "SELECT year, id, count(*) AS copies, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {_SUBJ} FROM u u2 WHERE u2.year = u.year AND u2.id = u.id)) AS versions "
    "FROM u WHERE id IS NOT NULL GROUP BY year, id HAVING count(*) > 1"
)

BOARD_COVERAGE_SQL = (
    f"WITH b AS ({CLEAN_BOARD_NAMES_SQL}), c AS ({CLEAN_SCORES_SQL}), y AS (SELECT unnest([2022, 2023]) AS year), "
    "keys AS (SELECT y.year, b.board_id FROM y, b UNION SELECT year, board_id FROM c) "
    "SELECT k.year, k.board_id, b.board_id IS NOT NULL AS listed, b.province, "
    "(SELECT count(*) FROM c WHERE c.year = k.year AND c.board_id = k.board_id) AS candidates "
    "FROM keys k LEFT JOIN b ON b.board_id = k.board_id"
)

PROVINCE_CANDIDATES_MATH_SQL = (
    f"SELECT year, province, count(*) AS candidates, count(mathematics) AS math_takers, "
    f"avg(mathematics) AS mean_mathematics FROM ({CLEAN_SCORES_SQL}) GROUP BY year, province"
)

SUBJECT_SUMMARY_SQL = (
    f"WITH l AS ({SCORES_LONG_SQL}) "
    "SELECT year, subject, 'province' AS level, province, count(*) AS takers, avg(score) AS mean_score, "
    "median(score) AS median_score, min(score) AS min_score, max(score) AS max_score FROM l GROUP BY year, subject, province "
    "UNION ALL SELECT year, subject, 'national', NULL, count(*), avg(score), median(score), min(score), max(score) "
    "FROM l GROUP BY year, subject"
)

SCORE_DISTRIBUTION_SQL = (
    f"SELECT year, subject, floor(score / 0.25) * 0.25 AS bin_start, count(*) AS takers "
    f"FROM ({SCORES_LONG_SQL}) GROUP BY ALL"
)

PROVINCE_RANKING_SQL = (
    f"WITH g AS (SELECT year, subject, board_id, province, avg(score) AS mean_score, count(*) AS takers "
    f"FROM ({SCORES_LONG_SQL}) WHERE province IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY year, subject ORDER BY mean_score DESC, board_id) AS rank FROM g) "
    "SELECT year, subject, rank, board_id, province, mean_score, takers FROM r WHERE rank <= 10"
)

YEAR_OVER_YEAR_SQL = (
    f"SELECT subject, board_id, province, count(*) FILTER (WHERE year = 2022) AS takers_2022, "
    "count(*) FILTER (WHERE year = 2023) AS takers_2023, avg(score) FILTER (WHERE year = 2022) AS mean_2022, "
    "avg(score) FILTER (WHERE year = 2023) AS mean_2023, "
    "avg(score) FILTER (WHERE year = 2023) - avg(score) FILTER (WHERE year = 2022) AS mean_change "
    f"FROM ({SCORES_LONG_SQL}) WHERE province IS NOT NULL GROUP BY subject, board_id, province"
)

SUBJECT_PARTICIPATION_SQL = (
    f"WITH c AS ({CLEAN_SCORES_SQL}), s AS (SELECT unnest({S.SUBJECTS!r}) AS subject) "
    "SELECT year, province, subject, count(*) AS candidates, "
    "count(*) FILTER (WHERE CASE subject " + " ".join(f"WHEN '{x}' THEN {x} IS NOT NULL" for x in S.SUBJECTS) +
    " END) AS takers, takers / candidates AS share FROM c, s GROUP BY year, province, subject"
)

_TRACK = (
    "CASE WHEN (physics IS NOT NULL OR chemistry IS NOT NULL OR biology IS NOT NULL) AND "
    "(history IS NOT NULL OR geography IS NOT NULL OR civic_education IS NOT NULL) THEN 'both' "
    "WHEN (physics IS NOT NULL OR chemistry IS NOT NULL OR biology IS NOT NULL) THEN 'natural' "
    "WHEN (history IS NOT NULL OR geography IS NOT NULL OR civic_education IS NOT NULL) THEN 'social' "
    "ELSE 'core_only' END"
)

EXAM_TRACK_SPLIT_SQL = (
    f"SELECT year, province, {_TRACK} AS track, count(*) AS candidates FROM ({CLEAN_SCORES_SQL}) GROUP BY ALL"
)

PERFECT_AND_FAILING_SCORES_SQL = (
    f"SELECT year, subject, province, count(*) AS takers, count(*) FILTER (WHERE score = 10) AS perfect, "
    f"count(*) FILTER (WHERE score <= 1.0) AS failing FROM ({SCORES_LONG_SQL}) GROUP BY ALL"
)

SCORE_PERCENTILES_SQL = (
    f"WITH l AS ({SCORES_LONG_SQL}), r AS (SELECT year, subject, score, "
    "row_number() OVER (PARTITION BY year, subject ORDER BY score) AS pos, count(*) OVER (PARTITION BY year, subject) AS n FROM l) "
    "SELECT year, subject, max(n) AS takers, "
    + ", ".join(f"min(score) FILTER (WHERE pos = CAST(ceil({p} * n / 100) AS BIGINT)) AS p{p}" for p in (10, 25, 50, 75, 90))
    + " FROM r GROUP BY year, subject"
)

PROVINCE_SUBJECT_PIVOT_SQL = (
    f"SELECT year, board_id, province, count(*) AS candidates, "
    + ", ".join(f"avg({s}) AS mean_{s}" for s in S.SUBJECTS)
    + f" FROM ({CLEAN_SCORES_SQL}) WHERE province IS NOT NULL GROUP BY year, board_id, province"
)

CANDIDATE_PERCENTILE_RANK_SQL = (
    f"WITH l AS ({SCORES_LONG_SQL}), b AS (SELECT year, subject, id, score, "
    "(SELECT count(*) FROM l l2 WHERE l2.year = l.year AND l2.subject = l.subject AND l2.score < l.score) AS below, "
    "count(*) OVER (PARTITION BY year, subject) AS takers FROM l) "
    "SELECT year, subject, id, score, below, takers, 100.0 * below / takers AS percentile FROM b"
)

SCORE_MODE_SQL = (
    f"WITH l AS ({SCORES_LONG_SQL}), h AS (SELECT year, subject, score, count(*) AS n FROM l GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY year, subject ORDER BY n DESC, score) AS rk, "
    "sum(n) OVER (PARTITION BY year, subject) AS takers FROM h) "
    "SELECT year, subject, score AS mode_score, n AS mode_count, takers FROM r WHERE rk = 1"
)

_CDF = (
    f"WITH l AS ({SCORES_LONG_SQL}), t AS (SELECT subject, count(*) FILTER (WHERE year = 2022) AS t22, "
    "count(*) FILTER (WHERE year = 2023) AS t23 FROM l GROUP BY subject HAVING t22 > 0 AND t23 > 0), "
    "x AS (SELECT DISTINCT subject, score FROM l), "
    "f AS (SELECT x.subject, x.score, t.t22, t.t23, "
    "(SELECT count(*) FROM l WHERE l.subject = x.subject AND l.year = 2022 AND l.score <= x.score) AS c22, "
    "(SELECT count(*) FROM l WHERE l.subject = x.subject AND l.year = 2023 AND l.score <= x.score) AS c23 "
    "FROM x JOIN t USING (subject))"
)

DISTRIBUTION_SHIFT_SQL = (
    _CDF + ", g AS (SELECT *, abs(c22 * t23 - c23 * t22) AS gap FROM f), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY gap DESC, score) AS rk FROM g) "
    "SELECT subject, t22 AS takers_2022, t23 AS takers_2023, gap / (t22 * t23) AS ks_statistic, score AS at_score "
    "FROM r WHERE rk = 1"
)

SCORE_EQUATING_SQL = (
    _CDF + " SELECT a.subject, a.score AS score_2022, a.c22 / a.t22 AS cum_share_2022, "
    "(SELECT min(b.score) FROM f b WHERE b.subject = a.subject AND b.c23 * b.t22 >= a.c22 * b.t23 "
    "AND EXISTS (SELECT 1 FROM l WHERE l.subject = b.subject AND l.year = 2023 AND l.score = b.score)) AS equated_2023 "
    "FROM f a WHERE EXISTS (SELECT 1 FROM l WHERE l.subject = a.subject AND l.year = 2022 AND l.score = a.score)"
)

IDENTICAL_SCORE_PROFILES_SQL = (
    f"WITH c AS (SELECT * FROM ({CLEAN_SCORES_SQL}) WHERE "
    + " + ".join(f"({s} IS NOT NULL)::INT" for s in S.SUBJECTS)
    + " >= 6), g AS (SELECT *, count(*) OVER w AS group_size, min(id) OVER w AS group_id FROM c "
    f"WINDOW w AS (PARTITION BY year, board_id, {_SUBJ})) "
    "SELECT year, id, board_id, group_size, group_id FROM g WHERE group_size >= 2"
)

OUTLIER_SCORES_SQL = (
    f"WITH l AS (SELECT * FROM ({SCORES_LONG_SQL}) WHERE board_id IS NOT NULL), "
    "s AS (SELECT *, (score - avg(score) OVER w) / stddev_pop(score) OVER w AS z, stddev_pop(score) OVER w AS sd "
    "FROM l WINDOW w AS (PARTITION BY year, subject, board_id)) "
    "SELECT year, subject, id, board_id, score, z FROM s WHERE sd > 0 AND abs(z) > 3"
)

DASHBOARD_REFRESH_SQL = (
    f"WITH c AS ({CLEAN_SCORES_SQL}), l AS ({SCORES_LONG_SQL}), "
    "g AS (SELECT year, board_id, subject, province, count(*) AS takers, round(avg(score), 12) AS mean_score, "
    "median(score) AS median_score, count(*) FILTER (WHERE score = 10) AS perfect, count(*) FILTER (WHERE score <= 1) AS failing "
    "FROM l GROUP BY ALL) SELECT g.*, "
    "(SELECT count(*) FROM c WHERE c.year = g.year AND c.board_id = g.board_id) AS candidates, "
    "(SELECT avg(score) FROM l WHERE l.year = g.year AND l.subject = g.subject) AS national_mean, "
    "CASE WHEN province IS NOT NULL THEN row_number() OVER (PARTITION BY year, subject, province IS NULL "
    "ORDER BY mean_score DESC, board_id) END AS rank, "
    "CASE WHEN year = 2023 THEN mean_score - (SELECT b.mean_score FROM g b WHERE b.year = 2022 AND b.board_id = g.board_id "
    "AND b.subject = g.subject) END AS mean_change FROM g"
)

SUSPICIOUS_TOP_SCORES_SQL = (
    f"WITH l AS ({SCORES_LONG_SQL}), g AS (SELECT year, subject, board_id, province, count(*) AS takers, "
    "count(*) FILTER (WHERE score >= 9) AS high FROM l GROUP BY ALL), "
    "o AS (SELECT *, (SELECT count(*) FROM l WHERE l.year = g.year AND l.subject = g.subject AND l.board_id <> g.board_id) AS others, "
    "(SELECT avg((score >= 9)::INT) FROM l WHERE l.year = g.year AND l.subject = g.subject AND l.board_id <> g.board_id) AS share_elsewhere, "
    "(SELECT avg((score >= 9)::INT) FROM l WHERE l.year = g.year AND l.subject = g.subject) AS p FROM g) "
    "SELECT year, subject, board_id, province, takers, high, high / takers AS share, share_elsewhere, "
    "CASE WHEN others > 0 AND p > 0 AND p < 1 THEN (high / takers - share_elsewhere) / sqrt(p * (1 - p) * (1 / takers + 1 / others)) END AS z "
    "FROM o"
)

_BLOCKS = ", ".join(f"{a} + {b} + {c} AS {name}" for name, (a, b, c) in S.BLOCKS.items())

BLOCK_SCORES_SQL = f"SELECT year, id, board_id, {_BLOCKS} FROM ({CLEAN_SCORES_SQL})"

_BLOCKS_LONG = (
    f"SELECT year, id, board_id, province, block, round(total, 2) AS total FROM ("
    f"UNPIVOT (SELECT year, id, board_id, province, {_BLOCKS} FROM ({CLEAN_SCORES_SQL})) "
    f"ON {', '.join(S.BLOCKS)} INTO NAME block VALUE total) WHERE total IS NOT NULL"
)

BLOCK_TOP_CANDIDATES_SQL = (
    f"SELECT year, block, rank, id, board_id, province, total FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY year, block ORDER BY total DESC, id) AS rank FROM ({_BLOCKS_LONG})) WHERE rank <= 100"
)

PROVINCE_TOP_SCORERS_SQL = (
    f"WITH b AS (SELECT * FROM ({_BLOCKS_LONG}) WHERE province IS NOT NULL), "
    "m AS (SELECT *, max(total) OVER (PARTITION BY year, board_id, block) AS top FROM b) "
    "SELECT year, board_id, province, block, id, total, count(*) OVER (PARTITION BY year, board_id, block) AS tied "
    "FROM m WHERE total = top"
)

BLOCK_SCORE_DISTRIBUTION_SQL = (
    f"WITH b AS ({_BLOCKS_LONG}), h AS (SELECT year, block, total, count(*) AS candidates FROM b GROUP BY ALL) "
    "SELECT year, block, total, candidates, (SELECT count(*) FROM b WHERE b.year = h.year AND b.block = h.block "
    "AND b.total >= h.total) AS at_or_above FROM h"
)

BLOCK_CUTOFF_BANDS_SQL = (
    f"WITH b AS ({_BLOCKS_LONG}), r AS (SELECT year, block, total, row_number() OVER "
    "(PARTITION BY year, block ORDER BY total DESC) AS pos, count(*) OVER (PARTITION BY year, block) AS n FROM b) "
    "SELECT year, block, max(n) AS candidates, "
    + ", ".join(f"max(total) FILTER (WHERE pos = CAST(ceil({x} * n / 100) AS BIGINT)) AS top_{x}" for x in (1, 5, 10, 25))
    + " FROM r GROUP BY year, block"
)

_PAIRS = [(a, b) for i, a in enumerate(sorted(S.SUBJECTS)) for b in sorted(S.SUBJECTS)[i + 1:]]

SUBJECT_CORRELATIONS_SQL = (
    f"WITH c AS ({CLEAN_SCORES_SQL}), y AS (SELECT DISTINCT year FROM c) "
    + " UNION ALL ".join(
        f"SELECT y.year, '{a}' AS subject_a, '{b}' AS subject_b, "
        f"(SELECT count(*) FROM c WHERE c.year = y.year AND {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs, "
        f"(SELECT CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END "
        f"FROM c WHERE c.year = y.year AND {a} IS NOT NULL AND {b} IS NOT NULL) AS correlation FROM y"
        for a, b in _PAIRS
    )
)

# ---- Crawl logs -----------------------------------------------------------------------------

_API_CANDIDATE = "nullif(regexp_extract(url, '[?&]id=([^&#]*)', 1), '')"

LOGS_SQL = (
    "SELECT 'html' AS source, candidate_no, url, status, fetched_at FROM html_fetches "
    f"UNION ALL SELECT 'api', {_API_CANDIDATE}, url, status, fetched_at FROM api_fetches"
)

_OUTCOMES = (
    "SELECT source, candidate_no, TRY_CAST(substr(candidate_no, 1, 2) AS INTEGER) AS board_id, "
    "TRY_CAST(right(candidate_no, 6) AS INTEGER) AS ordinal, "
    "CASE WHEN bool_or(status BETWEEN 200 AND 299) THEN 'hit' WHEN bool_or(status = 404) THEN 'miss' ELSE 'error' END AS outcome "
    "FROM ({logs}) WHERE candidate_no IS NOT NULL GROUP BY source, candidate_no"
)


def _runs(logs: str) -> str:
    """Outcomes with miss runs and the kept flag, by plain windows over whole boards."""
    return (
        f"WITH o AS ({_OUTCOMES.format(logs=logs)}), "
        "a AS (SELECT *, sum((outcome = 'miss')::INT) OVER w AS m, max(CASE WHEN outcome = 'hit' THEN 1 END) OVER w AS anyhit "
        "FROM o WHERE board_id IS NOT NULL AND ordinal IS NOT NULL "
        "WINDOW w AS (PARTITION BY source, board_id ORDER BY ordinal ROWS UNBOUNDED PRECEDING)), "
        "b AS (SELECT *, m - coalesce(max(CASE WHEN outcome = 'hit' THEN m END) OVER w, 0) AS miss_run FROM a "
        "WINDOW w AS (PARTITION BY source, board_id ORDER BY ordinal ROWS UNBOUNDED PRECEDING)), "
        "runs AS (SELECT *, max(miss_run) OVER (PARTITION BY source, board_id ORDER BY ordinal ROWS UNBOUNDED PRECEDING) <= 20 AS kept, "
        "min(CASE WHEN outcome = 'miss' AND miss_run > 20 THEN ordinal END) OVER (PARTITION BY source, board_id) AS end_ordinal FROM b) "
    )


MISS_RUN_CUTOFF_SQL = (
    _runs("SELECT 'log' AS source, candidate_no, status FROM html_fetches")
    + "SELECT board_id, ordinal, outcome, CAST(miss_run AS INTEGER) AS miss_run, kept FROM runs"
)

RESPONSE_STATS_SQL = (
    _runs(LOGS_SQL)
    + "SELECT source, board_id, count(*) FILTER (WHERE outcome = 'hit') AS hits, "
    "count(*) FILTER (WHERE outcome = 'miss') AS misses, count(*) FILTER (WHERE outcome = 'error') AS errors, "
    "CAST(max(miss_run) AS INTEGER) AS longest_miss_run, max(ordinal) FILTER (WHERE outcome = 'hit' AND kept) AS last_kept_hit, "
    "min(end_ordinal) AS end_ordinal, count(*) FILTER (WHERE outcome = 'hit' AND NOT kept) AS dropped_hits "
    "FROM runs GROUP BY source, board_id"
)

ORDINAL_GAPS_SQL = (
    f"WITH o AS ({_OUTCOMES.format(logs=LOGS_SQL)}), "
    "h AS (SELECT source, board_id, ordinal, lag(ordinal) OVER (PARTITION BY source, board_id ORDER BY ordinal) AS prev "
    "FROM o WHERE outcome = 'hit' AND board_id IS NOT NULL AND ordinal IS NOT NULL) "
    "SELECT source, board_id, prev + 1 AS gap_start, ordinal - 1 AS gap_end, ordinal - prev - 1 AS length "
    "FROM h WHERE ordinal - prev > 1"
)

RETRY_QUEUE_SQL = (
    f"WITH l AS ({LOGS_SQL}), g AS (SELECT source, candidate_no, count(*) AS attempts, max(fetched_at) AS last "
    "FROM l WHERE candidate_no IS NOT NULL GROUP BY ALL "
    "HAVING NOT coalesce(bool_or(status BETWEEN 200 AND 299 OR status = 404), false)) "
    "SELECT g.source, g.candidate_no, g.attempts, (SELECT max(status) FROM l WHERE l.source = g.source "
    "AND l.candidate_no = g.candidate_no AND l.fetched_at = g.last) AS last_status, g.last AS last_fetched_at FROM g"
)

FETCH_LOG_QUALITY_SQL = (
    "WITH l AS (SELECT 'html' AS source, candidate_no, url, status, fetched_at, body FROM html_fetches "
    f"UNION ALL SELECT 'api', {_API_CANDIDATE}, url, status, fetched_at, body FROM api_fetches), "
    "d AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT * FROM l) GROUP BY source) "
    "SELECT l.source, count(*) AS rows, count(*) - any_value(d.n) AS repeated_rows, count(DISTINCT url) AS distinct_urls, "
    "count(DISTINCT candidate_no) AS distinct_candidates, count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS found, "
    "count(*) FILTER (WHERE status = 404) AS not_found, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, "
    "count(*) FILTER (WHERE status IS NULL) AS timeouts, "
    "count(*) FILTER (WHERE fetched_at > (SELECT min(fetched_at) FROM l l2 WHERE l2.source = l.source) + INTERVAL 36 HOUR) AS late_rows "
    "FROM l JOIN d USING (source) GROUP BY l.source"
)

CANDIDATE_GRID_SQL = (
    "WITH b AS (SELECT DISTINCT TRY_CAST(trim(board_code, ' ') AS INTEGER) AS board_id FROM exam_boards), "
    "g AS (SELECT board_id, CAST(o AS INTEGER) AS ordinal FROM b, range(1, 1001) t(o) WHERE board_id IS NOT NULL) "
    "SELECT board_id, ordinal, lpad(CAST(board_id AS VARCHAR), 2, '0') || lpad(CAST(ordinal AS VARCHAR), 6, '0') AS candidate_no, "
    "'https://diemthi.example.vn/giao-duc/diem-thi/2022/' || candidate_no || '.html' AS url FROM g"
)

RESOLVE_RESPONSES_SQL = (
    f"WITH g AS ({CANDIDATE_GRID_SQL}), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY candidate_no ORDER BY fetched_at DESC, url DESC) AS rk "
    "FROM html_fetches WHERE status IS NOT NULL), "
    "n AS (SELECT candidate_no, count(*) AS rows FROM html_fetches GROUP BY candidate_no) "
    "SELECT g.board_id, g.ordinal, g.candidate_no, CASE WHEN n.rows IS NULL THEN 404 ELSE r.status END AS status, "
    "r.fetched_at, r.body FROM g LEFT JOIN n USING (candidate_no) LEFT JOIN r ON r.candidate_no = g.candidate_no AND r.rk = 1"
)

RECRAWL_PRIORITY_SQL = (
    f"WITH s AS ({RESPONSE_STATS_SQL}), g AS ({ORDINAL_GAPS_SQL}), q AS ({RETRY_QUEUE_SQL}), "
    "f AS (SELECT source, board_id, dropped_hits, "
    "(SELECT count(*) FROM q WHERE q.source = s.source AND TRY_CAST(substr(q.candidate_no, 1, 2) AS INTEGER) = s.board_id) AS unanswered, "
    "(SELECT coalesce(sum(length), 0) FROM g WHERE g.source = s.source AND g.board_id = s.board_id) AS missing_ordinals FROM s) "
    "SELECT *, row_number() OVER (PARTITION BY source ORDER BY unanswered DESC, dropped_hits DESC, missing_ordinals DESC, board_id) "
    "AS rank FROM f"
)

RESUME_CRAWL_SQL = (
    _runs(LOGS_SQL)
    + ", e AS (SELECT source, board_id, min(end_ordinal) AS stop, max(ordinal) AS top, arg_max(miss_run, ordinal) AS run "
    "FROM runs GROUP BY ALL), "
    "asked AS (SELECT source, TRY_CAST(trim(board_code, ' ') AS INTEGER) AS board_id FROM exam_boards, (VALUES ('html'), ('api')) v(source) "
    "WHERE TRY_CAST(trim(board_code, ' ') AS INTEGER) IS NOT NULL UNION SELECT source, board_id FROM e), "
    "p AS (SELECT k.source, k.board_id, coalesce(stop, top, 0) AS last, "
    "CASE WHEN stop IS NULL THEN 21 - coalesce(run, 0) ELSE 0 END AS more "
    "FROM asked k LEFT JOIN e ON e.source = k.source AND e.board_id = k.board_id), "
    "n AS (SELECT source, board_id, last, CAST(unnest(range(1, CAST(least(last + more, 999999) + 1 AS BIGINT))) AS INTEGER) AS ordinal FROM p), "
    "m AS (SELECT *, lpad(CAST(board_id AS VARCHAR), 2, '0') || lpad(CAST(ordinal AS VARCHAR), 6, '0') AS no FROM n) "
    "SELECT n.source, n.board_id, n.ordinal, "
    "n.no AS candidate_no, "
    "CASE n.source WHEN 'html' THEN 'https://diemthi.example.vn/giao-duc/diem-thi/2022/' || n.no || '.html' "
    "ELSE 'https://api.tracuu.example.net/v2/lookup?id=' || n.no END AS url, "
    "CASE WHEN n.ordinal > last THEN 'next' WHEN r.outcome IS NULL THEN 'skipped' ELSE 'retry' END AS reason "
    "FROM m n LEFT JOIN runs r ON r.source = n.source AND r.board_id = n.board_id AND r.ordinal = n.ordinal "
    "WHERE r.outcome IS NULL OR r.outcome = 'error'"
)

VALIDATE_SCORE_FEEDS_SQL = " UNION ALL ".join(
    (
        f"SELECT * FROM (WITH p AS (SELECT record, CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT' AS obj "
        f"FROM score_feed_{year}), "
        "q AS (SELECT record, obj, CASE WHEN obj AND regexp_full_match(record->>'$.id', '[0-9]+') "
        "THEN TRY_CAST(record->>'$.id' AS BIGINT) END AS id, "
        + ", ".join(
            f"CASE WHEN obj THEN json_extract_string(record, '$.\"{k}\"') END AS v{i}" for i, k in enumerate(keys)
        )
        + " FROM p), s AS (SELECT *, "
        + " OR ".join(
            f"NOT (v{i} IS NULL OR {_trim_blank(f'v{i}')} = '' OR coalesce({_number(f'v{i}')} BETWEEN 0 AND 10, false))"
            for i in range(9)
        )
        + " AS bad_score, struct_pack("
        + ", ".join(f"s{i} := {_number(f'v{i}')}" for i in range(9))
        + ") AS sc FROM q), "
        "c AS (SELECT *, (SELECT count(DISTINCT s2.sc) FROM s s2 WHERE s2.id = s.id) AS versions FROM s) "
        f"SELECT {year} AS year, record, CASE WHEN NOT obj THEN 'not_json' "
        "WHEN id IS NULL OR id NOT BETWEEN 1000000 AND 99999999 THEN 'bad_id' "
        f"WHEN CAST(id // 1000000 AS INTEGER) NOT IN (SELECT board_id FROM ({CLEAN_BOARD_NAMES_SQL})) THEN 'unknown_board' "
        "WHEN bad_score THEN 'bad_score' WHEN versions > 1 THEN 'conflict' END AS reason FROM c) WHERE reason IS NOT NULL"
    )
    for year, keys in ((2022, S.LOCALIZED_LABELS), (2023, S.SUFFIXED_KEYS))
)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "etl_boards": ETL_BOARDS_SQL,
        "clean_board_names": CLEAN_BOARD_NAMES_SQL,
        "etl_scores_localized": SCORES_2022_SQL,
        "etl_scores_suffixed": SCORES_2023_SQL,
        "union_years": UNION_YEARS_SQL,
        "with_province": WITH_PROVINCE_SQL,
        "clean_scores": CLEAN_SCORES_SQL,
        "scores_long": SCORES_LONG_SQL,
        "duplicate_candidates": DUPLICATE_CANDIDATES_SQL,
        "board_coverage": BOARD_COVERAGE_SQL,
        "validate_score_feeds": VALIDATE_SCORE_FEEDS_SQL,
        "province_candidates_math": PROVINCE_CANDIDATES_MATH_SQL,
        "subject_summary": SUBJECT_SUMMARY_SQL,
        "score_distribution": SCORE_DISTRIBUTION_SQL,
        "province_ranking": PROVINCE_RANKING_SQL,
        "year_over_year": YEAR_OVER_YEAR_SQL,
        "subject_participation": SUBJECT_PARTICIPATION_SQL,
        "exam_track_split": EXAM_TRACK_SPLIT_SQL,
        "perfect_and_failing_scores": PERFECT_AND_FAILING_SCORES_SQL,
        "score_percentiles": SCORE_PERCENTILES_SQL,
        "province_subject_pivot": PROVINCE_SUBJECT_PIVOT_SQL,
        "candidate_percentile_rank": CANDIDATE_PERCENTILE_RANK_SQL,
        "score_mode": SCORE_MODE_SQL,
        "distribution_shift": DISTRIBUTION_SHIFT_SQL,
        "score_equating": SCORE_EQUATING_SQL,
        "identical_score_profiles": IDENTICAL_SCORE_PROFILES_SQL,
        "outlier_scores": OUTLIER_SCORES_SQL,
        "dashboard_refresh": DASHBOARD_REFRESH_SQL,
        "suspicious_top_scores": SUSPICIOUS_TOP_SCORES_SQL,
        "block_scores": BLOCK_SCORES_SQL,
        "block_top_candidates": BLOCK_TOP_CANDIDATES_SQL,
        "province_top_scorers": PROVINCE_TOP_SCORERS_SQL,
        "block_score_distribution": BLOCK_SCORE_DISTRIBUTION_SQL,
        "block_cutoff_bands": BLOCK_CUTOFF_BANDS_SQL,
        "subject_correlations": SUBJECT_CORRELATIONS_SQL,
        "miss_run_cutoff": MISS_RUN_CUTOFF_SQL,
        "response_stats": RESPONSE_STATS_SQL,
        "ordinal_gaps": ORDINAL_GAPS_SQL,
        "recrawl_priority": RECRAWL_PRIORITY_SQL,
        "resume_crawl": RESUME_CRAWL_SQL,
        "retry_queue": RETRY_QUEUE_SQL,
        "fetch_log_quality": FETCH_LOG_QUALITY_SQL,
        "candidate_grid": CANDIDATE_GRID_SQL,
        "resolve_responses": RESOLVE_RESPONSES_SQL,
    }
