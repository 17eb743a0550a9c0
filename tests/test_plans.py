"""Plan shape: what Spark will run at scale, read from ``DataFrame.explain`` output."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from scorelake.plans import queries


def _explain(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def _node_inputs(plan: str, node: str) -> list[str]:
    """The ``Input [..]`` lists of every node called ``node`` in a formatted plan."""
    out = []
    for block in re.split(r"\n(?=\(\d+\) )", plan):
        if re.match(rf"\(\d+\) {node}\b", block):
            m = re.search(r"Input \[\d+\]: \[(.*)\]", block)
            out.append(m.group(1) if m else "")
    return out


def test_board_dimension_is_broadcast_to_the_fact_rows(spark, sf001):
    assert "BroadcastHashJoin" in _explain(queries.province_candidates_math(spark, sf001))


def test_scans_read_only_the_columns_they_need(spark, sf001):
    plan = _explain(queries.retry_queue(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("body" not in s for s in schemas)


def test_stopping_rule_windows_never_span_a_whole_board(spark, sf001):
    # Row-level windows run per block (when the per-candidate rows are materialised); the windows
    # left in the plan carry running values across blocks, over one row per block.
    plan = _explain(queries.miss_run_cutoff(spark, sf001), "simple")
    windows = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert windows and all("_block" in w for w in windows)


def test_no_candidate_is_shuffled_by_board(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _explain(queries.miss_run_cutoff(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
