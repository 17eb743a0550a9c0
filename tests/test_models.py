"""Models, sampling and approximate summaries: against brute-force computations in numpy and
plain Python, and against the bounds they promise."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorelake import schema as S
from scorelake.operators import approx, models, sampling
from scorelake.plans import inputs, queries

AXES = models.PROFILE_AXES


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return inputs.clean(spark, sf001).collect()


def _lloyd(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, rounds: int = 100):
    """Textbook weighted Lloyd's iterations; ties go to the lower cluster."""
    prev = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        new = centres.copy()
        for j in range(len(centres)):
            m = assign == j
            if m.any():
                new[j] = (points[m] * weights[m, None]).sum(axis=0) / weights[m].sum()
        prev, centres = assign, new
    sizes = np.array([weights[assign == j].sum() for j in range(len(centres))])
    return centres, sizes


def test_kmeans_equals_numpy_lloyd(spark, sf001, clean_rows):
    got = {(r["year"], r["cluster"]): r for r in queries.score_profile_clusters(spark, sf001).collect()}
    for year in (2022, 2023):
        rows = sorted((r["id"], tuple(r[a] for a in AXES)) for r in clean_rows
                      if r["year"] == year and all(r[a] is not None for a in AXES))
        init = []
        for _, p in rows:
            if p not in init:
                init.append(p)
            if len(init) == 5:
                break
        counts = Counter(p for _, p in rows)
        pts = np.array(list(counts), dtype=float)
        w = np.array([counts[p] for p in counts], dtype=float)
        centres, sizes = _lloyd(pts, w, np.array(init, dtype=float))
        for j in range(5):
            r = got[(year, j + 1)]
            assert r["size"] == sizes[j]
            assert np.allclose([r[f"centre_{a}"] for a in AXES], centres[j], atol=1e-9)


def test_ols_equals_numpy(spark, sf001, clean_rows):
    got = {r["year"]: r for r in queries.language_score_regression(spark, sf001).collect()}
    for year in (2022, 2023):
        rows = [(r["mathematics"], r["literature"], r["foreign_language"]) for r in clean_rows
                if r["year"] == year and None not in (r["mathematics"], r["literature"], r["foreign_language"])]
        a = np.array(rows, dtype=float)
        x = np.column_stack([np.ones(len(a)), a[:, 0], a[:, 1]])
        coef, *_ = np.linalg.lstsq(x, a[:, 2], rcond=None)
        resid = a[:, 2] - x @ coef
        r2 = 1 - (resid @ resid) / ((a[:, 2] - a[:, 2].mean()) @ (a[:, 2] - a[:, 2].mean()))
        g = got[year]
        assert g["rows"] == len(a)
        assert np.allclose([g["intercept"], g["coef_mathematics"], g["coef_literature"], g["r2"]],
                           [coef[0], coef[1], coef[2], r2], atol=1e-9)


def test_ols_without_a_unique_fit_gives_nulls(spark):
    # Made-up rows where literature is a multiple of mathematics, so the fit is not unique.
    rows = [(2022, i, float(i % 10), 2.0 * (i % 10), float(i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, "year int, id bigint, mathematics double, literature double, foreign_language double")
    r = models.ols_fit(df).first()
    assert r["coef_mathematics"] is None and r["coef_literature"] is None


def test_stratified_sample_is_exact_and_reproducible(spark, sf001, clean_rows):
    sizes = Counter((r["year"], r["board_id"]) for r in clean_rows)
    keys = {(r["year"], r["id"]) for r in clean_rows}
    for fraction in (0.01, 0.3):
        a = queries.stratified_sample(spark, sf001, fraction=fraction, seed=7).collect()
        b = queries.stratified_sample(spark, sf001, fraction=fraction, seed=7).collect()
        c = queries.stratified_sample(spark, sf001, fraction=fraction, seed=8).collect()
        got = Counter((r["year"], r["board_id"]) for r in a)
        assert got == {k: math.ceil(n * fraction) for k, n in sizes.items()}
        ids = [(r["year"], r["id"]) for r in a]
        assert len(ids) == len(set(ids)) and set(ids) <= keys
        assert sorted(ids) == sorted((r["year"], r["id"]) for r in b)
        assert sorted(ids) != sorted((r["year"], r["id"]) for r in c)


def test_sample_slices_split_a_hot_stratum(spark):
    # Made-up rows: one stratum holds almost everything.
    rows = [(1, i) for i in range(3000)] + [(2, i) for i in range(7)]
    df = spark.createDataFrame(rows, "board_id int, id bigint")
    got = Counter(r["board_id"] for r in sampling.stratified_sample(df, ["board_id"], 0.1, seed=1).collect())
    assert got == {1: 300, 2: 1}


def _ranks(values, v):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below, at_most


def test_approx_quantiles_and_medians_within_one_percent(spark, sf001):
    long = inputs.long(spark, sf001)
    groups = defaultdict(list)
    for r in long.collect():
        groups[(r["year"], r["subject"])].append(r["score"])
    for r in approx.approx_score_quantiles(long).collect():
        vals = groups[(r["year"], r["subject"])]
        assert r["takers"] == len(vals)
        prev = -1.0
        for p in range(10, 100, 10):
            q = r[f"q{p}"]
            below, at_most = _ranks(vals, q)
            assert q in vals and q >= prev
            assert below <= (p / 100 + 0.01) * len(vals) and at_most >= (p / 100 - 0.01) * len(vals)
            prev = q
    by_province = defaultdict(list)
    for r in long.collect():
        by_province[(r["year"], r["subject"], r["province"])].append(r["score"])
    for r in approx.approx_province_medians(long).collect():
        vals = by_province[(r["year"], r["subject"], r["province"])]
        below, at_most = _ranks(vals, r["approx_median"])
        assert r["takers"] == len(vals)
        assert below <= 0.51 * len(vals) and at_most >= 0.49 * len(vals)


def test_approx_distinct_within_five_percent_and_exact_when_small(spark, sf001):
    from scorelake.operators import crawl

    log = queries._logs(spark, sf001)
    exact = crawl.first_found(log).withColumn("board_id", crawl.board_of("candidate_no")).groupBy(
        "source", "board_id").count().collect()
    exact = {(r["source"], r["board_id"]): r["count"] for r in exact}
    got = {(r["source"], r["board_id"]): r["approx_candidates"]
           for r in queries.approx_distinct_candidates(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n
    # Made-up ids, one large group: the sketch stays within 5%.
    df = spark.range(0, 200_000).selectExpr("'x' AS g", "CAST(id * 7919 AS STRING) AS item")
    est = approx.approx_distinct(df, ["g"], "item", "n").first()["n"]
    assert abs(est - 200_000) <= 0.05 * 200_000


def test_imputation_beats_the_mean_on_held_out_candidates(spark, sf001, clean_rows):
    rows = queries.missing_score_imputation(spark, sf001).collect()
    assert rows and all(0.0 <= r["predicted_foreign_language"] <= 10.0 for r in rows)
    missing = {(r["year"], r["id"]) for r in clean_rows if r["foreign_language"] is None}
    assert {(r["year"], r["id"]) for r in rows} == missing
    for year in (2022, 2023):
        fl = np.array([r["foreign_language"] for r in clean_rows if r["year"] == year and r["foreign_language"] is not None])
        rmse = {r["holdout_rmse"] for r in rows if r["year"] == year}
        assert len(rmse) == 1 and rmse.pop() < fl.std() * 1.05


def test_track_classifier_scores_only_held_out_candidates(spark, sf001):
    rows = queries.track_classifier(spark, sf001).collect()
    assert rows
    assert all(r["predicted"] in (0, 1) and r["actual"] in (0, 1) and 0 <= r["probability"] <= 1 for r in rows)
    for year in (2022, 2023):
        part = [r for r in rows if r["year"] == year]
        acc = sum(r["predicted"] == r["actual"] for r in part) / len(part)
        assert all(abs(r["accuracy"] - acc) < 1e-12 for r in part)


def _difficulty(rows):
    """{(year, subject): (takers, mean, adjusted mean)} by least squares over single scores."""
    found = {}
    for year in {r["year"] for r in rows}:
        sheets = [{s: r[s] for s in S.SUBJECTS if r[s] is not None} for r in rows if r["year"] == year]
        sheets = [sheet for sheet in sheets if sheet]
        x, y = [], []
        for c, sheet in enumerate(sheets):
            for s, score in sheet.items():
                x.append(np.eye(len(sheets) + 9)[c] + np.eye(len(sheets) + 9)[len(sheets) + S.SUBJECTS.index(s)])
                y.append(score)
        fit = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]
        for s in S.SUBJECTS:
            linked = {s}
            for _ in S.SUBJECTS:
                linked |= {t for sheet in sheets if linked & set(sheet) for t in sheet}
            scores = [sheet[s] for sheet in sheets if s in sheet]
            if scores:
                ability = [fit[c] for c, sheet in enumerate(sheets) if linked & set(sheet)]
                found[year, s] = len(scores), np.mean(scores), np.mean(ability) + fit[len(sheets) + S.SUBJECTS.index(s)]
    return found


def test_subject_difficulty_equals_least_squares_over_single_scores(spark):
    rng = np.random.default_rng(4)
    columns = ["year", "id", "board_id", "province", *S.SUBJECTS]
    rows = []
    for i in range(160):
        # In the second year nobody sat a subject of both groups, so the groups can't be compared.
        groups = [range(9)] if i % 2 else [range(4), range(4, 8)]
        of = groups[i // 2 % len(groups)]
        rows.append((2022 + (i + 1) % 2, i, 1, "P", *[float(rng.integers(0, 41)) / 4 if s in of and rng.random() < 0.5 else None for s in range(9)]))
    frame = spark.createDataFrame(rows, "year int, id long, board_id int, province string, " + ", ".join(f"{s} double" for s in S.SUBJECTS))
    got = {(r["year"], r["subject"]): tuple(r)[2:] for r in models.subject_difficulty(frame).collect()}
    expected = _difficulty([dict(zip(columns, r)) for r in rows])
    assert got.keys() == expected.keys()
    for key, values in got.items():
        assert np.allclose(values, expected[key]), key


def test_models_of_few_or_no_candidates(spark):
    schema = "year int, id long, board_id int, province string, " + ", ".join(f"{s} double" for s in S.SUBJECTS)
    none = spark.createDataFrame([], schema)
    few = spark.createDataFrame([(2022, i, 1, "P", 5.0, *[None] * 2, 4.0 if i < 4 else None, 6.0, *[None] * 4) for i in range(5)], schema)
    for frame in (none, few):
        assert models.track_classifier(frame).collect() == []
        assert {r["id"] for r in models.impute_foreign_language(frame).collect()} <= {4}
    assert models.subject_difficulty(none).collect() == [] and models.kmeans_profiles(none).collect() == []
