"""Statistical models over the clean score table.

* :func:`kmeans_profiles` runs Lloyd's k-means with a fixed, reproducible start. Each round is one
  aggregation over the (cached) points; only the k centres travel to the driver, as in any
  distributed k-means. Means are summed as exact decimals, so a round gives the same centres
  whatever the partitioning.
* :func:`ols_fit` fits least squares from one pass of sufficient statistics (sums of products),
  then measures the residuals in a second pass.
* :func:`track_classifier` and :func:`impute_foreign_language` use Spark MLlib estimators.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake import schema as S

PROFILE_AXES = ("mathematics", "literature", "foreign_language")


def _centre_table(spark, centres: dict, group_col: str, axes, k: int) -> DataFrame:
    """One row per group with its centres as an array of ``k`` structs; a group with fewer distinct
    points has NULL for the missing ones. The centres travel as data (a broadcast of a few rows), so
    every round runs the same plan and the same compiled code."""
    struct = ", ".join(f"{a}: double" for a in axes)
    rows = [(g, [tuple(c) for c in cs] + [None] * (k - len(cs))) for g, cs in centres.items()]
    return spark.createDataFrame(rows, f"{group_col} int, _centres array<struct<{struct}>>")


def _with_nearest(df: DataFrame, centres: F.Column, k: int, axes, name: str) -> DataFrame:
    """Add ``name``: the 1-based number of the nearest of ``k`` centres, ties to the lower number.
    Distances are materialised as columns first, so the expression stays linear in ``k``."""
    c = df.withColumn("_cs", centres)
    for j in range(k):
        cj = F.col("_cs")[j]
        c = c.withColumn(f"_d{j}", sum((F.col(a) - cj.getField(a)) * (F.col(a) - cj.getField(a)) for a in axes))
    best = F.least(*[F.col(f"_d{j}") for j in range(k)])
    pick = None
    for j in range(k):
        pick = F.when(F.col(f"_d{j}") == best, F.lit(j + 1)) if pick is None else pick.when(F.col(f"_d{j}") == best, F.lit(j + 1))
    return c.withColumn(name, pick).drop("_cs", *[f"_d{j}" for j in range(k)])


def initial_centres(points: DataFrame, group_col: str, axes, k: int) -> dict:
    """Per group, the points of the ``k`` smallest ids having pairwise distinct points: the first
    id of each distinct point, the ``k`` smallest of those."""
    w = Window.partitionBy(group_col).orderBy("_first")
    top = points.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).orderBy(group_col, "_r")
    out: dict = {}
    for row in top.collect():
        out.setdefault(row[group_col], []).append(tuple(float(row[a]) for a in axes))
    return out


def kmeans_profiles(clean: DataFrame, k: int = 5, max_rounds: int = 100, group_col: str = "year",
                    axes=PROFILE_AXES) -> DataFrame:
    """Lloyd's k-means per ``group_col`` over candidates having every axis score.

    Candidates with the same point always join the same cluster, so the rounds run over the
    distinct points weighted by their number of candidates: exactly the same clustering, on a
    table bounded by the score grid rather than by the number of candidates. Each round is one
    aggregation. Sums are exact, so the rounds end when the centres stay as they are.

    Returns one row per group and cluster: ``cluster`` (numbered by initial centre, smallest id
    first), the centre coordinates ``centre_<axis>`` and ``size``.
    """
    spark = clean.sparkSession
    has_all = F.greatest(*[F.col(a).isNull() for a in axes]) == F.lit(False)
    points = (
        clean.where(has_all)
        .groupBy(group_col, *axes)
        .agg(F.count(F.lit(1)).alias("_w"), F.min("id").alias("_first"))
    )
    # A year has at most as many distinct points as the score grid, so they fit into few partitions.
    points = points.coalesce(max(1, spark.sparkContext.defaultParallelism // 2)).persist()
    centres = initial_centres(points, group_col, axes, k)
    sizes: dict = {}
    for _ in range(max_rounds):
        table = _centre_table(spark, centres, group_col, axes, k)
        assigned = _with_nearest(points.join(F.broadcast(table), group_col), F.col("_centres"), k, axes, "_cluster")
        stats = assigned.groupBy(group_col, "_cluster").agg(
            F.sum("_w").alias("_size"), *[F.sum(F.col(a).cast("decimal(20,6)") * F.col("_w")).alias(f"_sum_{a}") for a in axes]
        ).collect()
        sizes = {(r[group_col], r["_cluster"]): r["_size"] for r in stats}
        new = {g: list(cs) for g, cs in centres.items()}
        for r in stats:
            new[r[group_col]][r["_cluster"] - 1] = tuple(float(r[f"_sum_{a}"] / r["_size"]) for a in axes)
        if new == centres:
            break
        centres = new
    points.unpersist()
    rows = [
        (g, j + 1, *c, int(sizes.get((g, j + 1), 0)))
        for g, cs in sorted(centres.items())
        for j, c in enumerate(cs)
    ]
    schema = f"{group_col} int, cluster int, " + ", ".join(f"centre_{a} double" for a in axes) + ", size bigint"
    return spark.createDataFrame(rows, schema)


def ols_fit(clean: DataFrame, target: str = "foreign_language", features=("mathematics", "literature"),
            group_col: str = "year") -> DataFrame:
    """Least squares ``target ~ intercept + features`` per group, without regularisation.

    Coefficients come from the normal equations built from one aggregation of sums of products
    (solved with centred moments for stability); ``r2`` from a second pass over the residuals.
    NULL coefficients when the fit is not unique.
    """
    if len(features) != 2:
        raise ValueError("ols_fit solves two features")
    x1, x2 = features
    rows = clean.where(F.col(target).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    m = rows.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x1).alias("_m1"), F.avg(x2).alias("_m2"), F.avg(target).alias("_my"),
        F.covar_pop(x1, x1).alias("_s11"), F.covar_pop(x2, x2).alias("_s22"), F.covar_pop(x1, x2).alias("_s12"),
        F.covar_pop(x1, target).alias("_s1y"), F.covar_pop(x2, target).alias("_s2y"),
    )
    det = F.col("_s11") * F.col("_s22") - F.col("_s12") * F.col("_s12")
    unique = det > F.lit(1e-12) * F.col("_s11") * F.col("_s22")
    b1 = F.when(unique, (F.col("_s1y") * F.col("_s22") - F.col("_s2y") * F.col("_s12")) / det)
    b2 = F.when(unique, (F.col("_s2y") * F.col("_s11") - F.col("_s1y") * F.col("_s12")) / det)
    fit = m.select(group_col, "rows", "_my", b1.alias(f"coef_{x1}"), b2.alias(f"coef_{x2}"), "_m1", "_m2")
    fit = fit.withColumn(
        "intercept", F.col("_my") - F.col(f"coef_{x1}") * F.col("_m1") - F.col(f"coef_{x2}") * F.col("_m2")
    )
    pred = F.col("intercept") + F.col(f"coef_{x1}") * F.col(x1) + F.col(f"coef_{x2}") * F.col(x2)
    resid = rows.join(fit.select(group_col, "intercept", f"coef_{x1}", f"coef_{x2}", "_my"), group_col).groupBy(
        group_col
    ).agg(
        F.sum((F.col(target) - pred) * (F.col(target) - pred)).alias("_ssr"),
        F.sum((F.col(target) - F.col("_my")) * (F.col(target) - F.col("_my"))).alias("_sst"),
    )
    return fit.join(resid, group_col).select(
        group_col, "rows", "intercept", f"coef_{x1}", f"coef_{x2}",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_ssr") / F.col("_sst")).alias("r2"),
    )


def subject_difficulty(clean: DataFrame) -> DataFrame:
    """What each subject's mean would be if every candidate had sat it, per year.

    A score is modelled as the candidate's ability plus the subject's ease, fitted by least squares.
    Candidates who sat the same subjects add up to one row of sums, and these rows, at most 511 a year, hold
    all that the fit needs. ``adjusted_mean`` is taken over all candidates with a score in the subject or in one
    linked to it through candidates who sat both.
    """
    taken = F.array_compact(F.array(*[F.when(F.col(s).isNotNull(), F.lit(i)) for i, s in enumerate(S.SUBJECTS)]))
    sheets = clean.groupBy("year", taken.alias("taken")).agg(F.count(F.lit(1)).alias("n"), *[F.sum(s).alias(s) for s in S.SUBJECTS])
    by_year: dict = {}
    for row in sheets.where(F.size("taken") > 0).collect():
        by_year.setdefault(row["year"], []).append((row["taken"], row["n"], np.array([row[s] or 0.0 for s in S.SUBJECTS])))
    out = []
    for year, rows in sorted(by_year.items()):
        # Without each candidate's own mean, only the eases are left to fit.
        moments, sums, linked = np.zeros((9, 9)), np.zeros(9), np.eye(9, dtype=bool)
        takers, totals = np.zeros(9, int), np.zeros(9)
        for subjects, n, total in rows:
            both = np.ix_(subjects, subjects)
            moments[both] += n * (np.eye(len(subjects)) - 1 / len(subjects))
            sums[subjects] += total[subjects] - total.sum() / len(subjects)
            linked[both] = True
            takers[subjects] += n
            totals += total
        for _ in S.SUBJECTS:
            linked = linked @ linked
        ease = np.linalg.lstsq(moments, sums, rcond=1e-12)[0]
        for s in np.flatnonzero(takers):
            own = [(n, total.sum() / len(t) - n * ease[t].mean()) for t, n, total in rows if linked[s, t[0]]]
            candidates, ability = map(sum, zip(*own))
            out.append((year, S.SUBJECTS[s], int(takers[s]), float(totals[s] / takers[s]), float(ability / candidates + ease[s])))
    return clean.sparkSession.createDataFrame(
        out, "year int, subject string, takers bigint, mean_score double, adjusted_mean double"
    )


def _holdout(id_col: str = "id", folds: int = 5) -> F.Column:
    """A reproducible 1-in-``folds`` hold-out flag from a hash of the id."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(folds)) == 0


def track_classifier(clean: DataFrame, features=("mathematics", "literature", "foreign_language")) -> DataFrame:
    """Logistic regression predicting whether a candidate sat the natural (1) or social (0)
    sciences paper from the compulsory scores, per year; trained on four fifths of the candidates
    and scoring the held-out fifth.

    Returns the held-out candidates: year, id, actual, predicted, probability (of natural) and
    the year's held-out accuracy. A year without candidates to learn from is left out.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from scorelake.operators.reports import exam_track

    data = (
        clean.withColumn("_track", exam_track())
        .where(F.col("_track").isin("natural", "social"))
        .where(F.greatest(*[F.col(f).isNull() for f in features]) == F.lit(False))
        .select("year", "id", *features, (F.col("_track") == "natural").cast("double").alias("label"),
                _holdout().alias("_test"))
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    out = clean.sparkSession.createDataFrame([], "year int, id long, actual int, predicted int, probability double")
    years = [r["year"] for r in data.where(~F.col("_test")).select("year").distinct().orderBy("year").collect()]
    for y in years:
        part = assembler.transform(data.where(F.col("year") == y))
        model = LogisticRegression(maxIter=50, regParam=0.0).fit(part.where(~F.col("_test")))
        scored = model.transform(part.where("_test")).select(
            "year", "id", F.col("label").cast("int").alias("actual"),
            F.col("prediction").cast("int").alias("predicted"),
            vector_to_array("probability")[1].alias("probability"),
        )
        out = out.unionByName(scored)
    accuracy = out.groupBy("year").agg(
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy")
    )
    # One row a year, so it is broadcast.
    return out.join(F.broadcast(accuracy), "year").select(*out.columns, "accuracy")


def impute_foreign_language(clean: DataFrame) -> DataFrame:
    """Predict the foreign-language score of every candidate who has none, per year, by linear
    regression on the other eight subjects, clipped to 0-10; and fill the two block totals that
    use it (a01, d01).

    Each other subject gives two features: its score, 0 where it was not taken, and whether it was
    taken. So no candidate is left out, whatever papers they sat. Returns year, id, board_id,
    predicted_foreign_language, a01_filled, d01_filled (NULL where another part of the total is
    missing), and the year's hold-out error ``holdout_rmse``, measured on a fifth of the
    candidates who have the score (NULL if they are too few). A year without candidates to learn from is left out.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    others = [s for s in S.SUBJECTS if s != "foreign_language"]
    base = clean.withColumns(
        {f"_{s}": F.coalesce(F.col(s), F.lit(0.0)) for s in others}
        | {f"_has_{s}": F.col(s).isNotNull().cast("double") for s in others}
    )
    columns = [f"{prefix}{s}" for s in others for prefix in ("_", "_has_")]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    out = clean.sparkSession.createDataFrame([], (
        "year int, id long, board_id int, predicted_foreign_language double, a01_filled double, d01_filled double, holdout_rmse double"
    ))
    learnt = base.where(F.col("foreign_language").isNotNull() & ~_holdout())
    years = [r["year"] for r in learnt.select("year").distinct().orderBy("year").collect()]
    for y in years:
        part = assembler.transform(base.where(F.col("year") == y))
        known = part.where(F.col("foreign_language").isNotNull()).withColumn("_test", _holdout())
        # Papers are taken in fixed groups, so some features repeat others; a slight penalty keeps
        # the solution unique.
        model = LinearRegression(labelCol="foreign_language", regParam=1e-4).fit(known.where(~F.col("_test")))
        tested = known.where("_test")
        rmse = None if tested.isEmpty() else float(model.evaluate(tested).rootMeanSquaredError)
        pred = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0))
        filled = model.transform(part.where(F.col("foreign_language").isNull())).select(
            "year", "id", "board_id", pred.alias("predicted_foreign_language"),
            (F.col("mathematics") + F.col("physics") + pred).alias("a01_filled"),
            (F.col("mathematics") + F.col("literature") + pred).alias("d01_filled"),
            F.lit(rmse).cast("double").alias("holdout_rmse"),
        )
        out = out.unionByName(filled)
    return out
