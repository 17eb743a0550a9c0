"""Reports over the clean score table (one row per candidate and year) and its long form (one row
per candidate, year and subject).

Grouped reports aggregate partially before the shuffle. Order statistics (percentiles, mode,
cumulative shares) are computed from per-score histograms: scores take at most a few hundred
distinct values, so a histogram per year and subject is tiny whatever the number of candidates,
and exact answers need no sort of the candidates themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake import schema as S


def province_candidates_math(clean: DataFrame) -> DataFrame:
    """Candidates per year and province, with the number and mean of mathematics scores."""
    return clean.groupBy("year", "province").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count("mathematics").alias("math_takers"),
        F.avg("mathematics").alias("mean_mathematics"),
    )


def takers(long: DataFrame) -> F.Column:
    """How many candidates a row stands for. Reports by subject also take a table of counts, whose rows say it
    in ``candidates``."""
    return F.col("candidates") if "candidates" in long.columns else F.lit(1)


def subject_summary(long: DataFrame) -> DataFrame:
    """Count, mean, exact median, min and max per year, subject and province, plus a national row
    per year and subject (NULL province is its own group). Rows are counted per score first; only
    those counts are added up twice."""
    counts = long.groupBy("year", "subject", "province", "score").agg(F.sum(takers(long)).alias("_rows"))
    levels = F.array(
        F.struct(F.lit("province").alias("level"), F.col("province")),
        F.struct(F.lit("national").alias("level"), F.lit(None).cast("string").alias("province")),
    )
    keys = ["year", "subject", "level", "province"]
    h = score_histogram(counts.select("year", "subject", "score", "_rows", F.inline(levels)), keys, F.sum("_rows"))
    return h.groupBy(*keys).agg(
        F.max("takers").alias("takers"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"),
        median_of_histogram().alias("median_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def score_distribution(long: DataFrame, width: float = 0.25) -> DataFrame:
    """Histogram per year and subject: bins start at floor(score / width) * width."""
    bin_start = (F.floor(F.col("score") / F.lit(width)) * F.lit(width)).cast("double")
    return long.groupBy("year", "subject", bin_start.alias("bin_start")).agg(F.sum(takers(long)).alias("takers"))


def province_ranking(long: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` boards by mean score per year and subject; ties go to the smaller board id."""
    per_board = (
        long.where(F.col("province").isNotNull())
        .groupBy("year", "subject", "board_id", "province")
        .agg(F.sum(F.col("score").cast("decimal(20,6)") * takers(long)).alias("_total"), F.sum(takers(long)).alias("takers"))
        # Exact sums, so that boards with equal means tie whatever order their scores are added in.
        .withColumn("_mean", F.col("_total") / F.col("takers"))
        .withColumn("mean_score", F.col("_mean").cast("double"))
    )
    w = Window.partitionBy("year", "subject").orderBy(F.col("_mean").desc(), F.col("board_id").asc())
    return (
        per_board.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "subject", "rank", "board_id", "province", "mean_score", "takers")
    )


def year_over_year(long: DataFrame, before: int = 2022, after: int = 2023) -> DataFrame:
    """Takers and mean per subject and board in two years, and the change of the mean."""
    n = {year: F.when(F.col("year") == year, takers(long)).otherwise(0) for year in (before, after)}
    g = (
        long.where(F.col("province").isNotNull() & F.col("year").isin(before, after))
        .groupBy("subject", "board_id", "province")
        .agg(
            *[F.sum(n[year]).alias(f"takers_{year}") for year in n],
            *[F.try_divide(F.sum(F.col("score") * n[year]), F.sum(n[year])).alias(f"mean_{year}") for year in n],
        )
    )
    return g.withColumn("mean_change", F.col(f"mean_{after}") - F.col(f"mean_{before}"))


def subject_participation(clean: DataFrame) -> DataFrame:
    """Share of each province's candidates who sat each subject, per year."""
    g = clean.groupBy("year", "province").agg(
        F.count(F.lit(1)).alias("candidates"), *[F.count(s).alias(s) for s in S.SUBJECTS]
    )
    return (
        g.unpivot(["year", "province", "candidates"], S.SUBJECTS, "subject", "takers")
        .withColumn("share", F.col("takers") / F.col("candidates"))
        .select("year", "province", "subject", "candidates", F.col("takers").cast("bigint"), "share")
    )


def exam_track() -> F.Column:
    """The combined paper a candidate sat: natural, social, both or core_only."""
    nat = F.lit(False)
    for s in S.NATURAL_SCIENCES:
        nat = nat | F.col(s).isNotNull()
    soc = F.lit(False)
    for s in S.SOCIAL_SCIENCES:
        soc = soc | F.col(s).isNotNull()
    return (
        F.when(nat & soc, "both").when(nat, "natural").when(soc, "social").otherwise("core_only")
    )


def exam_track_split(clean: DataFrame) -> DataFrame:
    """Candidates per year, province and track."""
    return clean.groupBy("year", "province", exam_track().alias("track")).agg(F.count(F.lit(1)).alias("candidates"))


def perfect_and_failing_scores(long: DataFrame, fail_mark: float = 1.0) -> DataFrame:
    """Takers, perfect tens and eliminating marks (at most ``fail_mark``) per year, subject, province."""
    return long.groupBy("year", "subject", "province").agg(
        F.count(F.lit(1)).alias("takers"),
        F.count_if(F.col("score") == 10.0).alias("perfect"),
        F.count_if(F.col("score") <= fail_mark).alias("failing"),
    )


def province_subject_pivot(clean: DataFrame) -> DataFrame:
    """One row per year and board with candidates and the mean of every subject."""
    return (
        clean.where(F.col("province").isNotNull())
        .groupBy("year", "board_id", "province")
        .agg(F.count(F.lit(1)).alias("candidates"), *[F.avg(s).alias(f"mean_{s}") for s in S.SUBJECTS])
    )


def score_histogram(long: DataFrame, keys=("year", "subject"), rows: F.Column | None = None) -> DataFrame:
    """Rows per distinct score within each group of ``keys``, with cumulative counts. ``rows`` is the
    aggregate that counts them, where ``long`` is itself a table of counts.

    ``n`` counts rows with exactly the score, ``below`` rows with a lower score, ``at_most`` rows
    with the score or lower and ``takers`` all rows of the group. The histogram has one row per
    distinct score, so the windows over it are small.
    """
    keys = list(keys)
    h = long.groupBy(*keys, "score").agg((F.count(F.lit(1)) if rows is None else rows).alias("n"))
    w = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        h.withColumn("at_most", F.sum("n").over(w))
        .withColumn("takers", F.sum("n").over(Window.partitionBy(*keys)))
        .withColumn("below", F.col("at_most") - F.col("n"))
    )


def median_of_histogram() -> F.Column:
    """The median of each group of :func:`score_histogram`: its middle score, or the mean of the two."""
    def at(position: F.Column) -> F.Column:
        return F.min(F.when(F.col("at_most") >= position, F.col("score")))

    return (at(F.floor((F.col("takers") + 1) / 2)) + at(F.floor(F.col("takers") / 2) + 1)) / 2


def score_percentiles(long: DataFrame, percents=(10, 25, 50, 75, 90)) -> DataFrame:
    """Exact nearest-rank percentiles per year and subject: pX is the score at position
    ceil(X/100 * takers) in ascending order."""
    h = score_histogram(long)
    aggs = []
    for p in percents:
        rank = F.floor((F.col("takers") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("at_most") >= rank, F.col("score"))).alias(f"p{p}"))
    return h.groupBy("year", "subject").agg(F.max("takers").alias("takers"), *aggs)


def score_mode(long: DataFrame) -> DataFrame:
    """The most frequent score per year and subject (the lowest on ties), its count and takers."""
    h = score_histogram(long)
    w = Window.partitionBy("year", "subject").orderBy(F.col("n").desc(), F.col("score").asc())
    return (
        h.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("year", "subject", F.col("score").alias("mode_score"), F.col("n").alias("mode_count"), "takers")
    )


def candidate_percentile_rank(long: DataFrame) -> DataFrame:
    """Each candidate's share of the year's takers of a subject who scored strictly lower."""
    h = score_histogram(long).select("year", "subject", "score", "below", "takers")
    return long.join(h, ["year", "subject", "score"]).select(
        "year", "subject", "id", "score", "below", "takers",
        (F.lit(100.0) * F.col("below") / F.col("takers")).alias("percentile"),
    )


def _two_year_histogram(long: DataFrame, before: int, after: int) -> DataFrame:
    """Per subject and distinct score of either year: counts at most that score in each year."""
    h = long.where(F.col("year").isin(before, after)).groupBy("subject", "score").agg(
        F.count(F.when(F.col("year") == before, 1)).alias("n_a"),
        F.count(F.when(F.col("year") == after, 1)).alias("n_b"),
    )
    cum = Window.partitionBy("subject").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("subject")
    return (
        h.withColumn("c_a", F.sum("n_a").over(cum))
        .withColumn("c_b", F.sum("n_b").over(cum))
        .withColumn("t_a", F.sum("n_a").over(whole))
        .withColumn("t_b", F.sum("n_b").over(whole))
        .where((F.col("t_a") > 0) & (F.col("t_b") > 0))
    )


def distribution_shift(long: DataFrame, before: int = 2022, after: int = 2023) -> DataFrame:
    """Kolmogorov-Smirnov distance between a subject's score distributions in two years.

    Gaps are compared exactly as integers (c_a * t_b - c_b * t_a), so ``at_score`` is the
    smallest score reaching the largest gap without floating-point ties going astray.
    """
    h = _two_year_histogram(long, before, after)
    gap = F.abs(F.col("c_a").cast("decimal(38,0)") * F.col("t_b") - F.col("c_b").cast("decimal(38,0)") * F.col("t_a"))
    w = Window.partitionBy("subject").orderBy(F.col("_gap").desc(), F.col("score").asc())
    return (
        h.withColumn("_gap", gap)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(
            "subject",
            F.col("t_a").alias(f"takers_{before}"),
            F.col("t_b").alias(f"takers_{after}"),
            (F.col("_gap").cast("double") / (F.col("t_a").cast("double") * F.col("t_b"))).alias("ks_statistic"),
            F.col("score").alias("at_score"),
        )
    )


def score_equating(long: DataFrame, before: int = 2022, after: int = 2023) -> DataFrame:
    """Equipercentile equating: each score s of the earlier year maps to the smallest later-year
    score t with F_after(t) >= F_before(s).

    Both cumulative shares are put on one exact integer scale (share * t_a * t_b); in that order,
    with later-year points placed after earlier-year points of equal share, the answer for an
    earlier-year point is the next later-year point.
    """
    h = _two_year_histogram(long, before, after)
    a = h.where(F.col("n_a") > 0).select(
        "subject", "score", (F.col("c_a").cast("decimal(38,0)") * F.col("t_b")).alias("_key"),
        F.lit(0).alias("_side"), (F.col("c_a") / F.col("t_a")).alias("cum_share"),
    )
    b = h.where(F.col("n_b") > 0).select(
        "subject", "score", (F.col("c_b").cast("decimal(38,0)") * F.col("t_a")).alias("_key"),
        F.lit(1).alias("_side"), F.lit(None).cast("double").alias("cum_share"),
    )
    w = (
        Window.partitionBy("subject")
        .orderBy("_key", "_side", "score")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    u = a.unionByName(b).withColumn(
        "equated", F.first(F.when(F.col("_side") == 1, F.col("score")), ignorenulls=True).over(w)
    )
    return u.where(F.col("_side") == 0).select(
        "subject", F.col("score").alias(f"score_{before}"), F.col("cum_share").alias(f"cum_share_{before}"),
        F.col("equated").alias(f"equated_{after}"),
    )


def outlier_scores(long: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Scores more than ``threshold`` population standard deviations from their board's mean in
    that subject and year. The per-board statistics table is small and joins back cheaply."""
    rows = long.where(F.col("board_id").isNotNull())
    stats = rows.groupBy("year", "subject", "board_id").agg(
        F.avg("score").alias("_mean"), F.stddev_pop("score").alias("_sd")
    ).where(F.col("_sd") > 0)
    z = (F.col("score") - F.col("_mean")) / F.col("_sd")
    return (
        rows.join(stats, ["year", "subject", "board_id"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("year", "subject", "id", "board_id", "score", "z")
    )


def subject_correlations(clean: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of subjects per year, over candidates who sat both.

    Each candidate contributes one row per pair of subjects it sat (an explode, no join), and one
    grouped aggregation over (year, pair) gives counts and correlations, partially aggregated
    before the shuffle. NULL when fewer than 2 pairs or a score has no variance.
    """
    names = sorted(S.SUBJECTS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    items = F.array(*[
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
               F.struct(F.lit(a).alias("subject_a"), F.lit(b).alias("subject_b"),
                        F.col(a).alias("x"), F.col(b).alias("y")))
        for a, b in pairs
    ])
    long_pairs = clean.select("year", F.explode(F.filter(items, lambda p: p.isNotNull())).alias("p")).select(
        "year", "p.*"
    )
    g = long_pairs.groupBy("year", "subject_a", "subject_b").agg(
        F.count(F.lit(1)).alias("pairs"), F.corr("x", "y").alias("_c"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    observed = g.select("year", "subject_a", "subject_b", "pairs", F.when(ok, F.col("_c")).alias("correlation"))
    # Pairs nobody sat still get a row (pairs = 0), one per year present.
    every = clean.select("year").distinct().select(
        "year", F.inline(F.array(*[F.struct(F.lit(a).alias("subject_a"), F.lit(b).alias("subject_b")) for a, b in pairs]))
    )
    return every.join(observed, ["year", "subject_a", "subject_b"], "left").select(
        "year", "subject_a", "subject_b", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "correlation"
    )


def identical_score_profiles(clean: DataFrame, min_scores: int = 6) -> DataFrame:
    """Candidates of one board and year sharing their full score sheet with at least one other.

    Groups are found with an aggregation (partial on the map side, so a very large group costs no
    more than a small one) and joined back to their members.
    """
    filled = sum(F.col(s).isNotNull().cast("int") for s in S.SUBJECTS)
    rows = clean.where(filled >= min_scores).select(
        "year", "id", "board_id", *[F.coalesce(F.col(s), F.lit(-1.0)).alias(f"_p_{s}") for s in S.SUBJECTS]
    )
    keys = ["year", "board_id", *[f"_p_{s}" for s in S.SUBJECTS]]
    groups = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("group_id"))
        .where(F.col("group_size") >= 2)
    )
    return rows.join(groups, keys).select("year", "id", "board_id", "group_size", "group_id")


def board_dashboard(clean: DataFrame, long: DataFrame, before: int = 2022, after: int = 2023) -> DataFrame:
    """Every figure of the dashboard per year, board and subject, from the clean scores and their long
    form: takers, mean, median, perfect and eliminating marks, the national mean, the board's rank
    among listed boards and its change from the year ``before``.

    All come from one histogram per board. Means are exact decimals (19 places tell any two means of
    up to a million scores apart), so boards with equal means tie whatever the order of their scores.
    """
    keys = ["year", "board_id", "province", "subject"]
    boards = score_histogram(long, keys).groupBy(*keys).agg(
        F.max("takers").alias("takers"),
        F.sum(F.col("score").cast("decimal(8,6)") * F.col("n")).cast("decimal(18,6)").alias("_total"),
        median_of_histogram().alias("median_score"),
        F.sum(F.when(F.col("score") == 10.0, F.col("n")).otherwise(0)).alias("perfect"),
        F.sum(F.when(F.col("score") <= 1.0, F.col("n")).otherwise(0)).alias("failing"),
    ).withColumn("_mean", F.col("_total") / F.col("takers").cast("decimal(12,0)"))
    nation = Window.partitionBy("year", "subject")
    listed = F.col("province").isNotNull()
    place = Window.partitionBy("year", "subject", listed).orderBy(F.col("_mean").desc(), "board_id")
    earlier = F.max(F.when(F.col("year") == before, F.col("_mean"))).over(Window.partitionBy("board_id", "subject"))
    candidates = clean.groupBy("year", "board_id").agg(F.count(F.lit(1)).alias("candidates"))
    return boards.join(candidates, ["year", "board_id"]).select(
        "year", "board_id", "subject", "province", "candidates", "takers", F.col("_mean").cast("double").alias("mean_score"),
        "median_score", "perfect", "failing",
        (F.sum("_total").over(nation).cast("double") / F.sum("takers").over(nation)).alias("national_mean"),
        F.when(listed, F.row_number().over(place)).alias("rank"),
        F.when(F.col("year") == after, F.col("_mean") - earlier).cast("double").alias("mean_change"),
    )


def suspicious_top_scores(long: DataFrame, top: float = 9.0) -> DataFrame:
    """Each board's share of scores of at least ``top`` against the rest of the country, with the
    z-value of a two-proportion test. A large positive ``z`` calls for a closer look.

    ``z`` is NULL where there is nothing to compare: no other board, or no (or only) top scores.
    """
    boards = long.groupBy("year", "subject", "board_id", "province").agg(
        F.count(F.lit(1)).alias("takers"), F.count_if(F.col("score") >= top).alias("high")
    )
    nation = Window.partitionBy("year", "subject")
    rows = boards.withColumn("_all", F.sum("takers").over(nation)).withColumn("_high", F.sum("high").over(nation))
    takers, high = F.col("takers"), F.col("high")
    others, others_high = F.col("_all") - takers, F.col("_high") - high
    share, elsewhere, p = F.try_divide(high, takers), F.try_divide(others_high, others), F.col("_high") / F.col("_all")
    z = (share - elsewhere) / F.sqrt(p * (1 - p) * (1 / takers + F.try_divide(F.lit(1), others)))
    comparable = (others > 0) & (F.col("_high") > 0) & (F.col("_high") < F.col("_all"))
    return rows.select(
        "year", "subject", "board_id", "province", "takers", "high", share.alias("share"), elsewhere.alias("share_elsewhere"),
        F.when(comparable, F.when(high * others == others_high * takers, 0.0).otherwise(z)).alias("z"),
    )
