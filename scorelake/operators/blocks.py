"""Admission subject combinations ("blocks"): each candidate's block totals and the reports
universities and provinces read from them.

Rankings over a whole year and block would put every candidate of the block into one window
partition. The top-k is therefore computed in two steps: first within hash buckets of the
candidate id (many small partitions), then over the few survivors of each bucket. Because the
ranking order is total (total, then id), the global top-k is always among the bucket top-k's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake import schema as S

BUCKETS = 64


def block_scores(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per year and candidate: the five block totals, each NULL when one of its scores is NULL.
    ``keep`` names further columns of ``clean`` to carry along (such as ``province``)."""
    totals = [(F.col(a) + F.col(b) + F.col(c)).alias(name) for name, (a, b, c) in S.BLOCKS.items()]
    return clean.select("year", "id", "board_id", *keep, *totals)


def block_totals_long(blocks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per year, candidate and block with a non-NULL total, rounded to two decimals."""
    return (
        blocks.unpivot(["year", "id", "board_id", *extra], list(S.BLOCKS), "block", "total")
        .where(F.col("total").isNotNull())
        .withColumn("total", F.round("total", 2))
    )


def block_top_candidates(blocks_with_province: DataFrame, k: int = 100) -> DataFrame:
    """The national top ``k`` per year and block, by total descending then smaller id."""
    rows = block_totals_long(blocks_with_province, ("province",))
    order = [F.col("total").desc(), F.col("id").asc()]
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS))
    local = Window.partitionBy("year", "block", "_bucket").orderBy(*order)
    survivors = (
        rows.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
    )
    final = Window.partitionBy("year", "block").orderBy(*order)
    return (
        survivors.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("year", "block", "rank", "id", "board_id", "province", "total")
    )


def province_top_scorers(blocks_with_province: DataFrame) -> DataFrame:
    """Per year, board and block, every candidate with the highest total (ties all kept)."""
    rows = block_totals_long(blocks_with_province.where(F.col("province").isNotNull()), ("province",))
    keys = ["year", "board_id", "block"]
    tops = rows.groupBy(*keys).agg(F.max("total").alias("total"))
    winners = rows.join(tops, [*keys, "total"])
    return winners.withColumn("tied", F.count(F.lit(1)).over(Window.partitionBy(*keys))).select(
        "year", "board_id", "province", "block", "id", "total", "tied"
    )


def block_score_distribution(blocks: DataFrame) -> DataFrame:
    """Per year, block and distinct total: candidates with exactly it and with it or more."""
    h = block_totals_long(blocks).groupBy("year", "block", "total").agg(F.count(F.lit(1)).alias("candidates"))
    w = Window.partitionBy("year", "block").orderBy(F.col("total").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return h.withColumn("at_or_above", F.sum("candidates").over(w))


def block_cutoff_bands(blocks: DataFrame, shares=(1, 5, 10, 25)) -> DataFrame:
    """Per year and block, the total needed to be among the top X% of candidates, for each X in
    ``shares``: the total at position ceil(X/100 * candidates) in descending order (nearest rank),
    the cut-off universities read when they announce admission thresholds.

    Computed exactly from the histogram of distinct totals (small whatever the number of
    candidates): the cut-off is the highest total with at least that many candidates at or above it.
    """
    h = block_score_distribution(blocks)
    h = h.withColumn("_n", F.sum("candidates").over(Window.partitionBy("year", "block")))
    aggs = [F.max("_n").alias("candidates")]
    for x in shares:
        need = F.floor((F.col("_n") * x + 99) / 100)
        aggs.append(F.max(F.when(F.col("at_or_above") >= need, F.col("total"))).alias(f"top_{x}"))
    return h.groupBy("year", "block").agg(*aggs)
