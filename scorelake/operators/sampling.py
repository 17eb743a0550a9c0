"""Exact stratified sampling without sending a whole stratum to one task.

Every row gets a reproducible uniform key, a 64-bit hash of (seed, year, id). A stratum of n rows
keeps the ceil(fraction * n) rows with the smallest keys, which is a uniform sample of that size.
To find them without sorting a stratum in one task, the key range is cut into slices: a small
histogram (strata x slices) says how many rows each slice holds, every slice entirely below the
cut-off is taken whole, and only the one slice the cut-off falls in is ranked, in its own small
partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def stratified_sample(df: DataFrame, strata: list[str], fraction: float = 0.01, seed: int = 0,
                      id_col: str = "id") -> DataFrame:
    """Exactly ceil(fraction * n) distinct rows from each stratum of n rows, all columns kept."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in strata], F.col(id_col))
    # Unsigned position of the key in [0, 2^64), cut into SLICES equal slices.
    slice_ = F.floor((key.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64 / SLICES)).cast("int")
    slice_ = F.least(F.greatest(slice_, F.lit(0)), F.lit(SLICES - 1))
    keyed = df.withColumn("_key", key).withColumn("_slice", slice_)
    hist = keyed.groupBy(*strata, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    cum = Window.partitionBy(*strata).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (
        hist.withColumn("_upto", F.sum("_n").over(cum))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(*strata)))
        .withColumn("_want", F.ceil(F.col("_total") * F.lit(Decimal(repr(float(fraction))))))
        .withColumn("_before", F.col("_upto") - F.col("_n"))
        .where(F.col("_before") < F.col("_want"))
        .select(*strata, "_slice", "_before", "_want", (F.col("_upto") <= F.col("_want")).alias("_whole"))
    )
    picked = keyed.join(hist, [*strata, "_slice"])
    rank = Window.partitionBy(*strata, "_slice").orderBy("_key", id_col)
    partial = picked.where(~F.col("_whole")).withColumn("_r", F.row_number().over(rank)).where(
        F.col("_before") + F.col("_r") <= F.col("_want")
    )
    return picked.where("_whole").select(*cols).unionByName(partial.select(*cols))

