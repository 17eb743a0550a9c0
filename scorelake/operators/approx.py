"""Cheap approximate summaries with stated error bounds, each a single aggregation pass.

* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) with accuracy 10,000,
  so the rank error is at most 1/10,000 of the group, well within 1%. Each answer is a value that
  occurs in the group.
* Distinct counts use a mergeable HyperLogLog sketch (``hll_sketch_agg``, lgK = 16, relative
  standard error about 0.4%). For small groups the sketch keeps the hashed items themselves, so
  counts in the hundreds come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
HLL_LG_K = 16


def approx_score_quantiles(long: DataFrame, percents=tuple(range(10, 100, 10))) -> DataFrame:
    """Approximate deciles per year and subject, with exact takers."""
    q = F.percentile_approx("score", [p / 100 for p in percents], QUANTILE_ACCURACY)
    g = long.groupBy("year", "subject").agg(F.count(F.lit(1)).alias("takers"), q.alias("_q"))
    return g.select("year", "subject", "takers", *[F.col("_q")[i].alias(f"q{p}") for i, p in enumerate(percents)])


def approx_province_medians(long: DataFrame) -> DataFrame:
    """Approximate median per year, subject and province (NULL province is its own group)."""
    return long.groupBy("year", "subject", "province").agg(
        F.count(F.lit(1)).alias("takers"),
        F.percentile_approx("score", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )


def approx_distinct(df: DataFrame, keys: list[str], item: str, name: str) -> DataFrame:
    """Approximate number of distinct ``item`` values per ``keys`` from a HyperLogLog sketch."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(item, HLL_LG_K)).alias(name)
    )
