"""Counts of every score, kept current while feed records arrive.

What is stored beside the counts is each candidate's scores, or that its records disagree. A record changes
the counts only if its candidate is new, or if it is the first to disagree: then what the candidate added is taken
back. Candidates and counts lie in the same slices of boards, and a micro-batch publishes the slices it
changed of both together. After a failure the same records come again, find their candidates known and change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.config import materialize
from scorelake.operators.clean import clean_versions
from scorelake.operators.conform import conform_year
from scorelake.sources.versions import publish, read_current
from scorelake.streaming.common import read_stream, run_until_caught_up

CANDIDATES, COUNTS = "candidates", "counts"
#: Boards whose candidates and counts are stored, and rewritten, together.
BOARDS = 5
COUNTED = ["year", "board_id", "subject", "score"]


def _slice() -> F.Column:
    return F.concat_ws("_", "year", F.floor(F.col("board_id") / BOARDS))


def changed_candidates(versions: DataFrame, known: DataFrame | None) -> DataFrame:
    """The candidates of ``versions`` (see :func:`clean_versions`) that the counts have to follow, with their new
    state, and in ``amount`` 1 if their scores are to be added, -1 if taken back, else 0."""
    if known is None:
        return versions.withColumn("amount", F.col("agree").cast("int"))
    before = known.select("year", "id", F.col("agree").alias("_agreed"), F.struct(*S.SUBJECTS).alias("_was"))
    both = versions.join(before, ["year", "id"], "left")
    same = F.col("agree") & F.struct(*S.SUBJECTS).eqNullSafe(F.col("_was"))
    changed = both.where(F.col("_agreed").isNull() | (F.col("_agreed") & ~same))
    new = F.col("_agreed").isNull()
    return changed.select(
        "year", "id", "board_id", (new & F.col("agree")).alias("agree"),
        *[F.when(new, F.col(s)).otherwise(F.col(f"_was.{s}")).alias(s) for s in S.SUBJECTS],
        F.when(~new, -1).otherwise(F.col("agree").cast("int")).alias("amount"),
    )


def stream_score_counts(spark: SparkSession, feed_paths: dict[int, str], out: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """How many candidates have each score, per year, board and subject, over all feed records so far.

    Counts what the clean score table holds: a repeated record once, scores outside 0 to 10 and candidates whose
    records disagree not at all, whatever order the records come in.
    """
    feeds = [
        conform_year(read_stream(spark, path, S.SCORE_FEED, max_files), year).withColumn("year", F.lit(year))
        for year, path in sorted(feed_paths.items())
    ]

    def batch(rows: DataFrame, _batch_id: int) -> None:
        s = rows.sparkSession
        versions = materialize(clean_versions(rows).drop("copies").withColumn("slice", _slice()))
        touched = [r["slice"] for r in versions.select("slice").distinct().collect()]
        known, counts = (
            None if table is None else table.where(F.col("slice").isin(touched))
            for table in (read_current(s, out, CANDIDATES), read_current(s, out, COUNTS))
        )
        changed = materialize(changed_candidates(versions.drop("slice"), known).withColumn("slice", _slice()))
        touched = [r["slice"] for r in changed.select("slice").distinct().collect()]
        if not touched:
            return
        candidates = changed.drop("amount")
        more = changed.where("amount != 0").unpivot(["year", "board_id", "slice", "amount"], S.SUBJECTS, "subject", "score")
        more = more.where(F.col("score").isNotNull()).select(*COUNTED, "slice", F.col("amount").alias("candidates"))
        if known is not None:
            others = known.where(F.col("slice").isin(touched)).join(changed.select("year", "id"), ["year", "id"], "left_anti")
            candidates = candidates.unionByName(others)
            more = more.unionByName(counts.where(F.col("slice").isin(touched)))
        counted = more.groupBy(*COUNTED, "slice").agg(F.sum("candidates").alias("candidates")).where("candidates > 0")
        publish({CANDIDATES: candidates.repartition("slice"), COUNTS: counted.repartition("slice")}, out, by="slice", parts=touched)

    run_until_caught_up(reduce(DataFrame.unionByName, feeds), checkpoint, batch, output_mode="append")
    counts = read_current(spark, out, COUNTS)
    if counts is None:
        return spark.createDataFrame([], "year int, board_id int, subject string, score double, candidates long")
    return counts.select(*COUNTED, "candidates")
