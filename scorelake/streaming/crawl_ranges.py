"""The state of a crawl as ranges of candidate numbers with the same outcome, kept current while lookups arrive.

A block of ordinals is stored as three bitmaps: which were looked up, found, and missing. New lookups are
combined into bitmaps too, and joined to the stored ones bit by bit, so that repeats, order and replayed
micro-batches don't matter. A micro-batch reads and rewrites only the blocks it has lookups for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.operators import crawl
from scorelake.sources.versions import publish, read_current
from scorelake.streaming.common import ROWS, run_until_caught_up
from scorelake.streaming.jobs import _log_stream

#: Ordinals in one bitmap, as many as Spark's bitmap functions hold.
BLOCK = 32_768
OUTCOMES = np.array([None, "error", "miss", "hit"], object)
KEYS = ["source", "board_id", "block"]
MAPS = ["seen", "missed", "found"]
RANGES = "first_ordinal int, last_ordinal int, outcome string"


def bitmaps(log: DataFrame) -> DataFrame:
    """The lookups of ``log`` as bitmaps, one row per source, board and block of ordinals."""
    ordinal = crawl.ordinal_of("candidate_no")
    rows = log.select(
        "source", crawl.board_of("candidate_no").alias("board_id"), F.floor(ordinal / BLOCK).cast("int").alias("block"),
        (ordinal % BLOCK).cast("long").alias("_at"), "status",
    ).where(F.col("board_id").isNotNull() & F.col("block").isNotNull())
    chosen = {"seen": F.lit(True), "missed": F.col("status") == 404, "found": crawl.is_found()}
    return rows.groupBy(*KEYS).agg(
        *[F.bitmap_construct_agg(F.when(which, F.col("_at"))).alias(name) for name, which in chosen.items()]
    )


def block_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ranges inside each block, from its bitmaps."""
    for blocks in batches:
        out = []
        for row in blocks.itertuples(index=False):
            seen, missed, found = (
                np.unpackbits(np.frombuffer(getattr(row, name), np.uint8), bitorder="little").astype(np.int8) for name in MAPS
            )
            state = np.maximum(seen, np.maximum(2 * missed, 3 * found))
            starts = np.append(0, np.flatnonzero(state[1:] != state[:-1]) + 1)
            ends, state = np.append(starts[1:], len(state)) - 1, state[starts]
            first = row.block * BLOCK
            out.append(pd.DataFrame({
                "source": row.source, "board_id": row.board_id, "block": row.block, "first_ordinal": first + starts[state > 0],
                "last_ordinal": first + ends[state > 0], "outcome": OUTCOMES[state[state > 0]],
            }))
        yield pd.concat(out) if out else pd.DataFrame(columns=[*KEYS, "first_ordinal", "last_ordinal", "outcome"])


def joined(ranges: DataFrame) -> DataFrame:
    """Ranges that go on in the next block, as one."""
    in_order = Window.partitionBy("source", "board_id").orderBy("first_ordinal")
    goes_on = (F.lag("last_ordinal").over(in_order) == F.col("first_ordinal") - 1) & (F.lag("outcome").over(in_order) == F.col("outcome"))
    opened = ranges.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    return opened.withColumn("_range", F.sum("_starts").over(in_order)).groupBy("source", "board_id", "_range").agg(
        F.min("first_ordinal").alias("first_ordinal"), F.max("last_ordinal").alias("last_ordinal"), F.first("outcome").alias("outcome")
    ).drop("_range")


def stream_crawl_ranges(spark: SparkSession, html_path: str, api_path: str, out: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """The ranges of ordinals with the same outcome ('hit', 'miss' or 'error') per log and board, each as long
    as possible. Ordinals that were never looked up are in none."""
    columns = f"source string, board_id int, block int, {RANGES}"

    def batch(rows: DataFrame, _batch_id: int) -> None:
        s = rows.sparkSession
        part = F.concat_ws("_", *KEYS)
        new = bitmaps(rows).withColumn("part", part).persist()
        try:
            touched = [r["part"] for r in new.select("part").collect()]
            if not touched:
                return
            blocks, known = new, read_current(s, out, ROWS)
            if known is not None:
                blocks = new.unionByName(known.where(F.col("part").isin(touched)))
            blocks = blocks.groupBy(*KEYS, "part").agg(*[F.bitmap_or_agg(name).alias(name) for name in MAPS])
            publish({ROWS: blocks}, out, by="part", parts=touched)
        finally:
            new.unpersist()

    run_until_caught_up(_log_stream(spark, html_path, api_path, max_files), checkpoint, batch, output_mode="append")
    blocks = read_current(spark, out, ROWS)
    if blocks is None:
        return spark.createDataFrame([], f"source string, board_id int, {RANGES}")
    return joined(blocks.select(*KEYS, *MAPS).mapInPandas(block_ranges, columns).drop("block"))
