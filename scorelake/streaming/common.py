"""Building blocks of the incremental jobs.

Each incremental job reads its input tables as file streams, keeps per-key state in a streaming
aggregation (Spark's state store, saved in the query's checkpoint, so a restart resumes where it
stopped) and, in ``foreachBatch``, upserts the keys that changed into a *mirror* table. The job's
published result is then derived from the mirror. Replaying a micro-batch after a failure
upserts the same values again, so the result is the same as if the batch had run once.

The mirror is partitioned into hash buckets of its key; an upsert reads and rewrites only the
buckets holding changed keys, as a new version that becomes current in one step. A run that stops
in between leaves the version before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.sources.versions import publish, read_current

BUCKETS = 16
#: The name under which a table's versions are published in its folder.
ROWS = "rows"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a file, or a folder that keeps receiving files) read as a stream.

    The path is given to the file source as a glob matching exactly itself, which the source
    accepts both for a single file and for a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(path))


def as_glob(path: str) -> str:
    """``path`` as a glob pattern that matches only ``path`` (last character in brackets)."""
    p = path.rstrip("/")
    if any(ch in p for ch in "*?[{"):
        return p
    return f"{p[:-1]}[{p[-1]}]"


def run_until_caught_up(stream: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None],
                        output_mode: str = "update", name: str | None = None) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    Progress is recorded in ``checkpoint``; running again later picks up only new input.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bucket_of(keys: list[str], buckets: int = BUCKETS) -> F.Column:
    """A hash bucket (0 to ``buckets`` - 1) of the key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert(spark: SparkSession, changes: DataFrame, table: str, keys: list[str], buckets: int = BUCKETS,
           bucket: F.Column | None = None) -> list:
    """Insert or replace rows of ``table`` by ``keys``, rewriting only the buckets that change.

    Buckets are hash buckets of the keys unless ``bucket`` gives another partitioning (such as the
    board a candidate belongs to). Returns the buckets that were rewritten.
    """
    # The micro-batch is read twice below (its buckets, then the merge); keeping it avoids running
    # the batch's stateful aggregation, and any parsing before it, a second time.
    changes = changes.withColumn("_bucket", bucket if bucket is not None else bucket_of(keys, buckets)).persist()
    try:
        touched = [r["_bucket"] for r in changes.select("_bucket").distinct().collect()]
        if not touched:
            return touched
        merged = changes
        current = read_current(spark, table, ROWS)
        if current is not None:
            kept = current.where(F.col("_bucket").isin(touched)).join(changes.select(*keys), keys, "left_anti")
            merged = kept.unionByName(changes.select(*current.columns))
        replace_buckets(merged, table, touched)
    finally:
        changes.unpersist()
    return touched


def read_buckets(spark: SparkSession, table: str, buckets: list) -> DataFrame:
    """The rows of the given buckets of a mirror (partition pruning reads only those)."""
    return read_current(spark, table, ROWS).where(F.col("_bucket").isin(buckets))


def replace_buckets(df: DataFrame, table: str, buckets: list) -> None:
    """Replace the given buckets of a table with the rows of ``df`` (which carries ``_bucket``), all
    at once. A bucket without rows becomes empty."""
    publish({ROWS: df.repartition("_bucket")}, table, by="_bucket", parts=buckets)


def read_mirror(spark: SparkSession, table: str) -> DataFrame:
    """A table in buckets, without its bucket column."""
    return read_current(spark, table, ROWS).drop("_bucket")
