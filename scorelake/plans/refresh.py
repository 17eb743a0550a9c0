"""The refresh entry point, reconciliation of feeds with crawls, and the recrawl merge."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake import schema as S
from scorelake.config import materialize
from scorelake.functions import board_id_of
from scorelake.operators.boards import etl_boards
from scorelake.operators.clean import with_province
from scorelake.operators.conform import conform_localized, conform_suffixed, sort_by_id
from scorelake.operators.crawl import annotate_runs, lookup_outcomes
from scorelake.operators.extract import latest_found, localized_feed, suffixed_feed
from scorelake.sources.readers import read_any
from scorelake.sources.sinks import export_json_arrays
from scorelake.sources.versions import publish, publish_files, read_current


def gated_refresh(spark: SparkSession, inputs: dict[str, str], target: str) -> DataFrame:
    """Publish the 2022 and 2023 score tables and the board table under ``target``, all or none.

    ``inputs`` maps ``scores_2022``, ``scores_2023`` and ``boards`` to paths: Parquet, JSON (an array
    or JSON Lines) for the scores, or CSV for the boards, told by the path's ending. All three are
    checked before anything is written: when one is missing or empty, nothing is published; an
    input that exists but cannot be parsed fails the run before any write. The new tables become
    current together, so a failure on the way leaves the earlier ones in place.
    Returns ``(dataset, present, row_count, published)``.
    """
    readers = {
        "scores_2022": (S.SCORE_FEED, S.LOCALIZED_RECORD, lambda df: sort_by_id(materialize(conform_localized(df)))),
        "scores_2023": (S.SCORE_FEED, S.SUFFIXED_RECORD, lambda df: sort_by_id(materialize(conform_suffixed(df)))),
        "boards": (S.EXAM_BOARDS, None, etl_boards),
    }
    found = {name: read_any(spark, inputs[name], *schemas) for name, (*schemas, _) in readers.items()}
    counts = {name: None if df is None else df.count() for name, df in found.items()}
    published = all(counts.values())
    if published:
        publish({name: build(found[name]) for name, (*_, build) in readers.items()}, target)
    rows = [(name, count is not None, count, published) for name, count in counts.items()]
    return spark.createDataFrame(rows, "dataset string, present boolean, row_count bigint, published boolean")


def refreshed_tables(spark: SparkSession, inputs: dict[str, str], target: str) -> DataFrame:
    """Run :func:`gated_refresh` and return the three published tables stacked, named in ``dataset``;
    no rows if nothing was published."""
    published = gated_refresh(spark, inputs, target).first()["published"]
    scores = [read_current(spark, target, name).withColumn("dataset", F.lit(name)) for name in inputs] if published else []
    columns = T.StructType([T.StructField("dataset", T.StringType()), *S.SCORE_TABLE, S.BOARD_TABLE["province"]])
    out = spark.createDataFrame([], columns)
    for table in scores:
        out = out.unionByName(table, allowMissingColumns=True)
    return out


def crawl_versions(crawl: DataFrame) -> DataFrame:
    """Crawl rows per year and id: their scores (from the lowest), the subjects in which they
    ``disagree`` with each other, and whether they ``agree`` in all."""
    rows = crawl.where(F.col("id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("_copies")]
    for s in S.SUBJECTS:
        aggs += [F.count(s).alias(f"_n_{s}"), F.min(s).alias(s), F.max(s).alias(f"_hi_{s}")]
    g = rows.groupBy("year", "id").agg(*aggs)
    same = [(F.col(f"_n_{s}") == 0) | ((F.col(f"_n_{s}") == F.col("_copies")) & (F.col(s) == F.col(f"_hi_{s}"))) for s in S.SUBJECTS]
    disagree = F.array_compact(F.array(*[F.when(~x, F.lit(s)) for x, s in zip(same, S.SUBJECTS)]))
    return g.select("year", "id", disagree.alias("disagree"), (F.size(disagree) == 0).alias("agree"), *S.SUBJECTS)


def feed_crawl_reconciliation(feed: DataFrame, crawl: DataFrame) -> DataFrame:
    """Per year and id on either side: 'feed_only', 'crawl_only', 'same' or 'different', with the
    number of subjects in which at least one crawl row differs from the feed."""
    f = feed.select("year", "id", *[F.col(s).alias(f"f_{s}") for s in S.SUBJECTS], F.lit(True).alias("_f"))
    c = crawl_versions(crawl).select("year", "id", "disagree", *[F.col(s).alias(f"c_{s}") for s in S.SUBJECTS],
                                    F.lit(True).alias("_c"))
    j = f.join(c, ["year", "id"], "full")
    differing = sum(
        (~F.col(f"f_{s}").eqNullSafe(F.col(f"c_{s}")) | F.array_contains("disagree", s)).cast("int") for s in S.SUBJECTS
    )
    status = (
        F.when(F.col("_c").isNull(), "feed_only")
        .when(F.col("_f").isNull(), "crawl_only")
        .when(differing == 0, "same")
        .otherwise("different")
    )
    n = F.when(F.col("_f") & F.col("_c"), differing)
    return j.select("year", "id", status.alias("status"), n.cast("int").alias("differing_subjects"))


def merge_updates(existing: DataFrame, crawl: DataFrame, boards: DataFrame) -> DataFrame:
    """Upsert: ids with a consistent crawl result take its scores (origin 'crawl'), other existing
    rows stay (origin kept, 'feed' by default)."""
    updates = crawl_versions(crawl).where("agree")
    cur = existing.select(
        "year", "id", *S.SUBJECTS,
        (F.col("origin") if "origin" in existing.columns else F.lit("feed")).alias("origin"),
    )
    u = updates.select("year", "id", *[F.col(s).alias(f"u_{s}") for s in S.SUBJECTS], F.lit(True).alias("_u"))
    j = cur.join(u, ["year", "id"], "full")
    merged = j.select(
        "year", "id", board_id_of("id").alias("board_id"),
        *[F.when(F.col("_u"), F.col(f"u_{s}")).otherwise(F.col(s)).alias(s) for s in S.SUBJECTS],
        F.when(F.col("_u"), F.lit("crawl")).otherwise(F.col("origin")).alias("origin"),
    )
    return with_province(merged, boards).select("year", "id", "board_id", "province", *S.SUBJECTS, "origin")


#: Ids are stored in slices of this many, so that a merge rewrites only the slices it changes.
SLICE = 100_000


def _slice() -> F.Column:
    return F.concat_ws("_", "year", F.floor(F.col("id") / SLICE))


def merge_recrawl(spark: SparkSession, target: str, published: DataFrame, crawl: DataFrame, boards: DataFrame) -> DataFrame:
    """Merge crawl results into the table ``scores`` under ``target``.

    Rows that no crawl has updated follow ``published``, the clean scores; those of earlier merges stay until a
    crawl updates them again. Only slices of ids with a change are rewritten, and they become
    current together, so a failure part way leaves the table unchanged. Merging the same crawl
    twice gives the same table as once.
    """
    columns = ["year", "id", "board_id", "province", *S.SUBJECTS, "origin"]
    existing = published.withColumn("origin", F.lit("feed")).select(*columns)
    stored = read_current(spark, target, "scores")
    if stored is not None:
        crawled = stored.where("origin = 'crawl'").select(*columns)
        existing = existing.join(crawled.select("year", "id"), ["year", "id"], "left_anti").select(*columns).unionByName(crawled)
    merged = materialize(merge_updates(existing, crawl, boards).select(*columns, _slice().alias("slice")))

    def contents(table: DataFrame) -> DataFrame:
        row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in columns])
        return table.groupBy("slice").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("rows"))

    changed = contents(merged)
    if stored is not None:
        changed = changed.exceptAll(contents(stored)).unionByName(contents(stored).exceptAll(changed))
    touched = [r["slice"] for r in changed.select("slice").distinct().collect()]
    if touched or stored is None:
        publish({"scores": merged.where(F.col("slice").isin(touched)).repartition("slice")}, target, by="slice", parts=touched)
    return read_current(spark, target, "scores").select(*columns)


def rebuild(spark: SparkSession, answers: DataFrame, boards: DataFrame, board_list: str, folder: str, target: str) -> DataFrame:
    """The whole run from stored lookups to published tables.

    Writes the raw feeds of both years as JSON arrays under ``folder``, current together, and publishes the tables of
    :func:`gated_refresh` under ``target`` from these files and the board list at ``board_list``. Returns, per year and
    board, the candidates looked up, found, kept by the stopping rule and having a score, and whether
    the tables were published. ``answers`` are the lookups of both logs with their parsed scores.
    """
    outcomes = lookup_outcomes(answers, extra_aggs=[latest_found(F.struct("scores", "fields")).alias("_latest")])
    hit = F.col("outcome") == "hit"
    rows = materialize(annotate_runs(outcomes).select(
        "source", "board_id", "candidate_no", hit.alias("found"), (hit & F.col("kept")).alias("kept"), "_latest.*"))
    kept = rows.where("kept and scores is not null")
    ids = kept.where("source = 'html'").select(F.col("candidate_no").try_cast("bigint").alias("id"), "scores.*")
    labelled = localized_feed(ids)

    def write(path: str) -> None:
        export_json_arrays(labelled.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in labelled.columns]))), f"{path}/2022.json")
        export_json_arrays(suffixed_feed(rows.where("kept and source = 'api' and fields is not null")), f"{path}/2023.json")

    feeds = publish_files(spark, folder, "feeds", write)
    inputs = {"scores_2022": f"{feeds}/2022.json", "scores_2023": f"{feeds}/2023.json", "boards": board_list}
    published = gated_refresh(spark, inputs, target).first()["published"]
    scored = F.col("kept") & F.coalesce(*[F.col(f"scores.{s}") for s in S.SUBJECTS]).isNotNull()
    counts = rows.groupBy(F.when(F.col("source") == "html", 2022).otherwise(2023).alias("year"), "board_id").agg(
        F.count(F.lit(1)).alias("looked_up"), F.count_if("found").alias("found"), F.count_if("kept").alias("kept"),
        F.count_if(scored).alias("scored"),
    )
    return with_province(counts, boards).select(
        "year", "board_id", "province", "looked_up", "found", "kept", "scored", F.lit(published).alias("published"))


def guarded_refresh(spark: SparkSession, old: DataFrame, new: DataFrame, target: str, max_loss: float = 0.1) -> DataFrame:
    """Replace the table ``scores`` under ``target`` by ``new`` only if no board loses too much.

    ``old`` is published first, and ``new`` beside it as ``proposed``, where it stays for inspection if refused. A
    board passes if it loses at most the share ``max_loss`` of its candidates, and of its scores. Returns both
    versions' figures per year and board. All years are replaced, or none.
    """
    publish({"scores": old}, target, by="year")
    publish({"proposed": new}, target, by="year")
    versions = {name: read_current(spark, target, table) for name, table in (("old", "scores"), ("new", "proposed"))}
    scores = sum(F.col(s).isNotNull().cast("int") for s in S.SUBJECTS)
    sides = [v.select("year", "board_id", "id", scores.alias(f"{name}_scores"), F.lit(1).alias(f"_{name}")) for name, v in versions.items()]
    both = sides[0].join(sides[1], ["year", "board_id", "id"], "full")
    share = F.lit(Decimal(str(max_loss)))
    report = both.groupBy("year", "board_id").agg(
        F.count("_old").alias("old_candidates"), F.count("_new").alias("new_candidates"),
        F.count_if(F.col("_new").isNull()).alias("lost_candidates"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("old_scores", "new_scores")],
    ).withColumn("passed", (F.col("lost_candidates") <= share * F.col("old_candidates"))
                 & (F.col("old_scores") - F.col("new_scores") <= share * F.col("old_scores")))
    report = materialize(report)
    published = report.where("not passed").isEmpty()
    if published:
        publish({"scores": versions["new"]}, target, by="year")
    return report.withColumn("published", F.lit(published))
