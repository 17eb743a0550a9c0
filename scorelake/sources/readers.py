"""Readers. Every reader declares its schema, so no job pays for (or depends on) inference, and
only the columns a plan uses are read from Parquet (column pruning reaches the scan)."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake import schema as S
from scorelake.config import table_path


def read_exam_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board list: ``board_code``, ``board_name``, both text."""
    return spark.read.schema(S.EXAM_BOARDS).parquet(table_path(data_dir, "exam_boards"))


def read_html_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2022 lookup log: url, candidate_no, status, fetched_at, body."""
    return spark.read.schema(S.HTML_FETCHES).parquet(table_path(data_dir, "html_fetches"))


def read_api_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2023 lookup log: url, status, fetched_at, body."""
    return spark.read.schema(S.API_FETCHES).parquet(table_path(data_dir, "api_fetches"))


def read_score_feed(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """A year's exported feed: one JSON object per row in column ``record``."""
    return spark.read.schema(S.SCORE_FEED).parquet(table_path(data_dir, f"score_feed_{year}"))


def _normalise_header(name: str) -> str:
    """Header names with any run of white space (including no-break space) as one space."""
    return re.sub(r"[\s\u00a0\ufeff]+", " ", name).strip()


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headered UTF-8 CSV, every column as text unless ``schema`` is given.

    A quoted value may hold commas, line breaks and doubled quotes; as a line break may be inside a
    value, each file is read by one task. Header names are normalised (byte-order mark dropped, runs of white space including no-break
    space turned into one space) so that a retyped column name resolves.
    """
    reader = spark.read.options(header=True, inferSchema=False, encoding="UTF-8", multiLine=True, escape='"')
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.toDF(*[_normalise_header(c) for c in df.columns])


def scan_json(spark: SparkSession, path: str, schema=None, multiline: bool = False) -> DataFrame:
    """Read JSON records; absent keys are NULL.

    Pass a ``schema`` (the jobs always do): inference costs an extra pass and fails on a field
    absent from every record. The default reads JSON Lines, which Spark splits across tasks;
    ``multiline=True`` reads one JSON array per file, a task for each (see also :func:`scan_json_array`).
    A file that is not JSON fails the read.
    """
    reader = spark.read.options(multiLine=multiline, mode="FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_array(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files that hold one JSON array each.

    Writers mostly put every record on a line of its own. Such files are read line by line, by as many
    tasks as their size asks for. A first pass checks that all lines hold whole records and that brackets and
    commas stand where they should; files laid out in any other way are read by one task each, with the same rows.
    """
    text = F.regexp_replace("value", "^\\s+|\\s+$", "")
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), text.alias("line")).where("line != ''")
    inner = F.regexp_replace("line", "^[\\[,]\\s*|\\s*[,\\]]$", "")
    lines = lines.select("file", "line", inner.alias("inner")).withColumn(
        "records", F.from_json(F.concat(F.lit("["), F.col("inner"), F.lit("]")), T.ArrayType(schema))
    )
    filled = F.col("inner") != ""
    whole = F.coalesce((F.size("records") > 0) & ~F.exists("records", lambda r: r.isNull()), F.lit(False))
    commas = F.col("line").startswith(",").cast("int") + (F.col("line").endswith(",") & (F.length("line") > 1)).cast("int")
    files = lines.groupBy("file").agg(
        F.count_if(F.col("line").startswith("[")).alias("opened"), F.count_if(F.col("line").endswith("]")).alias("closed"),
        F.sum(commas).alias("commas"), F.count_if(filled).alias("filled"), F.count_if(filled & ~whole).alias("broken"),
    )
    in_lines = "opened = 1 and closed = 1 and broken = 0 and commas = greatest(filled - 1, 0)"
    if not files.where(f"not ({in_lines})").isEmpty():
        return scan_json(spark, path, schema, multiline=True)
    return lines.where(filled).select(F.inline("records"))


def feed_records(df: DataFrame) -> DataFrame:
    """Feed rows as text records, whatever form they were read in."""
    return df.select(F.col("record").cast("string").alias("record"))


def read_any(spark: SparkSession, path: str, schema, json_schema=None) -> DataFrame | None:
    """A table in the form that its path's ending names: CSV, JSON or else Parquet; None if there is
    nothing at ``path``. A JSON file may hold an array or an object on each line. A file that
    cannot be read in its form raises."""
    try:
        if path.endswith(".csv"):
            return scan_csv(spark, path)
        if path.endswith(".json"):
            first = spark.read.text(path).where("trim(value) != ''").first()
            in_array = bool(first) and first[0].lstrip().startswith("[")
            return (scan_json_array if in_array else scan_json)(spark, path, json_schema)
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
