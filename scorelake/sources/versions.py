"""Published tables that change all at once or not at all.

A publication writes new versions of the tables, or of the partitions that changed, into folders
of their own. One small file appended to the log then makes all of them current together. Until
then readers see the versions before it, so a write that fails half-way changes nothing, and a
table can be read while its next version is written. Older versions stay until somebody removes
them.

Several jobs may publish under one root at the same time. Each log file has a folder of its own, as writers that share
one remove each other's unfinished files. Publications take effect one after the other, in an order that all readers
see alike.

The log is kept in spans of :data:`SPAN` publications. The first one of a span also writes down what
was current before it, so readers need that span's files alone, however many publications came before.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "commit long, name string, part string, version string, whole boolean, schema string"
SPAN = 20


def _span_of(file: str) -> int:
    found = re.search("/span=([0-9]+)/", file)
    return int(found[1]) if found else 0


def _log(spark: SparkSession, root: str) -> tuple[int, list[Row]]:
    """The newest span of the log under ``root`` (-1 if nothing was published) and its rows."""
    try:
        files = spark.read.schema(LOG).option("recursiveFileLookup", True).parquet(f"{root}/log").inputFiles()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return -1, []
        raise
    span = max(map(_span_of, files), default=-1)
    newest = [f for f in files if _span_of(f) == span]
    return span, spark.read.schema(LOG).parquet(*newest).withColumn("file", F.input_file_name()).collect() if newest else []


def _current(log: list[Row]) -> dict[str, tuple[str, dict[str | None, str]]]:
    """Per table its schema and the version of each of its partitions (None: of the whole table)."""
    tables: dict[str, tuple[str, dict]] = {}
    for row in sorted(log, key=lambda r: (r["commit"], r["file"], not r["whole"])):
        parts = {} if row["whole"] or row["name"] not in tables else tables[row["name"]][1]
        parts.pop(row["part"], None)
        if row["version"]:
            parts[row["part"]] = row["version"]
        tables[row["name"]] = (row["schema"], parts)
    return tables


def publish(tables: dict[str, DataFrame], root: str, by: str | None = None, parts: list | None = None) -> None:
    """Make ``tables`` current under ``root``, all together.

    With ``by``, the tables are partitioned by that column. With ``parts`` as well, only those
    partitions are replaced, also by nothing where a table has no rows for one; else the whole
    tables are.
    """
    spark = next(iter(tables.values())).sparkSession
    version, new = f"v-{uuid.uuid4().hex}", []
    for name, df in tables.items():
        path, schema = f"{root}/{name}/version={version}", df.schema.json()
        if by is None:
            df.write.parquet(path)
            new.append((name, None, version, True, schema))
            continue
        df.write.partitionBy(by).parquet(path)
        filled = {str(r[0]) for r in spark.read.schema(df.schema).parquet(path).select(by).distinct().collect()}
        if parts is None:
            new.append((name, None, None, True, schema))
        for part in sorted(filled | {str(p) for p in parts or []}):
            new.append((name, f"{by}={part}", version if part in filled else None, False, schema))
    _make_current(spark, root, version, new)


def publish_files(spark: SparkSession, root: str, name: str, write: Callable[[str], None]) -> str:
    """Make files of any format current under ``root`` as ``name`` and return their folder.

    ``write`` gets a folder that no other run writes to, so its files stay as they are for whoever reads them.
    """
    version = f"v-{uuid.uuid4().hex}"
    path = f"{root}/{name}/version={version}"
    write(path)
    _make_current(spark, root, version, [(name, None, version, True, None)])
    return path


def current_files(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the files that :func:`publish_files` made current last; None if there are none."""
    _, current = _current(_log(spark, root)[1]).get(name, (None, {}))
    return f"{root}/{name}/version={current[None]}" if current else None


def _make_current(spark: SparkSession, root: str, version: str, new: list[tuple]) -> None:
    """Append the rows ``new`` to the log, without their number."""
    # Read only now, so that what others published while the tables were written comes before them.
    span, log = _log(spark, root)
    commit = max((r["commit"] for r in log), default=0) + 1
    rows = [(commit, *row) for row in new]
    if commit // SPAN > span:
        for name, (schema, current) in _current(log).items():
            rows.append((commit - 1, name, None, current.get(None), True, schema))
            rows += [(commit - 1, name, part, v, False, schema) for part, v in current.items() if part]
    target = f"{root}/log/span={max(commit // SPAN, span)}/{version}"
    spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(target)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current version of a table under ``root``; None if it was never published."""
    tables = _current(_log(spark, root)[1])
    if name not in tables:
        return None
    text, current = tables[name]
    schema = T.StructType.fromJson(json.loads(text))
    paths = [f"{root}/{name}/version={v}" + (f"/{part}" if part else "") for part, v in current.items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*paths).select(schema.names)
