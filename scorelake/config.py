"""Where jobs write: published tables, quarantine tables and streaming progress.

Jobs never invent a machine-local folder. Outputs go under the session setting
``scorelake.output.dir`` when it is set, else under ``spark.sql.warehouse.dir``, the shared
table location a cluster already names. Streaming progress (checkpoints) goes under the
session's ``spark.checkpoint.dir`` when it is set, else next to the outputs. A cluster that names
no warehouse gets its outputs in the checkpoint folder too, as Spark's own choice of a warehouse may
be a folder that only one machine sees. Jobs stop only where none of the three is named.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "scorelake.output.dir"


def output_root(spark: SparkSession) -> str:
    """The root under which scorelake writes: ``scorelake.output.dir``, the warehouse or the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = shared(spark.conf.get("spark.sql.warehouse.dir"), spark.sparkContext.master, named_checkpoint_dir(spark))
    return root.rstrip("/")


def shared(root: str, master: str, checkpoints: str | None = None) -> str:
    """``root``, unless it is the folder that Spark makes up where none is named and other processes need it;
    then ``checkpoints``, which all of them share.

    Executors of a ``local-cluster`` are processes of their own, but on this machine, so ``root`` serves them
    where no checkpoint folder is named."""
    one_process = master.split("[")[0] == "local"
    if one_process or root.removeprefix("file:").rstrip("/") != default_warehouse():
        return root
    if not checkpoints:
        if master.startswith("local-cluster"):
            return root
        raise ValueError(
            f"name a folder that all machines share in {OUTPUT_DIR_KEY}, spark.sql.warehouse.dir or spark.checkpoint.dir"
        )
    return checkpoints


def default_warehouse() -> str:
    """The folder that Spark makes up for a session that names no warehouse."""
    return f"{os.getcwd()}/spark-warehouse"


def named_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder that the session names, in its settings or by ``setCheckpointDir``."""
    # Spark gives each application a folder of its own inside the named one.
    current = (spark.sparkContext.getCheckpointDir() or "").rsplit("/", 1)[0]
    if current.endswith("/scorelake/_checkpoints"):  # chosen by ensure_checkpoint_dir, next to the outputs
        current = ""
    return spark.conf.get("spark.checkpoint.dir", None) or current or None


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the output root, inside a ``scorelake`` folder."""
    return "/".join([output_root(spark), "scorelake", *parts])


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Outputs derived from the raw tables in ``data_dir``: kept apart per input folder, so jobs
    run over different inputs never mix their published tables."""
    name = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return output_path(spark, f"{name}-{digest}", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder for ``DataFrame.checkpoint``: the cluster's own when it names one,
    else a folder next to the outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` if the cluster names one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/") + "/scorelake"
    return output_path(spark, "_checkpoints")


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file or folder holding raw table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and return it with its lineage cut.

    Used where a DataFrame is joined back to its own summaries: the branches then read the
    written rows instead of each re-running the scan, the shuffle and the windows before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
