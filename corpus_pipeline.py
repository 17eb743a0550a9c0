"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept. Its result is written as Parquet to
the cluster's shared checkpoint folder and read again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.config import checkpoint_root, table_path
from scorelake.llm import byte_pairs, credentials, languages, leaks, simhash
from scorelake.llm.queries import tokenizer_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts in which no known language is found."""
    return languages.in_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts; all documents stay."""
    return credentials.redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids."""
    ranks = byte_pairs.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    ids = byte_pairs.token_ids(F.col("text"), ranks)
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("secrets", secrets),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table of documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
