"""The operators of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorelake.config import table_path
from scorelake.llm import (
    alignments,
    articles,
    byte_pairs,
    credentials,
    languages,
    leaks,
    licenses,
    neighbours,
    quality,
    repeats,
    simhash,
    token_counts,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, as digests, with a digest of the text decoded from them."""
    ranks = byte_pairs.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    return byte_pairs.encoding_digests(read(spark, data_dir, "documents"), ranks)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    tokenizer = token_counts.read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    return token_counts.token_counts(read(spark, data_dir, "documents"), tokenizer)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    tokenizer = token_counts.read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        aligned = alignments.align(read(spark, data_dir, "documents"), tokenizer, f.read())
    return alignments.with_corpus_counts(aligned)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of every document to be a good one, learnt from the labelled ones that are not held out."""
    return quality.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language mixture of every document, learnt from the labelled ones that are not held out."""
    return languages.identify(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one has."""
    return repeats.without_repeats(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents: where it first stands, its first characters and its score."""
    found = credentials.find_secrets(read(spark, data_dir, "documents"))
    return found.select("doc_id", "start", "length", credentials.masked("secret").alias("secret"), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"))


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return articles.extract(read(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place."""
    return licenses.find_notices(read(spark, data_dir, "documents"))
