"""Quality of texts, judged by how well they compress beside good and beside bad ones.

A zstandard dictionary is built from good texts and another from bad ones. A text is compressed with each, in
blocks so short that the dictionary, not the text itself, is what helps. The difference between the two
sizes, by the length of the text, is turned into the chance that the text is good by a logistic curve, which is
fitted to labelled texts that no dictionary was built from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1000
DICTIONARY = 1_000_000
LEVEL = 3


@dataclass(frozen=True)
class Model:
    """Dictionaries of bad and good texts, and the logistic curve: its value at 0 and its slope."""

    bad: bytes = b""
    good: bytes = b""
    start: float = 0.0
    slope: float = 0.0

    def chance(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.start + self.slope * difference, -30, 30)))


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples in a row where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY, [s for s in samples if len(s) >= 8]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY]


@lru_cache(maxsize=4)
def compressor(built: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(built)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False)


def differences(text: Column, model: Model) -> Column:
    """How many bytes more a text takes with the dictionary of bad texts than with that of good ones, by its
    length. 0 for null and empty texts."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bad, good = compressor(model.bad), compressor(model.good)

        def difference(text: str | None) -> float:
            data = memoryview((text or "").encode())
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
            return sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks) / (len(data) + 1)

        for texts in batches:
            yield pd.Series([difference(t) for t in texts], dtype="float64")

    return of(text)


def curve(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The logistic curve through differences of good and other texts, by Newton's method."""
    scale = x.std() or 1.0
    rows, weights = np.stack([np.ones_like(x), x / scale], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slopes = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        weights += np.linalg.solve(slopes, rows.T @ (good - p) - 1e-3 * weights)
    return float(weights[0]), float(weights[1] / scale)


def learn(docs: DataFrame, labels: DataFrame, samples: int = 2000, fitted: int = 4000) -> Model:
    """Learns from ``docs`` (doc_id, text) by ``labels`` (doc_id, quality: 1 good, 0 bad).

    Reads a block each from up to ``samples`` good and as many bad texts, and fits the curve to up to ``fitted``
    further ones. Which ones is left to the hash of their id. With labels of one kind only, all texts get the
    same score: the share of good ones, or 1 without any labels.
    """
    draw = F.xxhash64(F.col("doc_id").cast("string"))
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.select("doc_id", "quality", draw.alias("_draw"))
    for_words = known.where("_draw % 2 = 0").orderBy("_draw")
    chosen = [for_words.where(F.col("quality") == q).limit(samples) for q in (0, 1)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # As many ids as the parameters say, at most.
    picked = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    at = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - BLOCK, F.lit(0)) + 1).cast("int") + 1
    blocks = picked.select("quality", F.xxhash64("text").alias("hash"), F.substring("text", at, F.lit(BLOCK)).alias("block"))
    blocks = blocks.toPandas().sort_values(["hash", "block"])
    bad, good = ([b.encode() for b in blocks["block"][blocks["quality"] == q] if b] for q in (0, 1))
    if not bad or not good:
        share = known.agg(F.avg("quality")).first()[0]
        share = min(max(1.0 if share is None else share, 1e-9), 1 - 1e-9)
        return Model(start=math.log(share / (1 - share)))
    model = Model(dictionary(bad), dictionary(good))
    rest = texts.join(F.broadcast(known.where("_draw % 2 != 0").orderBy("_draw").limit(fitted)), "doc_id")
    found = rest.select("quality", F.xxhash64("text").alias("hash"), differences(F.col("text"), model).alias("x")).toPandas()
    found = found[~found["hash"].isin(set(blocks["hash"]))].sort_values(["hash", "quality"])
    return Model(model.bad, model.good, *curve(found["x"].to_numpy(), found["quality"].to_numpy(float)))


def score(text: Column, model: Model) -> Column:
    """The chance that a text is good, from 0 to 1."""
    if not model.bad:
        return F.lit(float(model.chance(np.zeros(1))[0]))
    z = F.lit(model.start) + F.lit(model.slope) * differences(text, model)
    return 1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(30.0)), F.lit(-30.0))))


def held_out() -> Column:
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores every whole text, learning from the labelled ones that are not held out.

    Returns a row for each row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted``, 1 if the score is
    at least ``threshold``. Null and empty texts get the score of a text that neither dictionary helps.
    Repeated rows stay, and other columns are ignored.
    """
    model = learn(docs.where(~held_out()), labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
