"""Language identification of whole texts that may mix several languages.

A text is taken as a mixture: each word is drawn from one language, and the chance of a word in a
language comes from its letter trigrams. Expectation-maximisation estimates the proportions. A
language stays in a text's mixture only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.pretokens import portions

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """The words of a text in lower case. The pattern also takes signs such as a half for a letter, so words need one."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]

BUCKETS = 1 << 16
UNKNOWN = "und"
ROUNDS = 8
#: How many times likelier chance has to make a text before it counts as in no known language. A
#: single word that a small model has not met is too little to tell.
SURE = 1000


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams of each word with a space on either side, and each one's word."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), "<u4").astype(np.uint64)
    mixed = codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D
    inside = codes[1:-1] != 32
    word = np.cumsum(~inside)
    return ((mixed * 0x9E3779B97F4A7C15) >> np.uint64(48))[inside].astype(np.int64), word[inside]


@dataclass
class Model:
    languages: list[str]
    chances: np.ndarray  # log-probability of each trigram bucket in each language


def learn(labelled: DataFrame, per_language: int = 4000, smoothing: float = 0.5) -> Model:
    """Trigram statistics from rows with ``text`` and a non-null ``lang``.

    Reads about ``per_language`` texts of each language, picked by the hash of their text.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    chances = np.full((len(languages), BUCKETS), smoothing)
    if languages:
        shares = F.create_map(
            *(F.lit(x) for lang, n in sizes.items() for x in (lang, 1e6 * min(1.0, per_language / n)))
        )
        draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
        some = labelled.where(draw < shares[F.col("lang")])

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen: dict[str, np.ndarray] = {}
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    n = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    for part in portions(rows["text"]):
                        words = words_of("\n".join(part))
                        if words:
                            n += np.bincount(trigrams(words)[0], minlength=BUCKETS)
            for lang, n in seen.items():
                at = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})

        counted = some.mapInPandas(count, "lang string, bucket long, n long")
        rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        index = rows["lang"].map({lang: i for i, lang in enumerate(languages)})
        chances[index, rows["bucket"]] += rows["n"]
    return Model(languages, np.log(chances / chances.sum(1, keepdims=True)).astype(np.float32))


class Words(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class Mixtures:
    """Mixtures of texts under a model. Keeps the likelihoods of words it has met."""

    def __init__(self, model: Model, penalty: float, remembered: int = 500_000):
        self.model, self.penalty, self.remembered = model, penalty, remembered
        self.forget()

    def forget(self) -> None:
        self.words = Words()
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)

    def likelihoods(self, words: list[str]) -> np.ndarray:
        """A row for each word: its log-likelihood in each language, less the largest."""
        if len(self.words) > self.remembered:
            self.forget()
        at = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        new = list(self.words)[len(self.scores) :]
        if new:
            grams, word = trigrams(new)
            sums = [np.bincount(word, c[grams], len(new)) for c in self.model.chances]
            self.scores = np.vstack([self.scores, np.stack(sums, 1).astype(np.float32)])
        return self.scores[at]

    def fit(self, logs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray):
        """Proportions and log-likelihood of each text, with only ``allowed`` languages."""
        top = logs.max(1, keepdims=True)
        chances = np.exp(logs - top)
        shares = allowed / allowed.sum(1, keepdims=True)
        for _ in range(ROUNDS):
            parts = chances * np.repeat(shares, sizes, 0)
            total = parts.sum(1, keepdims=True) + 1e-30
            shares = np.add.reduceat(parts / total, starts) / sizes[:, None]
        total = (chances * np.repeat(shares, sizes, 0)).sum(1) + 1e-30
        return shares, np.add.reduceat(np.log(total) + top[:, 0], starts, dtype=np.float64)

    def of(self, texts: list[str], strict: bool = False) -> np.ndarray:
        """Each text's proportions; all 0 for a text without letters and, if ``strict``, for one
        that trigrams drawn at random surely explain better than its mixture."""
        split = [words_of(t) for t in texts]
        out = np.zeros((len(texts), len(self.model.languages)), np.float32)
        full = np.flatnonzero([bool(s) for s in split])
        if not len(full) or not self.model.languages:
            return out
        sizes = np.array([len(split[i]) for i in full])
        logs = self.likelihoods([w for i in full for w in split[i]])
        starts = np.cumsum(sizes) - sizes
        shares, fit = self.fit(logs, starts, sizes, np.ones((len(full), logs.shape[1]), np.float32))
        # One language first: its likelihood needs no estimate. Texts that are content drop out.
        cost = self.penalty * np.log(sizes + 1)
        best = shares.argmax(1)
        alone = np.add.reduceat(logs[np.arange(len(logs)), np.repeat(best, sizes)], starts, dtype=float)
        single = alone >= fit - cost * ((shares > 1e-3).sum(1) - 1)
        out[full[single], best[single]] = 1
        # The others give up their rarest language for as long as that costs less than its penalty.
        left = np.flatnonzero(~single)
        while len(left):
            words = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in left])
            some = sizes[left]
            allowed = (shares[left] > 0).astype(np.float32)
            rarest = np.where(allowed > 0, shares[left], 2).argmin(1)
            allowed[np.arange(len(left)), rarest] = 0
            going = allowed.any(1)
            allowed[~going] = 1
            fewer, worse = self.fit(logs[words], np.cumsum(some) - some, some, allowed)
            drop = going & (worse >= fit[left] - cost[left])
            out[full[left[~drop]]] = shares[left[~drop]]
            shares[left[drop]], fit[left[drop]] = fewer[drop], worse[drop]
            left = left[drop]
        if strict:
            with np.errstate(divide="ignore"):
                parts = logs + np.log(np.repeat(out[full], sizes, 0))
            fit = np.add.reduceat(np.logaddexp.reduce(parts, 1), starts, dtype=np.float64)
            letters = np.array([sum(map(len, split[i])) for i in full])
            out[full[fit <= -np.log(BUCKETS) * letters - np.log(SURE)]] = 0
        return out


def predict(text: Column, model: Model, penalty: float = 2.0, strict: bool = False) -> Column:
    """``lang_pred``, the main language of a text, ``score``, its share of the words, and
    ``mixture``, the share of each language found. If ``strict``, a text in none of the model's
    languages is ``und``; else it gets the nearest one."""

    @F.pandas_udf("lang_pred string, score double, mixture map<string,double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        mixtures = Mixtures(model, penalty)
        for texts in batches:
            shares = np.concatenate(
                [np.zeros((0, len(model.languages)))] + [mixtures.of(p, strict) for p in portions(texts)]
            )
            found = [
                {model.languages[i]: float(min(row[i], 1.0)) for i in np.flatnonzero(row)}
                for row in shares
            ]
            best = [max(f, key=f.get) if f else UNKNOWN for f in found]
            score = [f.get(b, 0.0) for f, b in zip(found, best)]
            yield pd.DataFrame({"lang_pred": best, "score": score, "mixture": found})

    return of(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, per_language: int = 4000) -> DataFrame:
    """Predicts the language of every whole text, learning from the rows that are not held out.

    Returns a row for each row of ``docs``: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and
    ``mixture``. A text that is null or has no letter, or any text where nothing could be learnt,
    is ``und`` with score 0. A null id is not held out. Repeated rows stay.
    """
    model = learn(docs.where(~held_out()), per_language)
    return docs.select(
        "doc_id", held_out().alias("held_out"), predict(F.col("text"), model).alias("r")
    ).select("doc_id", "held_out", "r.*")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text some labelled language is found; mixed texts stay.
    Texts in other languages and letters at random go."""
    model = learn(docs.where(~held_out()))
    return docs.where(predict(F.col("text"), model, strict=True)["lang_pred"] != UNKNOWN)
