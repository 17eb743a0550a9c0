"""Finding benchmark items inside training documents.

The items form an inverted index with BM25 weights, scaled so that a passage with all of an
item's words scores 1. Every passage of every document is a query. As in block-max WAND, items lie
in blocks that know each term's largest weight: the sum of these over a passage bounds the score
of every item in the block, and only blocks whose bound reaches the threshold are scored. An item
that scores high enough is a leak if the passage also has its question's word sequence and its
answer's words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.pretokens import portions

WORD = re.compile(r"\w+")
#: Items in one index. More items take several, which are searched one after another.
ITEMS = 500
BLOCK = 4
SHINGLE = 5
FOUND = "array<struct<item_id:bigint,score:double,question:double,answer:double>>"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words before an item's last sentence or line, and those of it. An item with only one
    sentence, or with a question shorter than a shingle, is all question."""
    parts = [p for p in re.split(r"(?<=[.?!:])\s+|\n+", text) if WORD.search(p)]
    question = words_of(" ".join(parts[:-1]))
    if len(question) < SHINGLE:
        return words_of(text), []
    return question, words_of(parts[-1])


class Statistics:
    """What the weight of a word depends on, over all items of a benchmark."""

    def __init__(self, texts: list[str]):
        words = [words_of(t) for t in texts]
        self.longest = max(map(len, words), default=1)
        self.mean = sum(map(len, words)) / max(len(words), 1)
        within = Counter(w for item in words for w in set(item))
        self.rarity = {w: log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in within.items()}

    def weights(self, text: str, k1: float = 1.2, b: float = 0.75) -> dict[str, float]:
        """The share of each word in an item's BM25 weight."""
        counts = Counter(words_of(text))
        norm = k1 * (1 - b + b * sum(counts.values()) / self.mean)
        score = {w: self.rarity[w] * n * (k1 + 1) / (n + norm) for w, n in counts.items()}
        total = sum(score.values())
        return {w: weight / total for w, weight in score.items()}


class Index:
    """Some of the items, with what their words weigh in the whole benchmark."""

    def __init__(self, items: list[tuple[int, str]], statistics: Statistics):
        self.ids = [i for i, _ in items]
        self.parts = [question_and_answer(t) for _, t in items]
        self.longest = statistics.longest
        weights = [statistics.weights(t) for _, t in items]
        self.terms = {w: i for i, w in enumerate(dict.fromkeys(w for item in weights for w in item))}
        self.weights = np.zeros((len(self.terms), ceil(len(items) / BLOCK) * BLOCK), np.float32)
        for i, item in enumerate(weights):
            self.weights[[self.terms[w] for w in item], i] = list(item.values())
        self.most = self.weights.reshape(len(self.terms), -1, BLOCK).max(2)

    def search(self, texts: list[list[str]], threshold: float, overlap: float) -> list[list[tuple]]:
        """The leaks in each text, given as its words, the best passage of each item."""
        found: list[dict[int, tuple]] = [{} for _ in texts]
        size, get = len(self.terms), self.terms.get
        # Passages of twice the longest item, half overlapping, have every occurrence whole.
        half = self.longest
        for at, words in enumerate(texts):
            terms = np.array([get(w, -1) for w in words], np.int64)
            known = np.flatnonzero(terms >= 0)
            if not len(known):
                continue
            # Each half passage's different terms.
            half_terms = np.unique(known // half * size + terms[known])
            cell, term = np.divmod(half_terms, size)
            first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            sums = np.zeros((cell[-1] + 2, self.most.shape[1]), np.float32)
            sums[cell[first]] = np.add.reduceat(self.most[term], first)
            for passage, block in zip(*np.nonzero(sums[:-1] + sums[1:] >= threshold)):
                here = np.unique(term[slice(*np.searchsorted(cell, [passage, passage + 2]))])
                items = slice(block * BLOCK, (block + 1) * BLOCK)
                scores = self.weights[here, items].sum(0)
                for i in np.flatnonzero(scores >= threshold).tolist():
                    item, score = items.start + i, float(scores[i])
                    if found[at].get(item, (0, 0))[1] >= score:
                        continue
                    passage_words = words[passage * half : (passage + 2) * half]
                    question, answer = self.parts[item]
                    asked = shingles(question)
                    same = len(asked & shingles(passage_words)) / len(asked)
                    told = len(set(answer) & set(passage_words)) / max(len(set(answer)), 1)
                    if same >= overlap and (not answer or told >= overlap):
                        found[at][item] = self.ids[item], score, same, told if answer else 1.0
        return [list(f.values()) for f in found]


def indexes(benchmark: DataFrame) -> list[Index]:
    """The items in indexes of at most ``ITEMS`` each. All have to fit into the memory of a worker, which takes
    about 50 kB an item."""
    rows = [tuple(r) for r in benchmark.where("text is not null").select("item_id", "text").collect()]
    items = sorted((r for r in rows if words_of(r[1])), key=lambda r: (len(r[1]), r[1]))
    statistics = Statistics([t for _, t in items])
    return [Index(items[i : i + ITEMS], statistics) for i in range(0, len(items), ITEMS)]


def leaks(text: Column, benchmark: list[Index], threshold: float = 0.6, overlap: float = 0.8) -> Column:
    """The items found in a text, as an array; empty for a null text."""

    @F.pandas_udf(FOUND)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "score", "question", "answer")
        for texts in batches:
            found = []
            for part in portions(texts):
                words = [words_of(t) for t in part]
                by_index = [index.search(words, threshold, overlap) for index in benchmark]
                found += [[dict(zip(names, row)) for rows in each for row in rows] for each in zip(*by_index)] or [[]] * len(part)
            yield pd.Series(found)

    return of(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document contains.

    Returns ``doc_id``, ``item_id``, ``score`` (the share of the item's BM25 weight found),
    ``question`` (the share of its question's five-word shingles found) and ``answer`` (the share
    of its answer's words found), once for each row of ``docs`` and item. Letter case, punctuation
    and line breaks make no difference. Null or wordless texts and items match nothing.
    """
    found = F.explode(leaks(F.col("text"), indexes(benchmark)))
    return docs.select("doc_id", found.alias("r")).select("doc_id", "r.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item. Null texts and repeated rows stay."""
    return docs.where(F.size(leaks(F.col("text"), indexes(benchmark))) == 0)
