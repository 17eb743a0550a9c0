"""Alignment of the tokens that a byte-level BPE (A) and a sentencepiece model (B) make of the same text.

Tokens of both are intervals of bytes. Sorted by their start, with the largest end so far beside each, they fall
into groups: a group ends where a token starts at that end, as no token of either kind reaches over it. Inside a
group, each place where a token starts links the two tokens that lie there.

Both tokenizers start afresh at most white space behind a word, so texts are cut there and every different cut
is aligned once. How often two ids are linked in the whole corpus is counted from these links. Of pairs that
make up more than a set share of all links there can be only so many: their counts are broadcast, and the
documents' rarer pairs are joined with the others.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.config import checkpoint_root
from scorelake.llm.pretokens import SPACE, cuts, portions
from scorelake.llm.token_counts import byte_letters

#: Links of different cuts that a worker keeps; beyond that it keeps only the cuts of the texts at hand.
REMEMBERED = 1_700_000
#: Characters of text aligned together.
PORTION = 1_000_000
#: At most so many pairs have a share of all links of one in this number or more.
COMMON = 1 << 18

COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]


def intervals(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Aligns tokens by their lengths in bytes, which add up to the same for A and B.

    Returns the number of each A and B token's group, and the positions of A and of B in every link.
    """
    ends = np.concatenate([np.cumsum(lengths_a), np.cumsum(lengths_b)])
    starts = ends - np.concatenate([lengths_a, lengths_b])
    kind = np.repeat([0, 1], [len(lengths_a), len(lengths_b)])
    order = np.lexsort((kind, starts))
    starts, ends, kind = starts[order], np.maximum.accumulate(ends[order]), kind[order]
    opens = np.append(True, starts[1:] >= ends[:-1])[: len(starts)]
    group = np.cumsum(opens) - 1
    # The latest token of each kind at every start; both are there once all that start at it are counted.
    at_a, at_b = np.cumsum(kind == 0) - 1, np.cumsum(kind) - 1
    last = np.append(starts[1:] != starts[:-1], True)[: len(starts)]
    return group[kind == 0], group[kind == 1], at_a[last], at_b[last]


def runs(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, each given by the place of its first item and its size, one after the other."""
    return values[np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)]


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def of(self, ids: np.ndarray) -> np.ndarray:
        return runs(self.bytes, self.firsts[ids], self.sizes[ids])


class Aligner:
    """Aligns cuts and remembers them by number: token and group counts, groups as text, and links."""

    def __init__(self, tokenizer_json: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        bytes_a = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.spelling_a = Spelling([bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.spelling_b = Spelling([
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ])
        #: White space that the model joins to the word before it. Texts that hold it aren't cut.
        self.joined = {p[-1:] for piece in pieces for p in regex.findall(rf"[^▁](?=([▁{SPACE}]))", piece)}
        if self.joined & {"▁", "\n"}:
            raise ValueError("the sentencepiece model has pieces that reach into the next word or line")
        ids = [*range(len(self.spelling_a.sizes)), *range(len(self.spelling_b.sizes))]
        self.written = [f"{i}{mark}" for mark in (",", "|", ";", "") for i in ids]
        self.numbers: dict[str, int] = {}
        self.counts = np.zeros((0, 4), np.int32)  # tokens of A and B, groups, links
        self.sound = np.zeros(0, bool)
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)

    def firsts(self) -> np.ndarray:
        """Where the links of each cut start."""
        return np.cumsum(self.counts[:, 3], dtype=np.int64) - self.counts[:, 3]

    def forget_all_but(self, cuts: list[str]) -> None:
        at = np.array([self.numbers[c] for c in cuts], np.int64)
        self.links = runs(self.links, self.firsts()[at], self.counts[at, 3])
        self.counts, self.sound = self.counts[at], self.sound[at]
        self.groups = [self.groups[i] for i in at.tolist()]
        self.numbers = dict(zip(cuts, range(len(cuts))))

    def learn(self, new: list[str]) -> None:
        def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes

        # In parts, as the library's results hold much more than the ids.
        parts = (new[i : i + 5000] for i in range(0, len(new), 5000))
        flat_a, sizes_a = flat([e.ids for part in parts for e in self.a.encode_batch_fast(part, add_special_tokens=False)])
        # A line break before the cut keeps the model from adding a space to it; both come back as two pieces.
        flat_b, sizes_b = flat([i[2:] for i in self.b.encode(["\n" + cut for cut in new], num_threads=1)])
        # Only cuts that both tokenizers give back byte by byte have tokens.
        texts = [cut.encode() for cut in new]
        length = np.fromiter(map(len, texts), np.int64, len(new))
        cut = np.arange(len(new))
        sound = np.ones(len(new), bool)
        for ids, sizes, spelling in ((flat_a, sizes_a, self.spelling_a), (flat_b, sizes_b, self.spelling_b)):
            sound &= np.bincount(np.repeat(cut, sizes), spelling.sizes[ids], len(new)) == length
        text = np.frombuffer(b"".join(texts), np.uint8)[np.repeat(sound, length)]
        owner, alike = np.repeat(cut[sound], length[sound]), sound.copy()
        for ids, sizes, spelling in ((flat_a, sizes_a, self.spelling_a), (flat_b, sizes_b, self.spelling_b)):
            alike[owner[spelling.of(ids[np.repeat(sound, sizes)]) != text]] = False
        sound = alike
        flat_a, flat_b = flat_a[np.repeat(sound, sizes_a)], flat_b[np.repeat(sound, sizes_b)]
        sizes_a, sizes_b = sizes_a * sound, sizes_b * sound
        group_a, group_b, link_a, link_b = intervals(self.spelling_a.sizes[flat_a], self.spelling_b.sizes[flat_b])
        owner = np.repeat(np.arange(len(new)), sizes_a)
        opened = np.append(True, group_a[1:] != group_a[:-1])[: len(group_a)]
        self.counts = np.vstack([self.counts, np.stack([
            sizes_a, sizes_b, np.bincount(owner[opened], minlength=len(new)), np.bincount(owner[link_a], minlength=len(new)),
        ], 1).astype(np.int32)])
        self.links = np.concatenate([self.links, flat_a[link_a] << 32 | flat_b[link_b]])
        self.sound = np.concatenate([self.sound, sound])
        # Tokens in the order in which they are written, each with what comes after it.
        ids = np.concatenate([flat_a, flat_b + len(self.spelling_a.sizes)])
        key = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(key, kind="stable")
        ids, key, sizes = ids[order], np.append(key[order], -2), sizes_a + sizes_b
        mark = np.where(key[1:] == key[:-1], 0, np.where(key[1:] >> 1 == key[:-1] >> 1, 1, 2))
        ends = np.cumsum(sizes)
        mark[ends[sizes > 0] - 1] = 3
        tokens = list(map(self.written.__getitem__, (ids + mark * (len(self.written) // 4)).tolist()))
        self.groups += ["".join(tokens[i:j]) for i, j in zip((ends - sizes).tolist(), ends.tolist())]

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Per text its counts, the digest of its groups, and its different links with how often each stands."""
        split = [[] if not t else [" " + t] if self.joined.intersection(t) else cuts(" " + t) for t in texts]
        here = set().union(*split)
        new = here.difference(self.numbers)
        if len(self.links) > REMEMBERED:
            self.forget_all_but(list(here - new))
        if new:
            fresh = list(new)
            self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh))))
            self.learn(fresh)
        firsts = self.firsts()
        for parts in split:
            at = np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))
            if not parts or not self.sound[at].all():
                yield 0, 0, 0, 0, "", [], []
                continue
            pairs, times = np.unique(runs(self.links, firsts[at], self.counts[at, 3]), return_counts=True)
            digest = hashlib.sha256(";".join([self.groups[i] for i in at.tolist()]).encode()).hexdigest()
            yield *self.counts[at].sum(0).tolist(), digest, pairs, times.astype(np.int32)


@lru_cache(maxsize=2)
def aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a table in the shared checkpoint folder and read again."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def align(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """The tokens of every whole text under both tokenizers, aligned.

    ``tokenizer_json`` is a byte-level BPE's JSON file, ``model`` a sentencepiece model. A reads the text with a space
    before it, as B puts one there itself. Returns a row for each row of ``docs``: ``doc_id``, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups_sha256``, and the ids linked in it: ``pairs`` (A's id
    times 2^32 plus B's) and ``times``. All are zero or empty for null and empty texts, and for those
    that B doesn't give back byte by byte.
    """

    @F.pandas_udf(
        ", ".join(f"{c} long" for c in COLUMNS) + ", groups_sha256 string, pairs array<long>, times array<int>"
    )
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = aligner(tokenizer_json, model)
        for texts in batches:
            rows = [row for part in portions(texts, PORTION) for row in tokens.align(part)]
            yield pd.DataFrame(rows, columns=[*COLUMNS, "groups_sha256", "pairs", "times"])

    return docs.select("doc_id", of("text").alias("r")).select("doc_id", "r.*")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids (``pair``, ``n``), and whether no other pair with
    the same B has more (``best``)."""
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
    counts = links.agg(F.sum("times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    return counts.withColumn("best", F.col("n") == most)


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose pair is the corpus's most frequent one for their B id, and
    ``count_sum``, the sum over its links of how many links of the corpus hold the same pair."""
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = stored(pair_counts(rows))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * COMMON >= total
    known = F.broadcast(counts.where(common).withColumnRenamed("pair", "pairs"))
    links = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).join(known, "pairs", "left")
    rare = links.where(F.col("n").isNull()).drop("n", "best").join(
        counts.where(~common).withColumnRenamed("pair", "pairs"), "pairs"
    )
    sums = links.where(F.col("n").isNotNull()).unionByName(rare).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    return rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
