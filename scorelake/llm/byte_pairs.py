"""Byte-level BPE: texts to token ids and back.

The pieces that a batch of texts brings anew are merged together, as one long linked list of
tokens in which no pair reaches over the end of a piece. Pairs wait in a queue of buckets, one
for each merge rank, that hold list positions. A three-level bitmap over the ranks finds the next
bucket by its lowest set bit. A merge touches only its two neighbours, and entries that another
merge has made stale are skipped when their turn comes, so the work follows the number of merges
however long a piece is.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.pretokens import cuts, pieces, portions

#: Cuts whose ids a worker keeps; beyond that it starts afresh.
REMEMBERED = 500_000
#: Characters whose new pieces are merged together.
PORTION = 3_000_000


class RankQueue:
    """List positions in a bucket for each rank; the lowest rank comes first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.low = [0] * ((ranks >> 6) + 1)
        self.mid = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order].tolist()
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(ranks[starts].tolist(), starts, [*starts[1:], None]):
            if rank in self.buckets:
                self.buckets[rank] += positions[start:stop]
                continue
            self.buckets[rank] = positions[start:stop]
            self.low[rank >> 6] |= 1 << (rank & 63)
            self.mid[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in order."""
        i = (self.top & -self.top).bit_length() - 1
        j = i << 6 | (self.mid[i] & -self.mid[i]).bit_length() - 1
        rank = j << 6 | (self.low[j] & -self.low[j]).bit_length() - 1
        self.low[j] &= self.low[j] - 1
        if not self.low[j]:
            self.mid[i] &= self.mid[i] - 1
            if not self.mid[i]:
                self.top &= self.top - 1
        return rank, np.unique(self.buckets.pop(rank))


class Merger:
    """Token ids of pieces by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        pairs = {
            ranks[t[:i]] * (self.size + 1) + ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens merge, or the vocabulary's size if they never do."""
        keys = left * (self.size + 1) + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.merged[at], self.size)

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each piece, four bytes each. The lowest rank merges first, and of equal ranks the leftmost."""
        lengths = np.array([len(p) for p in parts])
        n = int(lengths.sum())
        stops = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(parts)), lengths)
        # Position n stands for "no neighbour"; its token merges with nothing.
        token = np.append(self.byte_ids[np.frombuffer(b"".join(parts), np.uint8)], self.size)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[stops - 1] = n
        before[stops - lengths] = before[n] = n
        alive = np.ones(n, bool)
        due = np.append(self.rank_of(token[:n], token[after[:n]]), self.size)
        queue = RankQueue(self.size)
        ready = np.flatnonzero(due < self.size)
        queue.push(due[ready], ready)
        while queue.top:
            rank, at = queue.pop()
            at = at[due[at] == rank]
            if not len(at):
                continue
            # Of pairs that share a token, as in a run of one letter, every other one merges.
            tied = np.append(False, after[at[:-1]] == at[1:])
            if tied.any():
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(tied, 0, order))) % 2 == 0]
            middle = after[at]
            right, left = after[middle], before[at]
            if len(at) > 1:
                # A merge may open one of a lower rank, which comes before the rest of its piece.
                new = np.full(len(at), rank)
                opened = np.minimum(self.rank_of(new, token[right]), self.rank_of(token[left], new))
                twice = self.rank_of(new[:1], new[:1])[0]
                lower = (opened < rank) | (twice < rank)
                if lower.any():
                    first = np.append(True, owner[at[1:]] != owner[at[:-1]])
                    now = first | ~np.isin(owner[at], owner[at[lower]])
                    queue.push(np.full((~now).sum(), rank), at[~now])
                    at, middle, right, left = at[now], middle[now], right[now], left[now]
            token[at], after[at], before[right] = rank, right, at
            due[middle], alive[middle] = self.size, False
            before[n] = n
            changed = np.concatenate([at, before[at]])
            changed = changed[changed < n]
            due[changed] = ranks = self.rank_of(token[changed], token[after[changed]])
            ready = ranks < self.size
            queue.push(ranks[ready], changed[ready])
        left = np.flatnonzero(alive)
        ids = token[left].astype("<u4").tobytes()
        ends = (4 * np.searchsorted(left, stops)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Encoder(dict):
    """Ids of cuts as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.merger = Merger(ranks)
        self.tokens = {i: t for t, i in ranks.items()}

    def learn(self, new: set[str]) -> None:
        split = {cut: pieces(cut) for cut in new}
        unknown = []
        for piece in set().union(*split.values()).difference(self):
            utf8 = piece.encode()
            if utf8 in self.merger.ranks:
                self[piece] = self.merger.ranks[utf8].to_bytes(4, "little")
            else:
                unknown.append(piece)
        if unknown:
            self.update(zip(unknown, self.merger.merge([p.encode() for p in unknown])))
        for cut, parts in split.items():
            if len(parts) > 1:
                self[cut] = b"".join([self[p] for p in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [cuts(t) for t in texts]
        new = set().union(*split).difference(self)
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = set().union(*split)
        if new:
            self.learn(new)
        return [b"".join(map(self.__getitem__, s)) for s in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def read_ranks(path: str) -> bytes:
    """The rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> Encoder:
    lines = map(bytes.split, rank_file.splitlines())
    return Encoder({base64.b64decode(line[0]): int(line[1]) for line in lines if line})


def token_ids(text: Column, rank_file: bytes) -> Column:
    """The ids of a text as an array; a null text counts as an empty one."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(rank_file)
        for texts in batches:
            yield pd.Series(
                [np.frombuffer(i, "<i4") for part in portions(texts, PORTION) for i in bpe.encode(part)]
            )

    return encode(text)


def encoding_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encodes every text and decodes the ids again.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the ids
    as little-endian unsigned 32-bit integers, and ``decoded_sha256`` of the decoded bytes. Null
    and empty texts have no tokens. Repeated rows stay, and other columns are ignored.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(rank_file)
        for texts in batches:
            rows = [
                (len(i) // 4, hashlib.sha256(i).hexdigest(), hashlib.sha256(bpe.decode(i)).hexdigest())
                for part in portions(texts, PORTION)
                for i in bpe.encode(part)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("r")).select("doc_id", "r.*")
