"""Token counts by a finite-state transducer compiled from a tokenizer's merges.

The encoding of a prefix ends in one token, and a token can follow another only if no merge
would have joined them across their border. A state holds every way to go on from here: the last
token, the bytes read since, and how many tokens that way has given, relative to the encoding of
the text so far. Reading a byte leads to one next state and adds a known number of tokens, which
the transition carries. States are built when a text first needs them.

A piece longer than a chunk is cut. Each chunk's map, from the state before it to the state
after it and the tokens added, is worked out on its own, and neighbouring maps are composed
pairwise until one is left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.pretokens import cuts, pieces

#: What a worker keeps of cuts and of transitions; beyond that it starts afresh.
REMEMBERED = 500_000
CHUNK = 4096
BYTES = [bytes([b]) for b in range(256)]


def byte_letters() -> dict[str, int]:
    """The printable letter that a vocabulary file writes for each byte, to that byte: visible
    Latin-1 characters stand for themselves, the others take the letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(merges)}
        self.tokens = {*BYTES, *self.halves}
        self.open = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.reset()

    def reset(self) -> None:
        self.ids = {((None, b"", 0),): 0}
        self.states = list(self.ids)
        self.next: dict[int, tuple[int, int]] = {}
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens that stood at the last (side 1) or first (side 0) place while ``token`` was
        merged, each with the rank of the merge that ended it."""
        out, until = [], inf
        while True:
            out.append((token, until))
            if token not in self.halves:
                return out[::-1]
            until = self.rank[self.halves[token]]
            token = self.halves[token][side]

    def borders(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can follow ``left``: no merge joins them before both are whole."""
        known = self.fits.get((left, right))
        if known is None:
            ends, starts = iter(self.edge(left, 1)), iter(self.edge(right, 0))
            (a, a_until), (b, b_until) = next(ends), next(starts)
            while known is None:
                at = self.rank.get((a, b), inf)
                if at < a_until and at <= b_until and at < inf:
                    known = False
                elif a_until == b_until == inf:
                    known = True
                elif a_until <= b_until:
                    a, a_until = next(ends)
                else:
                    b, b_until = next(starts)
            self.fits[left, right] = known
        return known

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Builds the transition: the next state, and the tokens it adds."""
        done, going = None, []
        for last, read, tokens in self.states[state]:
            read += BYTES[byte]
            if done is None and read in self.tokens and (last is None or self.borders(last, read)):
                done = read, tokens + 1
            if read in self.open:
                going.append((last, read, tokens))
        token, added = done
        to = (token, b"", 0), *[(last, read, n - added) for last, read, n in going]
        if to not in self.ids:
            self.ids[to] = len(self.states)
            self.states.append(to)
        self.next[state << 8 | byte] = out = (self.ids[to], added)
        return out

    def run(self, state: int, data: bytes) -> tuple[int, int]:
        """The state after ``data`` and the tokens it adds, from ``state`` on."""
        total, known = 0, self.next
        for byte in data:
            state, added = known.get(state << 8 | byte) or self.step(state, byte)
            total += added
        return state, total

    def count(self, piece: bytes) -> int:
        if len(self.next) > REMEMBERED:
            self.reset()
        if len(piece) <= CHUNK:
            return self.run(0, piece)[1]
        chunks = [piece[i : i + CHUNK] for i in range(0, len(piece), CHUNK)]
        # The state before a chunk nearly always depends on the last bytes before it alone.
        guesses = [0, *(self.run(0, chunk[-256:])[0] for chunk in chunks[:-1])]
        maps = [StateMap(self, [c], {g: self.run(g, c)}) for c, g in zip(chunks, guesses)]
        while len(maps) > 1:
            odd = [maps[-1]] * (len(maps) % 2)
            maps = [a.then(b) for a, b in zip(maps[::2], maps[1::2])] + odd
        return maps[0].at(0)[1]


class StateMap:
    """What some chunks in a row do to the states before them, as far as worked out."""

    def __init__(self, machine: Transducer, chunks: list[bytes], known: dict):
        self.machine, self.chunks, self.known = machine, chunks, known

    def at(self, state: int) -> tuple[int, int]:
        if state not in self.known:
            to, total = state, 0
            for chunk in self.chunks:
                to, added = self.machine.run(to, chunk)
                total += added
            self.known[state] = to, total
        return self.known[state]

    def then(self, other: StateMap) -> StateMap:
        both = {}
        for state, (middle, first) in self.known.items():
            to, second = other.at(middle)
            both[state] = to, first + second
        return StateMap(self.machine, self.chunks + other.chunks, both)


class Counter(dict):
    """Tokens of a cut, worked out when first met."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        spec = json.loads(tokenizer_file)
        letters = byte_letters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        plain = [tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs]
        self.machine = Transducer(plain)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def __missing__(self, cut: str) -> int:
        parts = pieces(cut)
        n = sum(map(self.__getitem__, parts)) if parts != [cut] else self.machine.count(cut.encode())
        if len(cut) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[cut] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a text. A special token's string in it is one token, as the library has it."""
        total, parts = 0, [text]
        for special in self.special:
            if special in text:
                split = [part.split(special) for part in parts]
                total += sum(len(s) - 1 for s in split)
                parts = [x for s in split for x in s]
        return total + sum(sum(map(self.__getitem__, cuts(part))) for part in parts if part)


def read_tokenizer(path: str) -> str:
    """A byte-level BPE tokenizer's JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> Counter:
    return Counter(tokenizer_file)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Counts the tokens of every whole text.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_bytes`` of the text as UTF-8,
    ``n_tokens``, and whether they exceed ``limit``. A null text counts as an empty one, with no
    tokens. Repeated rows stay, and other columns are ignored.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(tokenizer_file)
        for texts in batches:
            yield pd.Series([tokens.count(t or "") for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
