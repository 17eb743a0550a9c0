"""Repair of conversations whose turns were lost, doubled, cut short or given to the wrong role.

A sound conversation is a system turn or none, then user and assistant turns by turns, the last one the
assistant's. Each turn is kept, given the other role or deleted, and empty turns can be put in. What these edits
cost decides, and of equally cheap ways the one whose edits, written as their initials, come first.

The search goes from turn to turn and knows the cheapest edits for each role that may have spoken last. Edits
that begin alike share their beginning: an edit is a node that points to the one before it, and to
those 2, 4, 8, ... before it, with a hash of everything up to it. Two ways that cost the same are compared at
the first edit where they part, found by jumping back over these pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space is ASCII's alone.
CONTENT, UNFINISHED = "[^\\x20\\x09-\\x0D]", "[^.!?\\x20\\x09-\\x0D][\\x20\\x09-\\x0D]*\\z"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that is cut short costs unless it is deleted.
MENDING = 3
PRIME = (1 << 61) - 1

# Who may speak next, by who spoke last: nobody, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FITS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The role that a changed or inserted turn gets after each of them.
FORCED = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}


class Edits:
    """Strings of edits that share their beginnings. Node 0 is the empty string."""

    def __init__(self):
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.back: list[list[int]] = [[]]
        self.twins: dict[int, int] = {}

    def add(self, node: int, letter: str) -> int:
        back, k = [node], 0
        while k < len(self.back[back[k]]):
            back.append(self.back[back[k]][k])
            k += 1
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * 1_000_003 + ord(letter)) % PRIME)
        self.back.append(back)
        return len(self.letters) - 1

    def first(self, node: int, length: int) -> int:
        """The node of the first ``length`` edits."""
        while (ahead := self.depths[node] - length) > 0:
            node = self.back[node][ahead.bit_length() - 1]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two equally long strings are equal. Equal hashes are checked edit by edit as far as the
        strings don't share nodes; what was found equal is remembered."""
        if self.hashes[a] != self.hashes[b]:
            return False
        x, y = a, b
        while (x := self.twins.get(x, x)) != (y := self.twins.get(y, y)):
            if self.letters[x] != self.letters[y]:
                return False
            x, y = self.back[x][0], self.back[y][0]
        a, b = self.twins.get(a, a), self.twins.get(b, b)
        if a != b:
            self.twins[max(a, b)] = min(a, b)
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before string ``b``."""
        length = min(self.depths[a], self.depths[b])
        x, y = self.first(a, length), self.first(b, length)
        if self.same(x, y):
            return self.depths[a] < self.depths[b]
        for k in reversed(range(len(self.back[x]))):
            if k < len(self.back[x]) and not self.same(self.back[x][k], self.back[y][k]):
                x, y = self.back[x][k], self.back[y][k]
        return self.letters[x] < self.letters[y]

    def text(self, node: int, start: int = 0) -> str:
        """The edits of ``node`` after the first ``start``."""
        out = []
        while self.depths[node] > start:
            out.append(self.letters[node])
            node = self.back[node][0]
        return "".join(reversed(out))


class Repair:
    """Finds the edits of one conversation, turn by turn."""

    def __init__(self):
        self.edits = Edits()
        self.ways = {START: (0, 0)}  # who spoke last: cost and edits
        self.insert()

    def offer(self, ways: dict, last: int, cost: int, node: int, letter: str) -> bool:
        """Takes a way of getting to ``last`` if it is better than the known one."""
        known = ways.get(last)
        if known and known[0] < cost:
            return False
        new = self.edits.add(node, letter)
        if known and known[0] == cost and not self.edits.less(new, known[1]):
            return False
        ways[last] = cost, new
        return True

    def insert(self) -> None:
        due = list(self.ways)
        while due:
            last = due.pop()
            cost, node = self.ways[last]
            if self.offer(self.ways, FORCED[last], cost + COST[INSERT], node, INSERT):
                due.append(FORCED[last])

    def turn(self, initial: str, fault: str | None) -> None:
        old, self.ways = self.ways, {}
        for last, (cost, node) in old.items():
            self.offer(self.ways, last, cost + COST[DELETE], node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            mended = cost + (MENDING if fault == "truncated" else 0)
            if initial in FITS[last]:
                self.offer(self.ways, FITS[last][initial], mended, node, KEEP)
            self.offer(self.ways, FORCED[last], mended + COST[REROLE], node, REROLE)
        self.insert()
        # From behind an assistant's turn, every way on costs at most one deletion more than from elsewhere.
        most = self.ways[ASSISTANT][0] + COST[DELETE]
        self.ways = {last: way for last, way in self.ways.items() if way[0] <= most}

    def settled(self) -> str:
        """The edits that all ways begin with. They are taken off."""
        nodes = [node for _, node in self.ways.values()]
        length = min(self.edits.depths[n] for n in nodes)
        heads = [self.edits.first(n, length) for n in nodes]
        while not all(self.edits.same(heads[0], h) for h in heads):
            heads = [self.edits.back[h][0] for h in heads]
        length = self.edits.depths[heads[0]]
        out, old, self.edits = self.edits.text(heads[0]), self.edits, Edits()
        for last, (cost, node) in self.ways.items():
            new = 0
            for letter in old.text(node, length):
                new = self.edits.add(new, letter)
            self.ways[last] = cost, new
        return out

    def finish(self) -> str:
        """The edits that are left, up to a sound end."""
        best = None
        for last in (START, ASSISTANT):
            if last in self.ways and (
                best is None or self.ways[last][0] < best[0]
                or self.ways[last][0] == best[0] and self.edits.less(self.ways[last][1], best[1])
            ):
                best = self.ways[last]
        return self.edits.text(best[1])


class Script:
    """The edits of one conversation with the turns they are made on, given out as soon as they are sure."""

    #: Turns after which edits that are sure are given out, so that a long conversation needs no more memory.
    EVERY = 2000

    def __init__(self):
        self.repair, self.turns, self.last, self.due = Repair(), [], START, self.EVERY

    def add(self, *turn) -> list[tuple]:
        """Takes a turn: its number, role, text and fault."""
        self.turns.append(turn)
        self.repair.turn(turn[1][:1], turn[3])
        if len(self.turns) < self.due:
            return []
        out = self.rows(self.repair.settled())
        self.due = self.EVERY + 2 * len(self.turns)
        return out

    def finish(self) -> list[tuple]:
        return self.rows(self.repair.finish())

    def rows(self, letters: str) -> list[tuple]:
        out, at = [], 0
        for letter in letters:
            number, was, text, fault = (None, None, "", None) if letter == INSERT else self.turns[at]
            at += letter != INSERT
            role = None
            if letter == KEEP:
                role, self.last = was, FITS[self.last][was[:1]]
            elif letter != DELETE:
                self.last = FORCED[self.last]
                role = ROLES[self.last]
            cost = COST[letter] + (MENDING if fault == "truncated" and letter != DELETE else 0)
            out.append((letter, number, was, fault, role, text if role else None, cost))
        del self.turns[:at]
        return out


def each_conversation(start: Callable, columns: dict[str, pa.DataType]) -> Callable:
    """Gives the rows of each conversation in order to an object of its own, made by ``start``, and returns what
    its ``add`` and ``finish`` give, the conversation's id before each row."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        values = zip(*rows) if rows else [[]] * len(columns)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, known = None, None
        for batch in batches:
            out = []
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if known is None or conv_id != conversation:
                    out += [(conversation, *r) for r in known.finish()] if known else []
                    conversation, known = conv_id, start()
                out += [(conv_id, *r) for r in known.add(*row)]
            yield table(out)
        if known:
            yield table([(conversation, *r) for r in known.finish()])

    return run


def ddl(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == LONG else 'string'}" for name, kind in columns.items())


LONG, TEXT = pa.int64(), pa.string()
EDITS = {"conv_id": LONG, "edit": TEXT, "turn": LONG, "was": TEXT, "fault": TEXT, "role": TEXT, "text": TEXT, "cost": LONG}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
SUMMARY = {"conv_id": LONG, **dict.fromkeys(COUNTS, LONG), "audit": TEXT, "repaired_sha256": TEXT}


def faults(turns: DataFrame) -> DataFrame:
    """``turns`` with each one's first ``fault``: 'blank' without anything but white space, 'duplicate' if its
    role and text stand earlier in the conversation, 'truncated' if it doesn't end a sentence; else NULL.

    All turns of a conversation come together, in order. Turns of the same number are ordered by role and text.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")],
    ).repartition("conv_id")
    in_order = [F.col("turn").asc_nulls_first(), "role", "text"]
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(CONTENT), "blank")
        .when(F.col("_again"), "duplicate")
        .when(F.col("text").rlike(UNFINISHED), "truncated")
    )
    found = rows.withColumn("_again", earlier).withColumn("fault", fault)
    return found.sortWithinPartitions("conv_id", *in_order, "_again").drop("_again")


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) sound.

    One row per edit, the rows of a conversation together and in order: ``edit`` is K(eep), R(erole), D(elete) or
    I(nsert); ``turn``, ``was`` and ``fault`` tell the turn it is made on, its role and its fault; ``role``
    and ``text`` are the repaired turn, NULL if deleted. Keeping is free, a new role costs 3, deleting 4, an
    empty new turn 3, and a truncated turn that stays 3 more. Blank and duplicate turns must go.

    Null roles and texts count as one space, so the turn is deleted or gets a role. A conversation
    is read in order by one task, which holds no more of it than the turns whose edits aren't sure yet.
    """

    return faults(turns).mapInArrow(each_conversation(Script, EDITS), ddl(EDITS))


class Summary:
    """What is told of one conversation, from its edits in order."""

    def __init__(self):
        self.numbers, self.first, self.last, self.role = 0, None, None, None
        self.counts = dict.fromkeys(COUNTS[1:], 0)
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, edit, turn, was, fault, role, text, cost) -> list[tuple]:
        self.audit.append(edit)
        self.counts["cost"] += cost
        if fault:
            self.counts[fault] += 1
        if edit != INSERT:
            if self.role is not None and self.role[:1] + was[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.role = was
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.numbers, self.last = self.numbers + 1, turn
        if role is not None:
            self.digest.update(f"{'' if self.empty else '\n'}{role}:{text}".encode())
            self.empty = False
        return []

    def finish(self) -> list[tuple]:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return [(gaps, *self.counts.values(), "".join(self.audit), self.digest.hexdigest())]


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`'s result, which has to come straight from there.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, ``illegal`` the neighbouring turns whose roles can't follow each
    other. ``cost`` is the sum over all edits, ``audit`` their initials, and ``repaired_sha256`` the digest of the
    repaired turns as ``role:text``, a line each.
    """

    return edits.mapInArrow(each_conversation(Summary, SUMMARY), ddl(SUMMARY))
