"""Repair of conversations against a search through all cheapest edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from scorelake.llm import conversations as c

SOUND = re.compile("(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string"


def every_repair(turns):
    """(cost, edits) of all ways to repair a few turns, by trying them one after another."""
    best = {}

    def go(at, roles, cost, edits, inserted):
        if cost > 4 * len(turns) or not re.fullmatch("s?(ua)*u?", roles):
            return
        if at == len(turns) and SOUND.fullmatch(roles):
            best[edits] = min(cost, best.get(edits, cost))
        if inserted < 2:
            for role in "ua":
                go(at, roles + role, cost + 3, edits + "I", inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, roles, cost + 4, edits + "D", 0)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                go(at + 1, roles + initial, cost + more, edits + "K", 0)
                for role in "ua":
                    go(at + 1, roles + role, cost + more + 3, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min((cost, edits) for edits, cost in best.items())


def test_the_cheapest_edits_and_of_those_the_first():
    rng = random.Random(3)
    for _ in range(300):
        turns = [(rng.choice("suuaax"), rng.choice([None, None, None, "blank", "truncated"])) for _ in range(rng.randint(0, 6))]
        repair = c.Repair()
        for turn in turns:
            repair.turn(*turn)
        cost = min(way[0] for last, way in repair.ways.items() if last in (c.START, c.ASSISTANT))
        assert (cost, repair.finish()) == every_repair(turns), turns


@pytest.mark.parametrize("every", [1, 3, 50])
def test_edits_given_out_early_are_the_same(monkeypatch, every):
    rng = random.Random(every)
    turns = [(i, rng.choice(["user", "assistant", "system", " "]), "x.", rng.choice([None, None, "blank"])) for i in range(400)]

    def edits(size):
        monkeypatch.setattr(c.Script, "EVERY", size)
        script = c.Script()
        rows = [r for turn in turns for r in script.add(*turn)]
        assert size > 400 or rows
        return rows + script.finish()

    assert edits(every) == edits(1000)


def test_strings_with_the_same_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(c, "PRIME", 1)  # every hash is 0
    rng, edits = random.Random(1), c.Edits()
    texts = ["".join(rng.choices("DK", k=rng.randint(0, 9))) for _ in range(60)]
    nodes = []
    for text in texts:
        node = 0
        for letter in text:
            node = edits.add(node, letter)
        nodes.append(node)
    for a, x in zip(nodes, texts):
        for b, y in zip(nodes, texts):
            if len(x) == len(y):
                assert edits.same(a, b) == (x == y)


def test_a_whole_conversation(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "And then"),
        (1, 5, "user", " \t"), (2, None, None, None), (2, None, "system", "Be kind."), (3, 7, "assistant", "Yes. \n"),
    ]
    edits = c.repair(spark.createDataFrame(rows, TURNS).repartition(3))
    got = {r["conv_id"]: tuple(r)[1:-1] for r in c.summaries(edits).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (2, 1, 1, 1, 2, 12, "KKDDD"), 2: (0, 1, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 0, 0, 3, "IK")}
    digest = {r["conv_id"]: r["repaired_sha256"] for r in c.summaries(edits).collect()}
    assert digest[1] == hashlib.sha256(b"user:Hello.\nassistant:Hi!").hexdigest()
    assert digest[2] == hashlib.sha256(b"").hexdigest()
    assert digest[3] == hashlib.sha256(b"user:\nassistant:Yes. \n").hexdigest()


def test_no_conversations_and_long_ones(spark):
    empty = spark.createDataFrame([], TURNS + ", fault string, cost long")
    assert c.summaries(c.repair(empty)).collect() == []
    turns = spark.range(30_000).selectExpr(
        "1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Number ', id, '.') as text", "1 as fault")
    row = c.summaries(c.repair(turns)).first()
    assert row["audit"] == "K" * 30_000 and row["cost"] == 0
