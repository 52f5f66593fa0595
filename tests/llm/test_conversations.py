"""Cheapest repairs of conversations, against a search over all edits; the chat turns are made up for the tests."""

import itertools
import random

import pytest

from gondola.llm import conversations
from gondola.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, audit, repaired turns) by trying every row of edits with up to two insertions at each place."""
    found = []
    marks = faults(turns)

    def search(i, inserted, cost, audit, out):
        roles = "".join(role[:1] for role, _ in out)
        if roles.lstrip("s") != ("ua" * len(roles))[:len(roles.lstrip("s"))] or roles.count("s") > roles.startswith("s") or cost > 3 * len(turns):
            return
        if i == len(turns) and (roles == "" or roles.endswith("a")):
            found.append((cost, audit, out))
        if inserted < 2:
            for role in ("user", "assistant"):
                search(i, inserted + 1, cost + 2, audit + "I", [*out, (role, "")])
        if i < len(turns):
            role, text = turns[i]
            search(i + 1, 0, cost + 3, audit + "D", out)
            if marks[i] not in ("blank", "duplicate"):
                search(i + 1, 0, cost + (marks[i] != ""), audit + "K", [*out, turns[i]])
                for new in {"user", "assistant"} - {role}:
                    search(i + 1, 0, cost + 2 + (marks[i] != ""), audit + "R", [*out, (new, text)])

    search(0, 0, 0, "", [])
    return min(found)


@pytest.mark.parametrize("bits", [12, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "SPAN_BITS", bits)  # with 1, a conversation is parsed in many parts
    random.seed(bits)
    roles, texts = ["user", "assistant", "system", "tool"], ["Yes.", "No", "Why?", " ", "", "And then.\n"]
    chats = {i: [(random.choices(roles, [4, 4, 1, 1])[0], random.choice(texts)) for _ in range(random.randrange(1, 6))] for i in range(60)}
    rows = [(i, 2 * t, *turn) for i, chat in chats.items() for t, turn in enumerate(chat)]
    random.shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    after = {i: [(r.role, r.text) for r in group] for i, group in itertools.groupby(repaired.orderBy("conv_id", "place").collect(), lambda r: r.conv_id)}
    got = report.collect()
    assert len(got) == len(chats)
    for r in got:
        chat, marks = chats[r.conv_id], faults(chats[r.conv_id])
        cost, audit, turns = cheapest(chat)
        assert (r.cost, r.audit, after.get(r.conv_id, [])) == (cost, audit, turns), chat
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(marks.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum((a[0][0] + b[0][0]) not in ("su", "ua", "au") for a, b in zip(chat, chat[1:])) and r.gaps == len(chat) - 1


def test_odd_conversations(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (1, None, "user", "a."), (1, None, None, "b."), (2, 5, "user", None),
            (3, 1, "user", "x" * 200_000 + "."), (3, 1, "user", "x" * 200_000 + "."), (3, 4, "assistant", "y.")]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS place", "2 AS fault"))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {None: (0, 0, 0, 0, 0, 0, "KK"), 1: (0, 0, 0, 0, 1, 4, "RR"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (2, 0, 1, 0, 1, 3, "KDK")}
    assert repaired.where("conv_id = 3").count() == 2
    assert [x.count() for x in repair_conversations(spark.createDataFrame([], SCHEMA))] == [0, 0]
