"""Conversation repair against every possible list of edits."""

import random
import re

from farebox.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string"


def cheapest_of_all(initials, faults):
    """The least cost and edit list among all with up to three inserted turns."""
    best = (float("inf"), "")

    def go(at, roles, cost, edits, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if inserted < 3:
            for role in "ua":
                go(at, roles + role, cost + 5, edits + "I", inserted + 1)
        if at < len(initials):
            go(at + 1, roles, cost + 2, edits + "D", inserted)
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                go(at + 1, roles + initials[at], cost + more, edits + "K", inserted)
                for role in "ua":
                    go(at + 1, roles + role, cost + 1 + more, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return best


def test_edits_are_the_cheapest_and_least():
    chance = random.Random(5)
    for _ in range(400):
        n = chance.randint(0, 5)
        initials = "".join(chance.choice("suau a") for _ in range(n))
        faults = [chance.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(initials, faults) == cheapest_of_all(initials, faults)


def test_long_conversation():
    assert cheapest_edits("ua" * 5000 + "u", [None] * 10001) == (2, "K" * 10000 + "D")


def test_odd_rows(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "Hello?"), (1, 2, "assistant", "Good morning."),
        (2, None, None, None), (2, 5, "user", "Why"), (2, 5, "user", "Why"),
        (None, 1, "system", "Be brief."), (3, 1, "user", "Gone."),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r for r in repair_conversations(docs, present=docs.conv_id.isNull() | (docs.conv_id != 3)).collect()}
    assert found[1][1:8] == (1, 0, 0, 0, 0, 0, "KK")
    assert found[2][1:8] == (0, 1, 1, 1, 2, 6, "DDD")
    assert found[None]["audit"] == "D" and found[None]["repaired"] == []
    assert found[3][1:8] == (0, 0, 0, 0, 0, 0, "")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
