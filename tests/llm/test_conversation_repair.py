"""Conversation repair against a search of all edits. All chat turns are made up."""

import random
from functools import cache

import numpy as np

from martlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, conv int"


def cheapest(messages):
    """(cost, letters) of the best edits; a message is (initial, truncated, must go)."""
    @cache
    def best(at, last, added):
        ways = [(0, "")] if at == len(messages) and last in ("", "a") else []
        then = "a" if last == "u" else "u"
        steps = [("I", 2, at, then, added + 1)] if added < 3 else []
        if at < len(messages):
            initial, truncated, gone = messages[at]
            steps.append(("D", 3, at + 1, last, 0))
            if not gone:
                steps.append(("R", 2 + truncated, at + 1, then, 0))
                if initial == then or (initial == "s" and last == ""):
                    steps.append(("K", truncated, at + 1, initial, 0))
        for letter, cost, *place in steps:
            rest, letters = best(*place)
            ways.append((cost + rest, letter + letters))
        return min(ways, default=(10**6, ""))

    return best(0, "", 0)


def test_blocks_give_the_cheapest_edits():
    rng = random.Random(1)
    some = [[(rng.choice("suuaax"), rng.random() < .2, rng.random() < .2) for _ in range(rng.randint(1, 15))] for _ in range(3000)]
    kinds = [repair.GONE if gone else "suax".index(initial) + 4 * truncated for one in some for initial, truncated, gone in one]
    cost, edits = repair.cheapest(np.array(kinds), np.cumsum([0, *map(len, some[:-1])]))
    assert list(zip(cost.tolist(), edits, strict=True)) == [cheapest(tuple(one)) for one in some]


def test_faults_and_repaired_messages(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "assistant", "Hello!"), (1, 6, "user", "cut"),
        (2, None, "system", "Be kind."), (2, 3, "user", " \n"), (2, 4, "user", "Ok? "), (2, 4, "user", "Ok? "),
        (3, None, None, None), (None, 1, "tool", "Done."), (4, 1, "assistant", "Yes.")]
    chats = spark.createDataFrame([(*row, "kept", 5) for row in rows], SCHEMA).repartition(3)
    audits = repair.audited(chats)
    assert {row[0]: tuple(row[1:]) for row in audits.collect()} == {
        1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 1, 1, 0, 2, 8, "KDKDI"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 2, "IK")}
    got = sorted(map(tuple, repair.repaired(chats, audits).collect()), key=str)
    assert got == sorted([
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Ok? "), (2, 2, "assistant", ""),
        (4, 0, "user", ""), (4, 1, "assistant", "Yes.")], key=str)
    assert repair.audited(chats.limit(0)).count() == 0
