"""Find the cheapest edits that give each conversation a lawful order of roles.

Lawful is an optional system message, then user and assistant in turn. Keeping
a message costs nothing, a new role 2, deleting 3 and adding an empty message
2; a truncated message that stays costs 1 more. Blank and duplicate messages
must go.

The least costs from some point to the end form a vector with an entry per
state (what the last message was). Only few such vectors exist once their
smallest entry is taken off, so tables tell, for every vector and every
possible block of messages, the vector in front of the block. A conversation
is solved from its end, block by block, by lookup; then forward to the state
at the start of each block; and only then are all blocks expanded at once into
edits, where ties go to the letter that comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import spread

BLOCK = 4
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
# What a message can be: (state that keeping it leads to, cost of staying). None: no lawful role, or it must go.
MESSAGES = [(role, cost) for cost in (0, 1) for role in (SYSTEM, USER, ASSISTANT, None)] + [(None, None)]
OTHER = 3
GONE, PAD = len(MESSAGES) - 1, len(MESSAGES)
KINDS = PAD + 1
INSERT, DELETE, REROLE = 2, 3, 2
# What ends a conversation in each state: added messages, as a lawful one stops after an assistant.
CLOSING = ["", "II", "I", ""]
LAWFUL = [(SYSTEM - 1, USER - 1), (USER - 1, ASSISTANT - 1), (ASSISTANT - 1, USER - 1)]
ORDER = ["turn", "role", "digest"]
BLANK = r"^[ \x09-\x0D]*\z"
ENDED = r"[.!?][ \x09-\x0D]*\z"


def _with_inserts(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end if messages may be added first. Three passes reach every state."""
    for _ in range(3):
        costs = tuple(min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs))
    return costs


def _edits(state: int, kind: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """(letter, cost to the end, next state) of each way to deal with a message, but for adding one before it."""
    yield "D", DELETE + after[state], state
    role, stays = MESSAGES[kind]
    if stays is not None:
        if role == NEXT[state] or (role, state) == (SYSTEM, START):
            yield "K", stays + after[role], role
        yield "R", stays + REROLE + after[NEXT[state]], NEXT[state]


class Tables(NamedTuple):
    """Vectors by number; what lies before a message or a block of them; and the edits of single messages."""

    vectors: np.ndarray  # [vector, state] cost
    before: np.ndarray  # [vector, block] vector
    cost: np.ndarray  # [vector, block] what was taken off
    leave: np.ndarray  # [vector, block, state] state behind the block
    step: np.ndarray  # [vector, kind] vector before one message
    edit: np.ndarray  # [vector, kind, state] number of the text of edits
    goes: np.ndarray  # [vector, kind, state] state behind the message
    texts: list[bytes]


@cache
def tables() -> Tables:
    """All vectors that can occur are found from the end of a conversation, message by message."""
    end = tuple(INSERT * len(letters) for letters in CLOSING)
    vectors, texts = {end: 0}, {b"": 0}
    step, cost, edit, goes = [], [], [], []

    def choose(state: int, kind: int, after: tuple[int, ...], total: tuple[int, ...]) -> tuple[int, int]:
        """The least letters among the cheapest edits up to and with this message, and the state behind it."""
        letters = ""
        while not letters or letters[-1] == "I":
            ways = [*_edits(state, kind, after), ("I", INSERT + total[NEXT[state]], NEXT[state])]
            letter, _, state = min(way for way in ways if way[1] == total[state])
            letters += letter
        return texts.setdefault(letters.encode(), len(texts)), state

    for after in (queue := [end]):
        rows = [[], [], [], []]
        for kind in range(PAD):
            total = _with_inserts(tuple(min(way[1] for way in _edits(state, kind, after)) for state in range(4)))
            least = min(total)
            vector = tuple(x - least for x in total)
            if vector not in vectors:
                vectors[vector] = len(vectors)
                queue.append(vector)
            edits, states = zip(*(choose(state, kind, after, total) for state in range(4)), strict=True)
            for row, value in zip(rows, (vectors[vector], least, edits, states), strict=True):
                row.append(value)
        for row, value in zip(rows, (vectors[after], 0, [0] * 4, range(4)), strict=True):  # padding changes nothing
            row.append(value)
        for table, row in zip((step, cost, edit, goes), rows, strict=True):
            table.append(row)
    step, cost, edit, goes = map(np.array, (step, cost, edit, goes))

    blocks = np.array(list(product(range(KINDS), repeat=BLOCK))).T
    at = np.repeat(np.arange(len(vectors))[:, None], blocks.shape[1], axis=1)
    total, behind = np.zeros_like(at), []
    for kinds in blocks[::-1]:
        behind.append((at, kinds))
        total = total + cost[at, kinds]
        at = step[at, kinds]
    state = np.broadcast_to(np.arange(4), (*at.shape, 4))
    for vector, kinds in reversed(behind):
        state = goes[vector[..., None], kinds[:, None], state]
    return Tables(np.array(list(vectors)), at, total, state, step, edit, goes, list(texts))


def cheapest(kinds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The cost and the edits of each conversation; ``kinds`` are all their messages, ``starts`` where each begins."""
    known = tables()
    sizes = np.diff(np.append(starts, len(kinds)))
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    padded = np.full(int(blocks.sum()) * BLOCK, PAD)
    padded[np.arange(len(kinds)) + np.repeat(first * BLOCK - starts, sizes)] = kinds
    padded = padded.reshape(-1, BLOCK)
    code = padded @ KINDS ** np.arange(BLOCK)[::-1]

    order = np.argsort(-blocks, kind="stable")  # the longest first, so that those still running are a slice
    running = len(order) - np.searchsorted(np.sort(blocks), np.arange(1, int(blocks.max(initial=0)) + 1))
    vector, cost = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    right = np.zeros(len(code), np.int64)
    for back, many in enumerate(running):
        some = order[:many]
        at = first[some] + blocks[some] - 1 - back
        right[at] = vector[some]
        cost[some] += known.cost[vector[some], code[at]]
        vector[some] = known.before[vector[some], code[at]]
    cost += known.vectors[vector, START]

    state, entry = np.zeros(len(starts), np.int64), np.zeros(len(code), np.int64)
    for i, many in enumerate(running):
        some = order[:many]
        at = first[some] + i
        entry[at] = state[some]
        state[some] = known.leave[right[at], code[at], state[some]]

    behind = [right]
    for place in range(BLOCK - 1, 0, -1):
        behind.append(known.step[behind[-1], padded[:, place]])
    edits = np.zeros(padded.shape, np.int64)
    for place, vectors in enumerate(reversed(behind)):
        edits[:, place] = known.edit[vectors, padded[:, place], entry]
        entry = known.goes[vectors, padded[:, place], entry]
    letters = [known.texts[i] for i in edits.ravel().tolist()]
    ends = ((first + blocks) * BLOCK).tolist()
    return cost, [(b"".join(letters[a * BLOCK:b])).decode() + CLOSING[end]
                  for a, b, end in zip(first.tolist(), ends, state.tolist(), strict=True)]


def _messages(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The messages under fixed names, with a digest that stands for the text. Equal rows follow each other by ORDER."""
    text = F.coalesce(text_col, F.lit(""))
    return conversations.select(
        spread.whole_key(conv_col).alias("conv"), spread.whole_key(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames that end where a conversation does."""
    held = []
    for batch in filter(len, batches):
        conv = batch["conv"].to_numpy()
        last = int(np.searchsorted(conv, conv[-1]))
        if last or (held and held[-1]["conv"].iloc[-1] != conv[-1]):
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _audit(rows: pd.DataFrame) -> pd.DataFrame:
    """Judge whole conversations. Each row stands for ``times`` equal messages."""
    conv, turn, times = (rows[name].to_numpy() for name in ("conv", "turn", "times"))
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    numbered = turn != spread.NO_KEY
    fresh = numbered & np.append(True, (turn[1:] != turn[:-1]) | (conv[1:] != conv[:-1]))
    last = turn[np.append(first[1:], len(turn)) - 1]
    least = np.minimum.reduceat(np.where(numbered, turn, np.iinfo(np.int64).max), first)
    gaps = np.where(last == spread.NO_KEY, 0, last - least + 1 - np.add.reduceat(fresh, first, dtype=np.int64))

    edges = np.append(0, np.cumsum(times))
    repeated = np.ones(int(edges[-1]), bool)
    repeated[edges[:-1]] = False
    initial, blank, again, whole = (np.repeat(rows[name].to_numpy(), times) for name in ("initial", "blank", "again", "whole"))
    duplicate = ~blank & (again | repeated)
    truncated = ~blank & ~duplicate & ~whole
    starts = edges[first]
    illegal = np.append(False, ~np.isin(initial[:-1] * 4 + initial[1:], [a * 4 + b for a, b in LAWFUL]))
    illegal[starts] = False
    cost, audit = cheapest(np.where(blank | duplicate, GONE, initial + 4 * truncated), starts)
    counts = {name: np.add.reduceat(found, starts, dtype=np.int64) for name, found in (
        ("blank", blank), ("duplicate", duplicate), ("truncated", truncated), ("illegal", illegal))}
    return pd.DataFrame({"conv": conv[first], "gaps": gaps, **counts, "cost": cost, "audit": audit})


def audited(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
            text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation and the cheapest way to repair it: one row per id.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count messages by their first fault; ``illegal`` counts
    neighbours whose roles may not follow each other; ``audit`` has a letter
    per edit (Keep, Rerole, Delete, Insert) and ``cost`` is what they cost.
    Roles are told apart by their first letter.

    Messages are taken by turn, a null turn first; those of one turn in the
    order of role and text digest. Null roles and texts are empty; rows with a
    null id are one conversation. An empty table gives no rows. Other columns
    are ignored. A task holds a few bytes per message of a conversation, whose
    audit is as long, but no texts.
    """
    # Equal messages become one row with their number, so a message repeated without end is no hot group.
    rows = (_messages(conversations, conv_col, turn_col, role_col, text_col).groupBy("conv", *ORDER)
            .agg(F.count("*").alias("times"), F.first(F.col("text").rlike(BLANK)).alias("blank"),
                 F.first(F.col("text").rlike(ENDED)).alias("whole")))
    same = ["conv", "role", "digest"]
    said = (rows.groupBy(*same).agg(F.min("turn").alias("first"), F.count("*").alias("turns"))
            .where("turns > 1").drop("turns"))
    letter = F.substring("role", 1, 1)
    initial = F.when(letter == "s", SYSTEM - 1).when(letter == "u", USER - 1).when(letter == "a", ASSISTANT - 1).otherwise(OTHER)
    judged = rows.join(said, same, "left").select(
        "conv", *ORDER, "times", "blank", "whole", initial.alias("initial"),
        (F.col("turn") > F.coalesce("first", "turn")).alias("again"))
    found = judged.repartition("conv").sortWithinPartitions("conv", *ORDER).drop("role", "digest").mapInPandas(
        lambda batches: map(_audit, _whole(batches)),
        "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return found.withColumn("conv", spread.known("conv")).withColumnRenamed("conv", conv_col)


def repaired(conversations: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
             role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The messages of each conversation after its edits: (id, place from 0, role, text).

    ``audits`` is what :func:`audited` found. The messages of a conversation
    stand together and in order within one partition; they are streamed, so
    one conversation may hold any share of the text.
    """
    messages = _messages(conversations, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select(spread.whole_key(conv_col).alias("conv"), F.lit(spread.NO_KEY).alias("turn"), F.lit("").alias("role"),
                          F.lit(None).cast("binary").alias("digest"), F.lit("").alias("text"), "audit")
    spread.small_batches(conversations.sparkSession)
    found = (heads.unionByName(messages).repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *ORDER)
             .drop("digest", "turn").mapInPandas(_replay, "conv long, place long, role string, text string"))
    return found.withColumn("conv", spread.known("conv")).withColumnRenamed("conv", conv_col)


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each audit to the messages behind it."""
    conv, edits, at, place, before = None, "", 0, 0, ""
    for batch in batches:
        rows = []
        for own, role, text, audit in zip(batch["conv"], batch["role"], batch["text"], batch["audit"], strict=True):
            if audit is not None:
                conv, edits, at, place, before = own, audit, 0, 0, ""
            # Added messages come before the next one that was there, or at the end.
            while at < len(edits) and (edits[at] == "I" or audit is None):
                letter = edits[at]
                at += 1
                if letter != "D":
                    said = role if letter == "K" else "assistant" if before == "u" else "user"
                    rows.append((conv, place, said, "" if letter == "I" else text))
                    before = said[:1]
                    place += 1
                if letter != "I":
                    audit = ""
        yield pd.DataFrame(rows, columns=["conv", "place", "role", "text"])
