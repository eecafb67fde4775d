"""Pack groups of documents that must stay together into shards of a fixed capacity.

Groups are sorted by size and each enters the shard with the least room that
still holds it; the rooms stand in a balanced tree.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import spread

LARGE = 1000
BUNDLES = 4096


class Rooms:
    """A balanced search tree (a treap) of (room, shard) pairs."""

    def __init__(self):
        self.root, self.chance = None, random.Random(1)

    def _split(self, node, key):
        """The pairs below ``key`` and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._join(self._join(low, [(room, shard), self.chance.random(), None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        found = high
        while found is not None and found[2] is not None:
            found = found[2]
        if found is not None:
            _, high = self._split(high, (found[0][0], found[0][1] + 1))
        self.root = self._join(low, high)
        return found and found[0]


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The shard of each item, and how many shards there are. A larger item than ``capacity`` has one of its own."""
    rooms, shard_of, shards = Rooms(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, shard = rooms.take(sizes[item]) or (max(capacity, sizes[item]), shards)
        shards = max(shards, shard + 1)
        shard_of[item] = shard
        rooms.add(room - sizes[item], shard)
    return shard_of, shards


def _least(sizes: list[int], shards: int) -> tuple[list[int], int]:
    """Best fit for nearly the least capacity that needs no more than ``shards``."""
    low, high = max([-(-sum(sizes) // shards), *sizes]), sum(sizes)
    found = best_fit(sizes, low)
    if found[1] <= shards:
        return found
    found = best_fit(sizes, high)
    step = max(1, low // 20_000)
    while high - low > step:
        middle = (low + high) // 2
        tried = best_fit(sizes, middle)
        if tried[1] <= shards:
            high, found = middle, tried
        else:
            low = middle
    return found


def even(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, so that ``shards`` shards are as even as the items allow.

    An item above the even share has a shard of its own, and the others share
    what is left evenly. If they would leave a shard empty, the fullest one is
    settled and the rest is packed anew.
    """
    shard_of, total = [0] * len(sizes), sum(sizes)
    left = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    while left:
        settled = {left[0]}
        if sizes[left[0]] * shards <= total:
            found, needed = _least([sizes[i] for i in left], shards)
            if needed == shards:
                for i, shard in zip(left, found, strict=True):
                    shard_of[i] = shard
                break
            filled = [0] * needed
            for i, shard in zip(left, found, strict=True):
                filled[shard] += sizes[i]
            fullest = filled.index(max(filled))
            settled = {i for i, shard in zip(left, found, strict=True) if shard == fullest}
        shards -= 1
        for i in settled:
            shard_of[i] = shards
            total -= sizes[i]
        left = [i for i in left if i not in settled]
    return shard_of


def assign(docs: DataFrame, shards: int | None = None, capacity: int | None = None, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot): equal texts share a shard, which is filled by bytes.

    Give ``shards`` for that many shards of near equal bytes, or ``capacity``
    for as few as possible of at most so many bytes. A document counts its
    UTF-8 bytes and one more; a null text is empty. ``slot`` numbers a shard's
    documents without gaps from 0. A group larger than a shard fills one alone.

    Groups of at least a thousandth of a shard are placed one by one: there
    are at most a thousand a shard. Smaller ones are bundled by hash first, so
    the driver sees a bounded number of items. Texts themselves are not moved.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = session.stage(docs.select(
        spread.whole_key(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("group")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = -(-total // shards) if shards else capacity
    bundles = max(BUNDLES, 4 * total // max(1, share))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("int")
    large = groups.where(F.col("size") * LARGE >= share).collect()
    small = (groups.where(F.col("size") * LARGE < share).groupBy(bundle.alias("bundle"))
             .agg(F.sum("size").alias("size")).collect())
    items = sorted([(r["size"], r["group"]) for r in large], reverse=True) + sorted((r["size"], r["bundle"]) for r in small)
    sizes = [size for size, _ in items]
    placed = even(sizes, shards) if shards else best_fit(sizes, capacity)[0]
    of_bundle = [0] * bundles
    for (_, name), shard in zip(items[len(large):], placed[len(large):], strict=True):
        of_bundle[name] = shard
    spark = docs.sparkSession
    alone = spark.createDataFrame([(name, shard) for (_, name), shard in zip(items, placed[:len(large)], strict=False)],
                                  "group string, alone int")
    found = rows.join(F.broadcast(alone), "group", "left").withColumn(
        "shard", F.coalesce("alone", F.get(F.lit(of_bundle), bundle)).cast("int"))
    return spread.numbered(found, "shard", ["id", "group"], "slot").select(
        spread.known("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
