"""Shards of near-equal size from indivisible groups: best-fit decreasing.

Rows with equal texts form a group that is never split.  Groups enter, largest
first, the shard with the least room that still takes them, found in a balanced
tree of the shards by remaining capacity.  For a given number of shards the
capacity is the smallest that needs no more than these.

Groups of one size are interchangeable, so the packing works on how many groups
there are of each size.  Sizes from 2,048 on are rounded up to eleven
significant bits, which bounds the size classes at about 50,000 for any table
and keeps the shards within a thousandth of their target.  Only the counts by
class go to the driver; the groups take their places in parallel.

Nulls and odd rows: a null text counts as empty and has one byte.  A group larger
than a fair share gets a shard of its own.  Repeated rows are kept; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.tables import documents, numbered, saved

SHARDS = 16
EXACT_BITS = 11


class Room:
    """Shards ordered by remaining capacity: a treap with ``(room, shard)`` keys."""

    def __init__(self) -> None:
        self._root: list | None = None
        self._seed = 1

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            node[2], right = self._split(node[2], key)
            return node, right
        left, node[1] = self._split(node[1], key)
        return left, node

    def _join(self, a: list | None, b: list | None) -> list | None:
        if a is None or b is None:
            return a or b
        if a[3] > b[3]:
            a[2] = self._join(a[2], b)
            return a
        b[1] = self._join(a, b[1])
        return b

    def add(self, room: int, shard: int) -> None:
        self._seed = self._seed * 48271 % 2147483647
        left, right = self._split(self._root, (room, shard))
        self._root = self._join(self._join(left, [(room, shard), None, None, self._seed]), right)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the shard with the least room that is at least ``size``."""
        left, right = self._split(self._root, (size, -1))
        if right is None:
            self._root = left
            return None
        above, node = None, right
        while node[1] is not None:
            above, node = node, node[1]
        if above is None:
            right = node[2]
        else:
            above[1] = node[2]
        self._root = self._join(left, right)
        return node[0]


def best_fit(classes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int, int]], int]:
    """Pack ``(size, groups)`` classes, largest first, into shards of ``capacity``.

    Returns ``(size, shard, groups)`` and the number of shards.  Groups of one
    size are placed together: once the tightest shard has taken one, it stays
    the tightest until it is full.
    """
    room, placed, shards = Room(), [], 0
    for size, left in classes:
        while left:
            found = room.tightest(size)
            if found is None:
                found = (max(capacity, size), shards)
                shards += 1
            take = min(left, found[0] // size)
            placed.append((size, found[1], take))
            room.add(found[0] - take * size, found[1])
            left -= take
    return placed, shards


def even_fit(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Pack into ``shards`` shards of the smallest capacity that suffices."""
    left = sorted(classes, reverse=True)
    placed, used = [], 0
    total = sum(size * n for size, n in left)
    # Groups above a fair share of what is left fill a shard alone.
    while left and used < shards - 1 and left[0][0] * (shards - used) > total:
        size, n = left[0]
        placed.append((size, used, 1))
        used, total = used + 1, total - size
        left[0:1] = [(size, n - 1)] if n > 1 else []
    if not left:
        return placed
    low = -(-total // (shards - used))
    high = low + left[0][0]
    while low < high:
        middle = (low + high) // 2
        if best_fit(left, middle)[1] <= shards - used:
            high = middle
        else:
            low = middle + 1
    return placed + [(size, used + shard, n) for size, shard, n in best_fit(left, high)[0]]


def size_class(size: Column) -> Column:
    """``size`` rounded up to eleven significant bits."""
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size)) - (EXACT_BITS - 1), F.lit(0))).cast("long")
    return (F.ceil(size / unit) * unit).cast("long")


def assigned(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` to stored rows; rows with equal ``group`` stay together."""
    groups = saved(rows.groupBy(group).agg(F.sum(size).alias("_bytes"))
                   .select(group, size_class(F.col("_bytes")).alias("_class")), "groups")
    classes = [(r["_class"], r["count"]) for r in groups.groupBy("_class").count().collect()]
    ends: dict[int, list[tuple[int, int]]] = {}
    for own, shard, n in even_fit(classes, shards):
        done = ends.setdefault(own, [])
        done.append(((done[-1][0] if done else 0) + n, shard))
    plan = rows.sparkSession.createDataFrame(
        list(ends.items()), f"_class long, _ends array<struct<upto:long,shard:int>>")
    placed = numbered(groups, ["_class"], "_rank").join(F.broadcast(plan), "_class").select(
        group, F.filter("_ends", lambda x: F.col("_rank") < x["upto"])[0]["shard"].alias("shard"))
    return rows.join(placed, group)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its shard by bytes and its place there."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = saved(documents(spark, folder).select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        F.md5(content).alias("group")), "sizes")
    placed = saved(assigned(rows, "group", "size", SHARDS).select("doc_id", "size", "text_crc32", "shard"), "placed")
    return numbered(placed, ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
