"""Packing of tokenised documents into training windows of near-equal length.

Documents are cut into full windows and a rest; the rests are cut into pieces
and spread over windows by multiway differencing.  Each piece starts as a
partition of its own, with the piece in one window and nothing in the others.
The two partitions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other, until one is left.  Should
its fullest window exceed the capacity, the same is done with one window more.

Tasks pack their own documents block by block, so nothing is shuffled and no
task holds more than one block.  A block is at most ``BLOCK_WINDOWS`` windows of
rests; only the last window of a partition can be much shorter than the others.

Nulls and odd rows: a null or empty text is the end-of-text token alone.
Repeated rows are packed as often as they occur, an empty table gives an empty
result, and texts of any length are packed whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.tables import documents
from hirestar.llm.tokens import tokenizer_path, vocabulary_file, word_encoder

CAPACITY = 2048
PIECE = 384
BLOCK_WINDOWS = 128
END_OF_TEXT = 1
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def differenced(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` by multiway differencing; returns the
    item numbers of each window.

    A partition is kept as its windows that hold something, fullest first, as
    (sum, items); the others are empty.  Sums are taken relative to nothing,
    so the imbalance is the fullest less the emptiest window.
    """
    heap = [(-size, i, [(size, (i, None, None))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        free = windows - len(a)
        joined = a + b[:free]
        for k, (size, items) in enumerate(b[free:]):
            # The next fullest of b meets the emptiest of a not yet used.
            other, own = a[len(a) - 1 - k]
            joined[len(a) - 1 - k] = (other + size, (None, own, items))
        joined.sort(key=lambda w: -w[0])
        count += 1
        least = joined[-1][0] if len(joined) == windows else 0
        heapq.heappush(heap, (least - joined[0][0], count, joined))
    return [_members(items) for _, items in heap[0][2]] if heap else []


def _members(tree) -> list[int]:
    out, left = [], [tree]
    while left:
        item, a, b = left.pop()
        if a is None:
            out.append(item)
        else:
            left += (b, a)
    return out


def balanced(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows within ``capacity``, as few as differencing allows."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        packed = differenced(sizes, windows)
        if all(sum(sizes[i] for i in own) <= capacity for own in packed):
            return packed
        windows += 1


def cut(length: int, size: int) -> list[int]:
    """Near-equal lengths of at most ``size`` that add up to ``length``."""
    n = -(-length // size)
    return [length // n + (i < length % n) for i in range(n)]


def packed(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows of ``doc_id`` and ``ids`` (little-endian 32-bit token ids):
    one row per piece with its place in a sequence."""
    return tokens.select("doc_id", "ids").mapInArrow(
        lambda batches: _packed(((d, i) for b in batches for d, i in zip(
            b.column("doc_id").to_pylist(), b.column("ids").to_pylist(), strict=True)), capacity), PIECES)


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Tokenise and pack ``doc_id`` and ``text`` in one pass."""
    shared = vocabulary_file(docs.sparkSession, tokenizer)
    last = end.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)

        def rows() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                    yield doc.as_py(), encoder.encode(text.as_py() or "") + last

        yield from _packed(rows(), capacity)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def _packed(rows: Iterator[tuple[int, bytes]], capacity: int) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 40
    rests: list[tuple[int, int, int, bytes, int]] = []
    out: list[tuple] = []
    waiting = 0

    def settle() -> None:
        nonlocal sequence
        for window in balanced([r[2] for r in rests], capacity):
            offset = 0
            for doc, start, length, ids, total in (rests[i] for i in window):
                out.append((doc, start, length, ids, total, sequence, offset))
                offset += length
            sequence += 1
        rests.clear()

    for doc, ids in rows:
        total, start = len(ids) // 4, 0
        while total - start >= capacity:
            out.append((doc, start, capacity, ids[4 * start:4 * (start + capacity)], total, sequence, 0))
            sequence += 1
            start += capacity
        for length in cut(total - start, PIECE):
            rests.append((doc, start, length, ids[4 * start:4 * (start + length)], total))
            start += length
            waiting += length
        if waiting >= BLOCK_WINDOWS * capacity:
            settle()
            waiting = 0
        if len(out) >= 5000:
            yield _batch(out)
            out.clear()
    settle()
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per packed piece: what it holds and where it lies."""
    pieces = pack_texts(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
