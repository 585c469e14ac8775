"""Token sequences in training order, as binary shards with a fixed stride.

Documents are tokenised, each ended by the end-of-text token, joined and cut into
sequences of equal length.  Every partition owns a range of numbers, wide enough for
its text whatever the tokenizer makes of it, and numbers its sequences from the start
of that range.  A keyed Feistel permutation of all these numbers gives each sequence
its place in the training order: a block cipher on the next even number of bits,
applied again whenever it leaves the range (cycle-walking).  Equal ranges of places
are the shards, and a sequence's global slot is its rank: 0 to N - 1 without a gap.

A shard holds its sequences in order, each with the same number of bytes.  The
manifest names every shard's first slot, so a reader continues anywhere with one seek.

Nulls and odd rows: a null or empty text is the end-of-text token alone.  Repeated
rows are written as often as they occur.  The last sequence of a partition is
filled up with end-of-text tokens.  An empty table gives no shards and an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestar.llm.storage import committed, located
from hirestar.llm.tables import documents
from hirestar.llm.tokens import WordEncoder, tokenizer_path, vocabulary_file, word_encoder
from hirestar.session import new_run_dir

LENGTH = 1024
SHARD_TEXT_BYTES = 32 << 20
END_OF_TEXT = 49_407
KEY = 20_240_229
ROUNDS = 6


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slots(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. total - 1 sends each index."""
    half = np.uint64(max(1, -(-(total - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def sequences(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, length: int,
              end: int) -> Iterator[tuple[list[int | None], bytes]]:
    """Fixed-length sequences of a partition's documents, and whose ids they hold."""
    size, last = 2 * length, end.to_bytes(2, "little")
    held, owners = bytearray(), []
    for batch in batches:
        for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            ids = np.frombuffer(encoder.encode(text.as_py() or ""), "<u4")
            own = memoryview(ids.astype("<u2").tobytes() + last)
            while len(own):
                take = size - len(held)
                held += own[:take]
                own = own[take:]
                owners.append(doc.as_py())
                if len(held) == size:
                    yield owners, bytes(held)
                    held, owners = bytearray(), []
    if held:
        yield owners, bytes(held) + last * ((size - len(held)) // 2)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, length: int = LENGTH,
                 shard_text_bytes: int = SHARD_TEXT_BYTES, end: int = END_OF_TEXT,
                 key: int = KEY) -> tuple[DataFrame, DataFrame]:
    """Write ``doc_id`` and ``text`` as shards under ``folder``.

    The vocabulary must have at most 65,536 ids.  Returns the index, with a row
    per sequence, and the manifest, with a row per shard.
    """
    spark = docs.sparkSession
    shared = vocabulary_file(spark, tokenizer)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = (rows.groupBy(F.spark_partition_id().alias("part")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).alias("bytes"), F.count("*").alias("n"))
        .orderBy("part").collect())
    ranges, total = {}, 0
    for part, size, n in sizes:
        # Lower-casing and normal forms at most triple a text's bytes, and a token has one or more.
        room = -(-(3 * size + n) // length)
        ranges[part] = (total, room)
        total += room
    shards = max(1, -(-sum(r["bytes"] for r in sizes) // shard_text_bytes))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, room = ranges.get(TaskContext.get().partitionId(), (0, 0))
        done, owners, payloads = 0, [], []

        def batch() -> pa.RecordBatch:
            if done > room:
                raise RuntimeError("a partition has more text than was measured")
            places = slots(first + np.arange(done - len(owners), done), total, key)
            return pa.RecordBatch.from_arrays(
                [pa.array(places * shards // total, pa.int32()), pa.array(places), pa.array(owners, pa.list_(pa.int64())),
                 pa.array(payloads, pa.binary())], names=["shard", "place", "doc_ids", "ids"])

        for own, ids in sequences(batches, word_encoder(shared.value), length, end):
            owners.append(own)
            payloads.append(ids)
            done += 1
            if len(owners) == 2000:
                yield batch()
                owners, payloads = [], []
        if owners:
            yield batch()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out, path, temporary, position = None, None, "", "", 0
        for batch in batches:
            written = []
            for own, ids in zip(batch.column("shard").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own != shard:
                    if out:
                        out.close()
                    shard, position = own, 0
                    path = f"{folder}/shard-{shard:07d}.bin"
                    temporary = f"{folder}/.shard-{shard:07d}.{uuid.uuid4().hex}"
                    system, name = located(temporary)
                    out = system.open_output_stream(name, compression=None)
                out.write(ids)
                written.append((position, zlib.crc32(ids), temporary, path))
                position += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("doc_ids"), *(pa.array(c) for c in zip(*written, strict=True))],
                names=["shard", "doc_ids", "position", "ids_crc32", "temporary", "path"])
        if out:
            out.close()

    located(folder)[0].create_dir(located(folder)[1])
    placed = (rows.mapInArrow(place, "shard int, place long, doc_ids array<long>, ids binary")
              .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "place"))
    schema = "shard int, doc_ids array<long>, position long, ids_crc32 long, temporary string, path string"
    placed.mapInArrow(write, schema).write.parquet(f"{folder}/_index")
    index = spark.read.schema(schema).parquet(f"{folder}/_index")
    # One row per shard file.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    manifest = committed(index.groupBy("shard", "temporary", "path").agg(F.count("*").alias("sequences")).withColumn(
        "first_slot", F.coalesce(F.sum("sequences").over(before), F.lit(0))), folder)
    return index.drop("temporary", "path"), manifest


def read_shard(path: str, length: int = LENGTH, start: int = 0) -> Iterator[bytes]:
    """The sequences of a shard from position ``start`` on."""
    system, own = located(path)
    with system.open_input_file(own) as f:
        f.seek(start * 2 * length)
        while ids := f.read(2 * length):
            yield ids


def read_shards(manifest: DataFrame, length: int = LENGTH) -> DataFrame:
    """All sequences of a manifest: ``slot`` and ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first_slot").to_pylist(), strict=True):
                held: list[bytes] = []
                for ids in read_shard(path, length):
                    held.append(ids)
                    if len(held) == 2000:
                        yield _numbered(first, held)
                        first, held = first + len(held), []
                if held:
                    yield _numbered(first, held)

    files = 4 * manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.select("path", "first_slot").repartition(files).mapInArrow(read, "slot long, ids binary")


def _numbered(first: int, held: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(range(first, first + len(held)), pa.int64()), pa.array(held, pa.binary())],
                                      names=["slot", "ids"])


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in training order and read the shards back: one row
    per sequence with its slot, its shard and place there, and its documents."""
    index, manifest = write_shards(documents(spark, folder), new_run_dir(spark, "token-shards"),
                                   tokenizer_path("word_bpe_49k.json"))
    found = read_shards(manifest).select("slot", F.crc32("ids").alias("ids_crc32"))
    known = index.join(manifest.select("shard", "first_slot"), "shard").select(
        (F.col("first_slot") + F.col("position")).alias("slot"), "shard", "position", "doc_ids")
    return found.join(known, "slot").select("slot", "shard", "position", "doc_ids", "ids_crc32")
