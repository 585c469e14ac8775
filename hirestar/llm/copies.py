"""Leaves one document of each group of near copies, found by SuperMinHash.

A text's set holds its runs of five words, told apart by white space alone.  Two
texts are linked when their sets' Jaccard similarity is 0.85 or more.

1. Texts with equal sets become one node.  Every element of a set ranks the
   places of the signature in a random order of its own, and a place keeps the
   lowest rank it was given.  No element can give two places the same rank, so
   signatures vary less than with independent hashes; and once every place has a
   value below the next rank, later ranks can't change it and the rest is skipped.
2. Nodes that agree on a band of their signatures form a group.  The first node of
   a group is its pivot, and every other member is compared with it on whole sets.
   What a member differs in from the pivot is kept.
3. Links to pivots are joined up.  Only groups that are still in several parts are
   compared further, in blocks, on the members' differences: two sets differ where
   their differences from the same pivot differ.  This is exact, and differences of
   near copies are far smaller than their texts.
4. Linked nodes are joined up again; the smallest document id names a component.

A pair at exactly 0.85 shares no band with probability 7e-6, more similar ones far
more rarely.  A large family whose members resemble each other at just under 0.85
still takes a comparison of every two blocks, though never in one task.

Nulls and odd rows: a text without words has an empty set and is linked with
nothing; texts of under five words have one element, all their words.  Repeated rows
are copies.  A row without an id can link others but names no component; a group
without any id has a null one.  Very long texts are hashed in blocks.  An empty table
gives an empty result; other columns are carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.components import components
from hirestar.llm.near_duplicates import FAR, WordHashes, in_blocks, placed, similar
from hirestar.llm.tables import documents, saved
from hirestar.llm.words import utf8

# Similarity in hundredths, so that it can be compared in whole numbers.
THRESHOLD = 85
SHINGLE = 5
BANDS, ROWS = 20, 5
PLACES = BANDS * ROWS
ELEMENTS = 100_000
PART = 1000

_random = np.random.default_rng(13)
_WORD_PLACES = _random.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _random.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_hashes = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over the whole number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes) -> np.ndarray:
    """The set of a text's five-word runs as sorted 64-bit hashes."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    length = min(SHINGLE, len(words))
    out = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        out += own[k:k + len(out)] * _WORD_PLACES[k]
    return np.unique(mixed(out))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PLACES`` SuperMinHash values per set."""
    out = np.full((len(sets), PLACES), np.iinfo(np.uint64).max, np.uint64)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for at in range(0, len(elements), ELEMENTS):
        _lower(out, elements[at:at + ELEMENTS], owners[at:at + ELEMENTS])
    return out


def _lower(out: np.ndarray, elements: np.ndarray, owners: np.ndarray) -> None:
    """Enter elements into their owners' signatures, one rank at a time."""
    order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(elements), 1))
    for rank in range(PLACES):
        value = mixed(elements + np.uint64(rank * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        # The element's shuffle: swap a random place from the rest to this rank.
        chosen = rank + ((value >> np.uint64(40)) * np.uint64(PLACES - rank) >> np.uint64(24)).astype(np.int64)
        row = np.arange(len(elements))
        place = order[row, chosen]
        order[row, chosen] = order[:, rank]
        np.minimum.at(out.reshape(-1), owners * PLACES + place,
                      np.uint64(rank << 32) | (value & np.uint64(0xFFFFFFFF)))
        open_sets = out.max(axis=1) >= np.uint64((rank + 1) << 32)
        left = open_sets[owners]
        if not left.any():
            return
        if 2 * left.sum() < len(left):
            elements, owners, order = elements[left], owners[left], order[left]


def sketch(texts: pa.Array) -> pa.Array:
    """A text's node (its set's digest), the size of its set and its band keys."""
    sets = [shingle_set(t) for t in utf8(texts)]
    values = signatures(sets).reshape(-1, BANDS, ROWS)
    bands = mixed((values * _BAND).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    return pa.StructArray.from_arrays(
        [pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
         pa.array([len(s) for s in sets], pa.int64()),
         pa.array([b if len(s) else [] for b, s in zip(bands, sets, strict=True)], pa.list_(pa.int64()))],
        ["node", "n_shingles", "bands"])


def linked(sizes: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Whether sets of ``sizes`` elements together, ``differing`` in so many, are similar enough."""
    return 100 * (sizes - differing) >= THRESHOLD * (sizes + differing)


def compared(groups: DataFrame) -> DataFrame:
    """Compare members with their pivots on whole texts.

    ``groups`` has pivot, part, node, size (the number of other members) and text,
    where the pivot's own text stands in every part.  Returns pivot, node, whether they
    are linked, and ``difference``: the size of the node's set and the elements that only
    one of both sets has.  A single member needs no further comparison and has none."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = None, np.empty(0, np.uint64)
        for batch in batches:
            rows: tuple[list, list, list, list] = ([], [], [], [])
            for pivot, part, node, size, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = shingle_set(text)
                if (pivot, part) != key:
                    key, own = (pivot, part), values
                    continue
                difference = np.setxor1d(own, values, assume_unique=True)
                rows[0].append(pivot)
                rows[1].append(node)
                rows[2].append(bool(linked(len(own) + len(values), len(difference))))
                rows[3].append(np.append(np.uint64(len(values)), difference).tobytes() if size > 1 else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.binary()), pa.array(rows[1], pa.binary()), pa.array(rows[2], pa.bool_()),
                 pa.array(rows[3], pa.binary())], names=["pivot", "node", "linked", "difference"])

    return (groups.repartition("pivot", "part")
            .sortWithinPartitions("pivot", "part", F.col("node") != F.col("pivot"))
            .select("pivot", "part", "node", "size", "text")
            .mapInArrow(compare, "pivot binary, node binary, linked boolean, difference binary"))


def joined(rows: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node with a link, from stored rows
    with uid, text and ``sketch``."""
    nodes = saved(rows.where("sketch.node is not null").groupBy("sketch.node").agg(
        F.min(F.struct("uid", "sketch.bands")).alias("first")).select("node", "first.*"), "nodes")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    pivots = bands.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = saved(bands.join(pivots, "band").where("node != pivot").select("pivot", "node").distinct(), "members")

    sizes = members.groupBy("pivot").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / PART).cast("int")
    dealt = members.join(sizes, "pivot").select(
        "pivot", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"), "node", "size")
    heads = sizes.select(
        "pivot", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("pivot").alias("node"), "size")
    texts = nodes.select("node", "uid").join(rows.select("uid", F.col("text").cast("binary").alias("text")), "uid")
    stars = saved(compared(dealt.unionByName(heads).join(texts, "node")), "stars")

    links = stars.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    near = components(links)
    found = (stars.where("difference is not null").select("pivot", "node", "difference").join(near, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    apart = found.groupBy("pivot").agg((F.min("component") != F.max("component")).alias("apart")).where("apart")
    left = saved(found.join(apart, "pivot").select(
        "pivot", "node", "difference", F.lit(1).alias("copies"), F.lit(FAR).alias("level")), "apart")
    more = in_blocks(placed(left, "pivot"), "pivot", "difference", partial(similar, linked=linked)).where(
        "a != b").select("a", "b")
    return components(links.union(more))


def grouped(docs: DataFrame) -> DataFrame:
    """``docs``, which have doc_id and text, with n_shingles, ``component_id`` (the
    smallest id that links lead to) and ``kept``, true for the document of that id."""
    sketches = F.arrow_udf(sketch, "node binary, n_shingles long, bands array<long>").asNondeterministic()
    others = [c for c in docs.columns if c not in ("text", "n_shingles", "component_id", "kept")]
    rows = saved(docs.select(F.monotonically_increasing_id().alias("uid"), F.struct(*others).alias("row"), "text")
                 .withColumn("sketch", sketches("text")), "sketches")
    found = rows.select("row", "text", "sketch.node", "sketch.n_shingles")
    classes = joined(rows)
    nodes = found.where("node is not null").groupBy("node").agg(F.min("row.doc_id").alias("least")).join(
        classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = saved(nodes, "classes")
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = found.where("node is not null").join(nodes.join(least, "component").select("node", "component_id"), "node")
    alone = found.where("node is null").withColumn("component_id", F.col("row.doc_id"))
    return named.unionByName(alone).select(
        *(F.col(f"row.`{c}`") for c in others), "text", "n_shingles", "component_id", F.col("row.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near copies, and whether it is the one kept."""
    return grouped(documents(spark, folder).select("doc_id", "text")).drop("text")
