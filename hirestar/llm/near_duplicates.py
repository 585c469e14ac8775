"""Near-duplicate documents: a similarity join on sets of five-word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets is 0.8
or more.  The steps:

1. Texts with the same shingles are copies and become one node.
2. Nodes that agree on a band of MinHash values are candidates; the first of them is
   the band's pivot.  Values are compared a few at a time, and a pair is dropped as
   soon as the posterior probability that it reaches the threshold falls below
   ``TOLERANCE``.  Nodes that keep their pair with the pivot are one group; only the
   others are compared with the rest.
3. Inside a group every pair is settled exactly.  All texts are compared with the
   group's first one on their whole shingle sets.  Jaccard distance obeys the triangle
   inequality, so two texts close enough to the first are linked without a look at
   them.  The rest is compared by what it differs in from the first text, which tells
   the same as whole texts and is far smaller for near copies.

Groups of any size are compared in blocks of two parts of about ``PART`` nodes.  A
task holds one block and returns a row per node, never the pairs.  Nodes near their
pivot take no part in blocks with each other, so a family of edits of one text costs
work in proportion to its size; one whose members are all nearly 0.2 apart still takes
a comparison of every two parts.
A pair at exactly the threshold is missed with probability 7.7e-5 (7.3e-5 by the
bands, 0.4e-5 by the comparison in step 2), more similar ones far more rarely.

Nulls and odd rows: a text without words is never linked and is a class of its
own; texts of under five words have one shingle, all their words.  Repeated rows
are copies.  A row without an id can be in a class but doesn't name it.  An
empty table gives an empty result; other columns are carried along untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.components import components
from hirestar.llm.tables import documents, saved
from hirestar.llm.words import utf8, words

THRESHOLD = 0.8
SHINGLE = 5
BANDS, ROWS = 24, 5
STEP = 24
TOLERANCE = 1e-6
PART = 256
TEXTS = 1000
# Distances in fiftieths; sets up to ten fiftieths apart are linked.
LEVELS = 50
NEAR = round(LEVELS * (1 - THRESHOLD))
FAR = NEAR + 1
CACHED_WORDS = 500_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_PLACES = _random.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _random.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the frequent ones."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


_hashes = WordHashes()


def shingles(text: bytes) -> np.ndarray:
    """The set of five-word shingles of a text as sorted 64-bit hashes."""
    own = words(text)
    h = np.fromiter(map(_hashes.__getitem__, own), np.uint64, len(own))
    n = max(len(own) - SHINGLE, 0) + 1 if own else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(own))):
        out += h[k:k + n] * _PLACES[k]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> np.uint64(32)))


def minhash(values: np.ndarray) -> np.ndarray:
    low = (values >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(out, (low[at:at + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=out)
    return out


def sketch(texts: pa.Array) -> pa.Array:
    """A text's node (its shingle set's digest), band keys and 8-bit MinHash values."""
    nodes, bands, signatures = [], [], []
    for text in utf8(texts):
        values = shingles(text)
        if not len(values):
            nodes.append(None)
            bands.append([])
            signatures.append(None)
            continue
        hashes = minhash(values)
        nodes.append(blake2b(values.tobytes(), digest_size=16).digest())
        bands.append((hashes.reshape(BANDS, ROWS) * _BAND).sum(axis=1, dtype=np.uint64).view(np.int64))
        signatures.append(hashes.astype(np.uint8).tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
        ["node", "bands", "signature"])


def fewest_matches(seen: int) -> int:
    """Least number of equal values among ``seen`` with which a pair may still
    reach the threshold, from a uniform prior on its similarity.

    After m of n matches, the posterior is Beta(m + 1, n - m + 1); its upper
    tail from t on is the chance of at most m successes in n + 1 draws at t.
    """
    below = 0.0
    for m in range(seen + 1):
        below += comb(seen + 1, m) * THRESHOLD**m * (1 - THRESHOLD) ** (seen + 1 - m)
        if below >= TOLERANCE:
            return m
    return seen


def surviving(values: np.ndarray, others: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of row ``a`` of values and row ``b`` of others that survive the incremental comparison."""
    matches = np.zeros(len(a), np.int32)
    for at in range(0, values.shape[1], STEP):
        matches += (values[a, at:at + STEP] == others[b, at:at + STEP]).sum(axis=1)
        left = matches >= fewest_matches(min(at + STEP, values.shape[1]))
        a, b, matches = a[left], b[left], matches[left]
    return a, b


def stacked(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, BANDS * ROWS)


def likely_links(signatures: list[bytes]) -> np.ndarray:
    """Matrix of the pairs that survive the incremental comparison."""
    values = stacked(signatures)
    a, b = surviving(values, values, *np.triu_indices(len(values), 1))
    out = np.zeros((len(values),) * 2, bool)
    out[a, b] = out[b, a] = True
    return out


def likely(signatures: pa.Array, pivots: pa.Array) -> pa.Array:
    """Whether signatures survive the comparison with their pivots'."""
    rows = np.arange(len(signatures))
    out = np.zeros(len(rows), bool)
    out[surviving(stacked(signatures.to_pylist()), stacked(pivots.to_pylist()), rows, rows)[0]] = True
    return pa.array(out)


def linked(sizes: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Whether sets of ``sizes`` elements together, ``differing`` in so many, are similar enough."""
    return LEVELS * differing <= NEAR * (sizes + differing) // 2


def similar(differences: list[bytes], linked: Callable[[np.ndarray, np.ndarray], np.ndarray] = linked) -> np.ndarray:
    """Matrix of linked sets, from their sizes and differences from one pivot."""
    values = [np.frombuffer(d, np.uint64) for d in differences]
    sizes = np.array([v[0] for v in values], np.int64)
    lengths = np.array([len(v) - 1 for v in values])
    _, ids = np.unique(np.concatenate([v[1:] for v in values]), return_inverse=True)
    owners, starts = np.repeat(np.arange(len(values)), lengths), np.append(0, np.cumsum(lengths))
    out = np.zeros((len(values),) * 2, bool)
    own = np.zeros(len(ids), bool)
    for i in range(len(values)):
        mine = ids[starts[i]:starts[i + 1]]
        own[mine] = True
        common = np.bincount(owners[own[ids]], minlength=len(values))
        own[mine] = False
        out[i] = linked(sizes[i] + sizes, lengths[i] + lengths - 2 * common)
    np.fill_diagonal(out, False)
    return out


def smallest_reached(links: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row it is connected with."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label, len(links)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def placed(members: DataFrame, key: str) -> DataFrame:
    """Order the stored ``members`` of each group by ``level``, their distance from its pivot.

    Two nodes whose levels sum to ``NEAR`` or less are settled: they are linked.  Adds
    ``part``; ``first``, the first part with nodes that the node is not settled with,
    and ``parts``, one past the last; and ``known``, the ``copies`` it is settled with.
    """
    levels = members.groupBy(key, "level").agg(F.count("*").alias("n"), F.sum("copies").alias("held"))
    tables = levels.groupBy(key).agg(F.collect_list(F.struct("level", "n", "held")).alias("levels"))

    def upto(level: Column, field: str) -> Column:
        return F.aggregate(F.filter("levels", lambda x: x["level"] <= level), F.lit(0).cast("long"),
                           lambda total, x: total + x[field])

    settled = NEAR - F.col("level")
    places = levels.join(tables, key).select(
        key, "level", "n", upto(F.col("level") - 1, "n").alias("before"), upto(settled, "n").alias("settled"),
        upto(F.lit(FAR), "n").alias("size"), upto(settled, "held").alias("known"))
    at = F.col("before") + F.pmod(F.xxhash64("node"), F.col("n"))
    return members.join(places, [key, "level"]).select(
        *members.columns, F.floor(at / PART).cast("int").alias("part"),
        F.when(F.col("settled") < F.col("size"), F.floor(F.col("settled") / PART).cast("int")).alias("first"),
        F.ceil(F.col("size") / PART).cast("int").alias("parts"),
        (F.col("known") - F.when(2 * F.col("level") <= NEAR, F.col("copies")).otherwise(0)).alias("known"))


def in_blocks(members: DataFrame, key: str, payload: str, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Compare the ``placed`` nodes that share a ``key``, and are not settled, by their ``payload``.

    Returns a row per node and block: ``a`` the node, ``b`` the one that names
    its part of the block, and ``links``, how many rows of ``copies`` it is
    linked with there, settled ones left out.
    """
    dealt = (members.where("first is not null")
             .withColumn("other", F.explode(F.sequence("first", F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .select(key, "low", "high", "part", "node", payload, "copies", "level"))
    block = [key, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out: tuple[list, list, list] = ([], [], [])
        for (_, low, high), own in groupby(rows, key=lambda r: r[:3]):
            own = list(own)
            if len(own) > 1:
                links = linked([r[5] for r in own])
                part, level = np.array([r[3] for r in own]), np.array([r[7] for r in own])
                # Pairs inside one part are counted in that part's own block.
                counted = links & ((part[:, None] != part) | (low == high)) & (level[:, None] + level > NEAR)
                first = smallest_reached(links)
                out[0].extend(r[4] for r in own)
                out[1].extend(own[i][4] for i in first)
                out[2].extend((counted @ np.array([r[6] for r in own])).tolist())
            if len(out[0]) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.binary()), pa.array(out[1], pa.binary()),
                                                  pa.array(out[2], pa.int64())], names=["a", "b", "links"])
                out = ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.binary()), pa.array(out[1], pa.binary()),
                                          pa.array(out[2], pa.int64())], names=["a", "b", "links"])

    return (dealt.repartition(*block).sortWithinPartitions(*block)
            .mapInArrow(compare, "a binary, b binary, links long"))


def candidates(nodes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes with a likely link, from stored nodes
    with their bands and signature."""
    bands = nodes.select("node", F.posexplode("bands").alias("number", "value")).select(
        "node", F.xxhash64("number", "value").alias("band"))
    pivots = bands.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = saved(bands.join(pivots, "band").select("pivot", "node").distinct(), "members")
    near = F.arrow_udf(likely, "boolean")("signature", "pivot_signature")
    compared = saved(
        members.join(nodes.select("node", "signature"), "node")
        .join(nodes.select(F.col("node").alias("pivot"), F.col("signature").alias("pivot_signature")), "pivot")
        .select("pivot", "node", "signature", F.lit(1).alias("copies"),
                F.when(near, NEAR // 2).otherwise(FAR).alias("level")), "compared")
    stars = compared.where(F.col("level") < FAR).select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    others = in_blocks(placed(compared, "pivot"), "pivot", "signature", likely_links).select("a", "b")
    return components(stars.union(others))


def from_first(groups: DataFrame) -> DataFrame:
    """Compare the texts of each group with the one that names it, its ``component``.

    ``groups`` has component, part, node, size (of the group), copies and text, where the
    first text stands in every part.  Returns component, node, copies, ``level`` (the
    distance from the first text in fiftieths, rounded up, at most ``FAR``) and
    ``difference``: the size of the node's set and the shingles that only one of both
    sets has.  It is null where nothing is left to compare.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = None, np.empty(0, np.uint64)
        for batch in batches:
            out: tuple[list, list, list, list, list] = ([], [], [], [], [])
            for component, part, node, size, copies, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = shingles(text)
                if (component, part) != key:
                    key, own = (component, part), values
                    if part:
                        continue
                difference = np.setxor1d(own, values, assume_unique=True)
                union = (len(own) + len(values) + len(difference)) // 2
                out[0].append(component)
                out[1].append(node)
                out[2].append(copies)
                out[3].append(min(-(-len(difference) * LEVELS // union), FAR))
                out[4].append(np.append(np.uint64(len(values)), difference).tobytes()
                              if size > 2 and node != component else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.binary()), pa.array(out[1], pa.binary()), pa.array(out[2], pa.int64()),
                 pa.array(out[3], pa.int32()), pa.array(out[4], pa.binary())],
                names=["component", "node", "copies", "level", "difference"])

    return (groups.repartition("component", "part")
            .sortWithinPartitions("component", "part", F.col("node") != F.col("component"))
            .select("component", "part", "node", "size", "copies", "text")
            .mapInArrow(compare, "component binary, node binary, copies long, level int, difference binary"))


def joined(rows: DataFrame, text: str) -> DataFrame:
    """Classes and links of stored ``rows`` from ``sketched``, with their text column.

    Returns per node with a link: ``node``, ``component`` and ``links``, the
    number of documents with a different text it is linked with.
    """
    nodes = saved(rows.where("sketch.node is not null")
                  .groupBy("sketch.node").agg(F.first("sketch.bands").alias("bands"),
                                              F.first("sketch.signature").alias("signature"),
                                              F.min("uid").alias("uid"), F.count("*").alias("copies")), "nodes")
    groups = candidates(nodes)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / TEXTS).cast("int")
    others = groups.where("node != component").join(sizes, "component").select(
        "component", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"), "node", "size")
    firsts = sizes.select("component", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                          F.col("component").alias("node"), "size")
    texts = (others.unionByName(firsts).join(nodes.select("node", "uid", "copies"), "node")
             .join(rows.select("uid", F.col(text).cast("binary").alias("text")), "uid"))
    settled = placed(saved(from_first(texts), "settled"), "component")

    known = settled.where("known > 0").select(
        F.col("node").alias("a"), F.col("component").alias("b"), F.col("known").alias("links"))
    compared = in_blocks(settled.where("difference is not null"), "component", "difference", similar)
    verified = saved(known.unionByName(compared), "verified")
    classes = components(verified.select("a", "b"))
    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    return classes.join(links, "node")


def sketched(docs: DataFrame, text: str) -> DataFrame:
    """Store rows with a number of their own (``uid``) and their text's ``sketch``."""
    sketches = F.arrow_udf(sketch, "node binary, bands array<long>, signature binary").asNondeterministic()
    return saved(docs.withColumn("uid", F.monotonically_increasing_id())
                 .withColumn("sketch", sketches(text)), "sketches")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each class of near-duplicates: the
    one with the smallest id."""
    rows = sketched(docs.select(F.struct(*docs.columns).alias("row")), "row.text")
    classes = joined(rows, "row.text").select("node", "component")
    own = (rows.where("sketch.node is not null").select("uid", "row.doc_id", F.col("sketch.node").alias("node"))
           .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    first = own.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "uid")).alias("first")).select("first.uid")
    others = own.select("uid").join(first, "uid", "left_anti")
    return rows.select("uid", "row").join(others, "uid", "left_anti").select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its class, named by the smallest id in it, how
    many documents the class has, and how many the document is linked with."""
    rows = sketched(documents(spark, folder).select("doc_id", "text"), "text")
    own = rows.select("doc_id", F.col("sketch.node").alias("node"))
    nodes = own.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    linked = saved(nodes.join(joined(rows, "text"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "linked")
    classes = linked.groupBy("component").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size"))
    found = linked.join(classes, "component").select(
        "node", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return own.join(found, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
