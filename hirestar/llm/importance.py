"""Draws documents that resemble a target text collection, by importance resampling.

Words and pairs of neighbouring words are hashed into buckets.  A bucket gains
weight where the target uses it more than the corpus does; a document's weight
is the mean gain of its features.  Gumbel noise of the document's id is added,
so that the highest scores are a weighted draw without replacement, the same
one in every run.

A batch's texts are joined with a sentinel between them and one regular
expression pass finds all their words.  Looking word positions up among the
texts' ends tells whose they are, which masks the pairs that would span two
texts before buckets are counted.  Words are taken in blocks, so very long texts
need no more memory than short ones.

Nulls and odd rows: a null or empty text has no features and weight 0.  Equal
scores are ordered by id; a missing id counts as the empty text in the noise and
comes first among equals.  Repeated rows are drawn one by one.  An empty corpus
gives an empty result, and an empty target only favours what is rare.  Columns
named like the added ones are replaced; all others are carried along.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestar.llm.tables import documents, saved
from hirestar.llm.words import utf8

BUCKETS = 10_000
BLOCK = 200_000
SENTINEL = b"\0"
# Letters a-z, digits and everything beyond ASCII, in lower-cased UTF-8.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _hashed(features: Iterator[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(crc32, features), np.uint32, count) % BUCKETS


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of features: their buckets, and which of the texts each lies in."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    found = _WORD.finditer(SENTINEL.join(texts).lower())
    last, last_text = b"", -1
    while block := list(islice(found, BLOCK)):
        words = [m.group() for m in block]
        text = np.searchsorted(ends, np.fromiter((m.start() for m in block), np.int64, len(block)), "right")
        pairs = _hashed(map(b" ".join, zip([last, *words], words)), len(words))
        together = text == np.append(last_text, text[:-1])
        yield np.append(_hashed(words, len(words)), pairs[together]), np.append(text, text[together])
        last, last_text = words[-1], text[-1]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all rows of a table with one text column.

    Each task sends one number per bucket, and so does Spark to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _ in features(utf8(batch.column(0))):
                counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    total, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the id and the seed alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((number + F.lit(0.5)) / F.lit(4294967296.0))))


def scored(docs: DataFrame, target: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with n_features, weight and score, given a table of target texts.

    Both tables have a ``text`` column."""
    gain = gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text")))

    def weigh(texts: pa.Array) -> pa.Array:
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for buckets, text in features(utf8(texts)):
            # Whole numbers far below 2**53, so that sums in doubles are exact.
            sums += np.bincount(text, gain[buckets], len(texts))
            counts += np.bincount(text, minlength=len(texts))
        weights = sums.astype(np.int64) // np.maximum(counts, 1)
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(weights)], ["n_features", "weight"])

    found = F.arrow_udf(weigh, "n_features long, weight long").asNondeterministic()
    return (docs.withColumn("_found", found("text"))
            .withColumns({"n_features": F.col("_found.n_features"), "weight": F.col("_found.weight")})
            .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).drop("_found"))


def ranked(rows: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """Add ``rank`` to stored rows of ``scored``: 1 for the highest score, up to
    ``percent`` of the documents with enough words; null for all others.

    Scores are whole thousandths of a logarithm, of which there are some
    100,000 at most.  Rows are counted per score, a running sum gives each
    score's first rank, and only rows of one score are numbered together."""
    # n words have n - 1 pairs.
    large = (F.col("n_features") + 1) / 2 >= least_words
    counts = rows.where(large).groupBy("score").agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select(
        "score", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"),
        F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100).alias("_drawn"))
    placed = (rows.drop("rank").join(places.where("_above < _drawn"), "score", "left")
              .withColumn("_in", large & F.col("_above").isNotNull()))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features")) + F.col("_above")
    drawn = placed.where("_in").withColumn("rank", within)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")))
    others = placed.where("not _in").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select(*(c for c in rows.columns if c != "rank"), "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The documents drawn for their likeness to ``target``, with their scores and ranks."""
    return ranked(saved(scored(docs, target, seed), "scores"), percent, least_words).where("rank is not null")


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight, score and rank in a draw towards the benchmark."""
    docs = documents(spark, folder).select("doc_id", "text")
    rows = scored(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text")
    return ranked(saved(rows, "scores")).select("doc_id", "n_features", "weight", "score", "rank")
