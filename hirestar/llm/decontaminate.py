"""Benchmark passages inside documents, found by a prefix-filtered set join.

An item is matched by its windows of ten consecutive words (an item with fewer
words is one window).  A window can only lie in a text that has all of its
words, so it is enough to look where its rarest word stands: that word, by the
number of documents that hold it, is the window's join prefix.  Where it is
found, its position tells where the window would have to begin and end, which
must be inside the text, and the words there are compared exactly.

The windows are sent to the tasks in blocks of bounded size; a benchmark of any
size is matched block after block, each marking what the ones before it left.

Nulls and odd rows: a null or empty document has no words and no hits; items
without words match nothing; items repeated under one id count once, and an
item without an id reads as having the empty id.  Empty tables give documents
without hits or an empty result, and other columns are carried along untouched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.tables import documents, saved
from hirestar.llm.words import utf8, words

WINDOW = 10
WINDOWS_PER_BLOCK = 200_000
HITS = "n_words long, n_hit long, spans array<int>, items array<string>"


def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = [], []
        for item, text in zip(batch.column("item_id").to_pylist(), utf8(batch.column("text")), strict=True):
            own = words(text)
            for i in range(max(len(own) - WINDOW, 0) + 1 if own else 0):
                ids.append(item)
                found.append(b" ".join(own[i:i + WINDOW]))
        yield pa.RecordBatch.from_pydict({"item": pa.array(ids, pa.string()), "window": pa.array(found, pa.binary())})


class WindowIndex:
    """The windows of one block by their rarest word."""

    def __init__(self, windows: dict[bytes, list[str]], holders: Counter):
        self.windows = {tuple(w.split(b" ")): items for w, items in windows.items()}
        self.places: dict[bytes, set[tuple[int, int]]] = {}
        for own in self.windows:
            at = min(range(len(own)), key=lambda i: (holders[own[i]], own[i], i))
            self.places.setdefault(own[at], set()).add((at, len(own)))

    def hits(self, text: list[bytes]) -> tuple[list[int], set[str]]:
        """First and one past the last word of each stretch hit; the items."""
        spans: list[int] = []
        items: set[str] = set()
        if self.places.keys().isdisjoint(text):
            return spans, items
        for i, word in enumerate(text):
            for at, length in self.places.get(word, ()):
                start = i - at
                if start >= 0 and start + length <= len(text):
                    found = self.windows.get(tuple(text[start:start + length]))
                    if found:
                        spans += (start, start + length)
                        items.update(found)
        return spans, items


def merged(spans: list[int]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += (start, end)
    return out


def document_frequency(docs: DataFrame, vocabulary: frozenset[bytes]) -> Counter:
    """In how many documents each word of a bounded vocabulary occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column("text")):
                seen.update(shared.value.intersection(words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()),
                                          "n": pa.array(seen.values(), pa.int64())})

    rows = (docs.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return Counter({bytes(r["word"]): r["n"] for r in rows})


def matched(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Add ``hits`` to ``docs``: number of words, number of words inside item
    windows, the stretches they form, and the items they come from."""
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    windows = saved(named.mapInArrow(item_windows, "item string, window binary")
                    .groupBy("window").agg(F.collect_set("item").alias("items")), "windows")
    blocks = -(-windows.count() // WINDOWS_PER_BLOCK) or 1
    for k in range(blocks):
        block = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k).collect()
        own = {bytes(r["window"]): r["items"] for r in block}
        vocabulary = frozenset(word for w in own for word in w.split(b" "))
        holders = document_frequency(docs.select(F.col(text).alias("text")), vocabulary) if own else Counter()
        before = F.col("hits") if k else F.lit(None).cast(f"struct<{HITS.replace(' ', ':').replace(',:', ',')}>")
        docs = docs.withColumn("hits", marked(docs.sparkSession, WindowIndex(own, holders), F.col(text), before))
        if k < blocks - 1:
            docs = saved(docs, "matched")
    return docs


def marked(spark: SparkSession, index: WindowIndex, text: Column, before: Column) -> Column:
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(HITS)
    def mark(texts: pa.Array, known: pa.Array) -> pa.Array:
        own = shared.value
        counts, hit, spans, items = [], [], [], []
        for text, old in zip(utf8(texts), known.to_pylist(), strict=True):
            found = words(text)
            new_spans, new_items = own.hits(found)
            if old:
                new_spans += old["spans"]
                new_items.update(old["items"])
            new_spans = merged(new_spans)
            counts.append(len(found))
            hit.append(sum(new_spans[1::2]) - sum(new_spans[::2]))
            spans.append(new_spans)
            items.append(sorted(new_items))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hit, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
             pa.array(items, pa.list_(pa.string()))], ["n_words", "n_hit", "spans", "items"])

    return mark.asNondeterministic()(text, before)


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item."""
    rows = docs.select(F.struct(*docs.columns).alias("row")).withColumn("text", F.col("row.text"))
    return matched(rows, items).where(F.col("hits.n_hit") == 0).select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: how much of it lies in benchmark items, and which."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    hits = matched(documents(spark, folder).select("doc_id", "text"), items)
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"))
