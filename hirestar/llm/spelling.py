"""Groups spelling variants: frequent words and the rarer ones an edit away.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Their letters, as multisets, then differ in two places at most.  The
letters are partitioned by hash, and every way to leave out two partitions gives
a signature of what remains: near words agree on the signature that leaves out
the letters they differ in.  One edit also leaves the first or the last letters
of both words alike, so each signature is taken with either end, which keeps its
groups small.  An equi-join on signatures finds every near pair, and the edit
distance confirms it.

Nulls and odd rows: null and empty texts have no words, and repeated rows count
again.  Whole texts are read, however long.  Among equally frequent near words the
smallest in code-point order is taken.  Other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.llm.tables import saved
from hirestar.llm.words import utf8

# Latin letters, with those of Western European languages.
WORD = "[A-Za-zÀ-ÿ]+"
PARTS = 5
END = 3
HELD_WORDS = 300_000


def word_counts(docs: DataFrame, least_length: int) -> DataFrame:
    """``word`` and ``n``: how often each word of enough letters occurs in the
    texts, with A-Z in lower case.  Tasks add up their own counts first."""
    pattern = re.compile(WORD)

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(pattern.findall(text.lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return (docs.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
            .groupBy("word").agg(F.sum("n").alias("n")))


def signatures(word: Column) -> Column:
    """Keys of which two near words of ``2 * END`` letters or more share at least one."""
    letters = F.array_sort(F.regexp_extract_all(word, F.lit("(?s)(.)"), 1))

    def part(number: int) -> Column:
        return F.concat_ws("", F.filter(letters, lambda c: F.pmod(F.crc32(c.cast("binary")), F.lit(PARTS)) == number))

    parts = [part(number) for number in range(PARTS)]
    ends = (F.substring(word, 1, END), F.substring(word, -END, END))
    return F.array(*(F.xxhash64(F.lit(number), end, *left)
                     for number, left in enumerate(combinations(parts, PARTS - 2)) for end in ends))


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of near words once, ``a`` before ``b``, with their counts."""
    keyed = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("key"))
    a, b = (keyed.select(F.col("word").alias(x), F.col("n").alias(f"n_{x}"), "key") for x in "ab")
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    # A stored vocabulary looks small enough to broadcast, but each word has many keys.
    return a.join(b.hint("merge"), "key").where(near).select("a", "n_a", "b", "n_b").distinct()


def followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Every step doubles the length of chain that is covered.  A form is several
    times as frequent as its word, so chains are short."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with at least ``least_length`` letters and
    ``least_count`` occurrences: its ``form``, the most frequent near word, if
    that occurs ``ratio`` times as often; its ``root``, where forms of forms end;
    its count ``n``, the number of near words ``n_near`` and the form's count."""
    if least_length < 2 * END:
        raise ValueError(f"words need at least {2 * END} letters")
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as its word")
    words = saved(word_counts(docs, least_length).where(F.col("n") >= least_count), "words")
    pairs = near_pairs(words)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = pairs.select(F.inline(both)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(best, "word", "left").withColumn("found", -F.col("best.less") >= ratio * F.col("n"))
    found = saved(joined.select(
        "word", F.when(F.col("found"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("found"), -F.col("best.less")).alias("form_n")), "forms")
    return found.join(followed(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
