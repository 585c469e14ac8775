"""Language of a text from one bit-sliced Bloom filter over all languages.

The filter is an array of bit masks with one bit per language.  An n-gram hashes
to a few slots, and the AND of their masks has a bit set for every language
whose profile holds the n-gram: one lookup answers for all languages at once.
The hits of a text are counted per language, what the filter's false positives
add is taken off, and the language with the most left wins.

The profiles are learned from a sample of about ``TEXTS_PER_LANGUAGE`` different
labelled texts per language, or all where there are fewer; a text teaches once,
however many copies it has.  Everything else sees whole tables and whole texts.

A profile learned from little text knows only part of its language.  Which part is
estimated from how many of its n-grams occurred just once, as those of a new text will
be missing about as often.  A text's share of known n-grams is divided by that part, so
languages with one labelled text and with thousands are measured alike.  The driver
holds the profiles, some hundred thousand n-grams per language.

Nulls and odd rows: a null text, or one without a letter, is ``und`` with score
0; so is every text when there is nothing to learn from.  Rows without a label
are not learned from.  Ties go to the language with more labelled rows.  Repeated
rows get equal answers, an empty table gives an empty result, and other columns
are carried along untouched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.tables import documents, learning_fold
from hirestar.llm.words import utf8

TEXTS_PER_LANGUAGE = 2_000
GRAM = 5
#: The n-gram of blanks alone, which every text ends with and which counts for nothing.
BLANK = int.from_bytes(b" " * GRAM, "little")
HASHES = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
#: Slots of the filter for each n-gram of its largest profile, at least.
SLOTS_PER_GRAM = 12
CHUNK = 1 << 20
UNKNOWN = "und"
MIN_SCORE = 0.3

#: Letters in lower case; digits, marks and white space are all one blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def grams(text: bytes) -> np.ndarray:
    """The 5-byte n-grams of a text as integers, blanks at its end included."""
    b = np.frombuffer(text + b" " * (GRAM - 1), np.uint8).astype(np.uint64)
    n = len(b) - GRAM + 1
    out = b[:n].copy()
    for k in range(1, GRAM):
        out |= b[k:k + n] << np.uint64(8 * k)
    return out


def pieces(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts joined up to about a million bytes at a time, longer ones cut:
    the bytes, where each part begins, and which text it belongs to."""
    parts, starts, owners, size = [], [], [], 0
    for i, text in enumerate(texts):
        text = text.translate(_LETTERS)
        for at in range(0, len(text), CHUNK):
            part = text[at:at + CHUNK + (GRAM - 1) * (at + CHUNK < len(text))] + b" " * GRAM
            parts.append(part)
            starts.append(size)
            owners.append(i)
            size += len(part)
            if size >= CHUNK:
                yield b"".join(parts), np.array(starts), np.array(owners)
                parts, starts, owners, size = [], [], [], 0
    if parts:
        yield b"".join(parts), np.array(starts), np.array(owners)


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[w][slot]``: 64 languages a word; ``false``: a language's rate of
    false positives, from how full its slice of the filter is; ``coverage``: the
    part of its n-grams, as often as they occur, that its profile is likely to hold."""

    languages: list[str]
    masks: np.ndarray
    false: np.ndarray
    coverage: np.ndarray

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray], coverage: list[float]) -> LanguageFilter:
        bits = (SLOTS_PER_GRAM * max(map(len, profiles.values()))).bit_length()
        masks = np.zeros((len(profiles) // 64 + 1, 1 << bits), np.uint64)
        for i, values in enumerate(profiles.values()):
            for slot in slots(values, bits):
                masks[i // 64][slot] |= np.uint64(1 << i % 64)
        full = [((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(profiles))]
        small = len(profiles) <= 8
        return cls(list(profiles), masks.astype(np.uint8) if small else masks, np.array(full) ** len(HASHES),
                   np.array(coverage))

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Per text and language, the share of n-grams that the language's profile has,
        in relation to the share that it would have of its own language."""
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        one = self.masks.dtype.type(1)
        for text, starts, owners in pieces(texts):
            values = grams(text)
            told = values != BLANK
            np.add.at(total, owners, np.add.reduceat(told, starts, dtype=np.int64))
            where = slots(values, self.masks.shape[1].bit_length() - 1)
            for w, masks in enumerate(self.masks):
                found = masks[where[0]] & masks[where[1]] & masks[where[2]] * told
                for i in range(64 * w, min(64 * w + 64, len(self.languages))):
                    bits = (found >> self.masks.dtype.type(i % 64)) & one
                    np.add.at(hits[:, i], owners, np.add.reduceat(bits, starts, dtype=np.int64))
        total = np.maximum(total, 1)[:, None]
        return np.maximum((hits - self.false * total) / (1 - self.false) / total, 0) / self.coverage


def slots(values: np.ndarray, bits: int) -> list[np.ndarray]:
    return [((values * h) >> np.uint64(64 - bits)).astype(np.int32) for h in HASHES]


def profile_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts per language of one partition of the sample."""
    counts: dict[str, Counter] = {}
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text")), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            for text, _, _ in pieces(own):
                values, n = np.unique(grams(text), return_counts=True)
                counts.setdefault(lang, Counter()).update(dict(zip(values.tolist(), n.tolist(), strict=True)))
    for lang, own in counts.items():
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(own), pa.string()), "gram": pa.array(own.keys(), pa.int64()),
            "n": pa.array(own.values(), pa.int64())})


def learn(labelled: DataFrame) -> LanguageFilter:
    """Learn from the columns text and lang of a labelled table."""
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("digest"))
    sizes = {r["lang"]: r["texts"] for r in (
        rows.groupBy("lang", "digest").agg(F.count("*").alias("copies"))
        .groupBy("lang").agg(F.count("*").alias("texts"), F.sum("copies").alias("rows"))
        .orderBy(F.desc("rows"), "lang").collect())}
    if not sizes:
        return LanguageFilter([], np.zeros((1, 1), np.uint8), np.zeros(0), np.zeros(0))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, TEXTS_PER_LANGUAGE / n))))
    draw = F.pmod("digest", F.lit(1_000_003)) / 1_000_003
    sample = rows.where(draw < share[F.col("lang")]).select("lang", "text").distinct()
    profiles = {r["lang"]: r for r in (
        sample.mapInArrow(profile_counts, "lang string, gram long, n long").where(F.col("gram") != BLANK)
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.sum("n").alias("total"),
                             F.count_if(F.col("n") == 1).alias("once")).collect())}
    found = [profiles[k] for k in sizes if k in profiles]
    if not found:
        return LanguageFilter([], np.zeros((1, 1), np.uint8), np.zeros(0), np.zeros(0))
    # The chance that the next n-gram is a new one is the share of those seen once.
    return LanguageFilter.build({r["lang"]: np.array(r["grams"], np.uint64) for r in found},
                                [1 - r["once"] / (r["total"] + 1) for r in found])


def identified(spark: SparkSession, model: LanguageFilter, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``known`` for a text column; ``known`` is
    false for texts without letters and those in none of the model's languages."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, known boolean")
    def identify(texts: pa.Array) -> pa.Array:
        own = shared.value
        shares = own.shares(utf8(texts))
        best = shares.argmax(axis=1)
        score = np.minimum(shares[np.arange(len(best)), best], 1)
        return pa.StructArray.from_arrays(
            [pa.array([own.languages[i] for i in best], pa.string()), pa.array(score, pa.float64()),
             pa.array(score >= MIN_SCORE)], ["lang", "score", "known"])

    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                    (F.lit(False) if model.languages else readable).alias("known"))
    if not model.languages:
        return none
    return F.when(readable, identify.asNondeterministic()(text)).otherwise(none)


def keep_identified(docs: DataFrame) -> DataFrame:
    """Rows whose text is in a language that the table's labels teach: those
    without letters and those with few known n-grams go.  Without any label to
    learn from, all texts with letters stay."""
    model = learn(docs)
    judged = docs.select(F.struct(*docs.columns).alias("row")).withColumn(
        "found", identified(docs.sparkSession, model, F.col("row.text")))
    return judged.where("found.known").select("row.*")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its predicted language, learned from three
    quarters of the labelled documents."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    learns = learning_fold(F.col("doc_id"), folds=4, held_out=2)
    model = learn(docs.where(learns))
    return (docs.select("doc_id", (~learns).alias("held_out"), identified(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
