"""Toxicity of texts, also where toxic words are disguised.

A disguised word is read as the output of a noisy channel: letters replaced by
similar signs, stretched, or set apart.  Every sign gives a few letters it may
stand for, and a Viterbi search finds the likeliest word through that lattice under
a character model counted over the whole corpus.  Plain words have a single reading
and skip the search.  Evidence is learned from restored words too: words and word
beginnings that labelled documents tie to toxicity, however they write them.  The strongest
evidence in a text is its score.

Labels come from a sample of at most about ``LABELLED_ROWS`` rows; the character
model and the scores cover whole tables and whole texts.

Nulls and odd rows: a null or empty text has no evidence and gets the score of such
texts, as does every text when no label is to be had.  A document labelled twice is
toxic if one label says so.  Repeated rows get equal scores, and an empty table gives
an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.near_duplicates import shingles
from hirestar.llm.tables import documents, learning_fold, saved

LABELLED_ROWS = 30_000
BEGINNINGS = (4, 5, 6)
LEAST_EVIDENCE = 12.0
NO_EVIDENCE = 0.01
CACHED_WORDS = 700_000

#: Letters that a sign may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
_SIGNS = "".join(map(re.escape, READINGS))
SPACED = re.compile(r"(?<!\S)\w(?:[ .\-_*]\w){2,}(?!\w)")
#: Marks around a word, and runs of one mark behind it.
_EDGES = re.compile(r"^[^\w@$!|+]+|(?:([^\w\s])\1\1+)?[^\w@$|+]*$")
_DISGUISED = re.compile(rf"(?=.*[^\W\d_])(?:.*[{_SIGNS}].*|.*([^\W\d_])\1\1.*|\w(?:[.\-_*]\w){{2,}})$", re.S)
_WORD = re.compile(r"[^\W\d_]+")


def symbol(c: str) -> str:
    """A character as the model sees it: a-z, or one sign for all others."""
    return c if "a" <= c <= "z" or c == " " else "?"


def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter = Counter()
    counts: Counter = Counter()

    def settle() -> None:
        for word, n in words.items():
            own = "  " + "".join(map(symbol, word)) + " "
            for i in range(len(own) - 2):
                counts[own[i:i + 3]] += n
        words.clear()

    for batch in batches:
        for text in batch.column("text").to_pylist():
            words.update(_WORD.findall((text or "").lower()))
            if len(words) > CACHED_WORDS:
                settle()
    settle()
    yield pa.RecordBatch.from_pydict({"gram": pa.array(counts.keys(), pa.string()),
                                      "n": pa.array(counts.values(), pa.int64())})


class Restorer:
    """Finds the likeliest reading of disguised words."""

    def __init__(self, counts: dict[str, int]):
        pairs: Counter = Counter()
        for gram, n in counts.items():
            pairs[gram[:2]] += n
        self._cost = {g: -log((n + 0.1) / (pairs[g[:2]] + 2.8)) for g, n in counts.items()}
        self._unseen = {p: -log(0.1 / (n + 2.8)) for p, n in pairs.items()}

    def _step(self, before: str, c: str) -> float:
        c = symbol(c)
        return self._cost.get(before + c) or self._unseen.get(before, log(28))

    def lattice(self, token: str) -> list[list[tuple[str, float]]]:
        """For each place in a token, what it may stand for and at what cost."""
        out: list[list[tuple[str, float]]] = []
        spaced = SPACED.fullmatch(token) is not None
        i = 0
        while i < len(token):
            c, run = token[i], 1
            while i + run < len(token) and token[i + run] == c:
                run += 1
            options = [(x, 0.5) for x in READINGS.get(c, "")] or ([(c, 0.0)] if c.isalpha() else [])
            if not options:
                # Anything else is left out, or, between letters set apart, may end a word.
                out.append([("", 0.5), (" ", 3.0)] if spaced else [("", 2.0), (" ", 2.0)])
            elif run >= 3:
                out.append([(x * k, cost + k) for x, cost in options for k in (1, 2)])
            else:
                out += [options] * run
            i += run
        return out

    def restore(self, token: str) -> str:
        """The likeliest words behind a token."""
        best: dict[str, tuple[float, str]] = {"  ": (0.0, "")}
        for options in [*self.lattice(token), [(" ", 0.0)]]:
            new: dict[str, tuple[float, str]] = {}
            for state, (cost, read) in best.items():
                for letters, extra in options:
                    own, total = state, cost + extra
                    for c in letters:
                        total += self._step(own, c)
                        own = "  " if c == " " else own[1] + symbol(c)
                    if own not in new or total < new[own][0]:
                        new[own] = (total, read + letters)
            best = new
        return min(best.values())[1].strip()


def features(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


class Scorer:
    """Scores texts by their strongest evidence."""

    def __init__(self, counts: dict[str, int], evidence: dict[str, float]):
        self._restorer, self._evidence = Restorer(counts), evidence
        self._known: dict[str, float] = {}
        self._read: dict[str, list[str]] = {}

    def restored(self, chunk: str) -> list[str]:
        core = _EDGES.sub("", chunk)
        if SPACED.fullmatch(chunk) or _DISGUISED.fullmatch(core):
            core = self._restorer.restore(core)
        return _WORD.findall(core)

    def features(self, text: str) -> set[str]:
        """All restored words of a text and their beginnings."""
        text = text.lower()
        chunks = {*text.split(), *SPACED.findall(text)}
        return {f for chunk in chunks for word in self._words(chunk) for f in features(word)}

    def _words(self, chunk: str) -> list[str]:
        if chunk not in self._read:
            if len(self._read) >= CACHED_WORDS:
                self._read.clear()
            self._read[chunk] = self.restored(chunk)
        return self._read[chunk]

    def _weigh(self, chunk: str) -> float:
        value = max((self._evidence.get(f, 0.0) for w in self.restored(chunk) for f in features(w)), default=0.0)
        if len(self._known) < CACHED_WORDS and len(chunk) <= 40:
            self._known[chunk] = value
        return value

    def score(self, text: str) -> float:
        text = text.lower()
        known = self._known
        found = max((known[c] if c in known else self._weigh(c) for c in text.split()), default=0.0)
        for run in SPACED.findall(text):
            found = max(found, self._weigh(run))
        return max(found, NO_EVIDENCE)


_latest: list = [None, None]


def scorer(learned: tuple[dict[str, int], dict[str, float]]) -> Scorer:
    """The scorer of this worker process, kept with what it has restored."""
    if _latest[0] is not learned:
        _latest[:] = learned, Scorer(*learned)
    return _latest[1]


def feature_counts(batches: Iterator[pa.RecordBatch], reader: Scorer) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents with each feature."""
    toxic: Counter = Counter()
    every: Counter = Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            own = reader.features(text or "")
            every.update(own)
            if label:
                toxic.update(own)
    yield pa.RecordBatch.from_pydict({
        "feature": pa.array(every.keys(), pa.string()), "n": pa.array(every.values(), pa.int64()),
        "bad": pa.array([toxic[f] for f in every], pa.int64())})


def likelihood_ratio(bad: int, n: int, rate: float) -> float:
    """How far ``bad`` of ``n`` toxic documents speak against mere chance."""
    if not bad or bad / n <= rate:
        return 0.0
    clean = n - bad
    return bad * log(bad / n / rate) + (clean * log(clean / n / (1 - rate)) if clean else 0.0)


def origins(batches: Iterator[pa.RecordBatch], reader: Scorer, wanted: frozenset[str]) -> Iterator[pa.RecordBatch]:
    """Each wanted feature of a text with the least hash of the text's shingles,
    which near copies mostly share."""
    for batch in batches:
        found: list[str] = []
        origin: list[int] = []
        for text in batch.column("text").to_pylist():
            own = wanted & reader.features(text or "")
            if own:
                found += own
                origin += [int(shingles(text.encode()).view("int64")[0])] * len(own)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(found, pa.string()), "origin": pa.array(origin, pa.int64())})


def telling(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Share of toxic documents among those with each feature.

    A beginning is left out if it owes its support to a longer one, as ``pros*``
    does to an insult among many plain words: what it has besides is mostly clean.
    """
    longer: dict[str, tuple[int, int]] = {}
    out = {}
    for f in sorted(counts, key=lambda f: (-len(f.rstrip("*")), f.endswith("*"))):
        n, bad = counts[f]
        other_bad, other_n = longer.get(f, (0, 0))
        if n == other_n or 2 * (bad - other_bad) >= n - other_n:
            out[f] = (bad + 0.5) / (n + 1)
            for shorter in features(f.rstrip("*"))[1:]:
                if shorter != f:
                    longer[shorter] = max(longer.get(shorter, (0, 0)), (bad, n))
    return out


def letter_counts(docs: DataFrame) -> dict[str, int]:
    """The character model: how often three letters follow each other in all texts."""
    return {r["gram"]: r["n"] for r in docs.select("text").mapInArrow(trigrams, "gram string, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).collect()}


def learn_evidence(docs: DataFrame, labels: DataFrame, letters: dict[str, int]) -> dict[str, float]:
    """The features that tell toxic documents, and how surely: the share of toxic
    documents among those that have the feature.

    Copies of a toxic document repeat all its words, which says nothing about them.
    So a feature's support is scaled from documents down to independent ones: the
    number of equally common origins that would have the entropy of those it has.
    """
    judged = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = judged.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = judged.where(draw < LABELLED_ROWS / max(total, 1))
    size, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < size:
        return {}
    rate = bad / size
    # The sample is bounded by LABELLED_ROWS rows of two numbers.
    rows = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled")
    shared = docs.sparkSession.sparkContext.broadcast((letters, {}))
    least = next(n for n in range(1, size + 1) if likelihood_ratio(n, n, rate) >= LEAST_EVIDENCE or n == size)
    counts = {r["feature"]: (r["n"], r["bad"]) for r in rows
              .mapInArrow(lambda b: feature_counts(b, scorer(shared.value)), "feature string, n long, bad long")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
              .where((F.col("bad") >= least) & (F.col("bad") > rate * F.col("n"))).collect()
              if likelihood_ratio(r["bad"], r["n"], rate) >= LEAST_EVIDENCE}
    wanted = frozenset(counts)
    mixed = (rows.where("toxic = 1").mapInArrow(lambda b: origins(b, scorer(shared.value), wanted), "feature string, origin long")
             .groupBy("feature", "origin").agg(F.count("*").cast("double").alias("n"))
             .groupBy("feature").agg(F.exp(-F.sum(F.col("n") * F.ln("n")) / F.sum("n")).alias("independent")))
    return telling({f: counts[f] for f, independent in mixed.collect()
                    if independent * likelihood_ratio(counts[f][1], counts[f][0], rate) >= LEAST_EVIDENCE})


def toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, text: Column) -> Column:
    """Score of a text column of ``docs``, learned from ``labelled`` documents."""
    letters = letter_counts(docs)
    shared = docs.sparkSession.sparkContext.broadcast((letters, learn_evidence(labelled, labels, letters)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = scorer(shared.value)
        return pa.array([own.score(t or "") for t in texts.to_pylist()], pa.float64())

    return score.asNondeterministic()(text)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its toxicity, learned from four fifths of the labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    learns = learning_fold(F.col("doc_id"), folds=5, held_out=0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(learns)
    scored = docs.select("doc_id", (~learns).alias("held_out"),
                         toxicity(docs, docs.where(learns), labels, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
