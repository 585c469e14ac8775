"""Document quality from rules that vote, weighed by how far each can be trusted.

Every rule looks at one measure of the text and votes "good", votes "bad" or
abstains.  No labels are needed: expectation-maximisation over the vote
patterns of the whole table estimates how often each rule is right about good
and about bad documents, and a document is kept when the posterior probability
that it is good reaches one half.  Everything is built from Spark SQL
expressions.

Nulls and odd rows: a null text has no words and fails the base check, as does
any text under ten words.  Repeated rows are judged alike, an empty table gives
an empty result, and other columns are carried along untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.tables import documents, let, saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
EM_STEPS = 40


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` on, good up to ``good``, and abstains in between."""

    name: str
    measure: Column
    good: float
    bad: float

    def vote(self) -> Column:
        return (F.when(self.measure >= self.bad, -1)
                .when(self.measure <= self.good, 1).otherwise(0).cast("tinyint"))


def rules() -> list[Rule]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") / words, 0.02, 0.15),
        Rule("marks", F.col("n_marks") / chars, 0.03, 0.12),
        Rule("capitals", F.col("n_capitals") / chars, 0.15, 0.5),
        Rule("repeats", F.col("n_repeat_words") / words, 0.02, 0.12),
        Rule("lines", F.col("n_dup_lines") / words, 0.0, 0.02),
        Rule("vocabulary", 1 - F.col("n_distinct_words") / words, 0.6, 0.85),
    ]


def repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur at least twice in the text.

    Window hashes tell the many texts without a repeat apart cheaply; only the
    others sort their windows, compared by their words.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)

    def at(i: Column) -> list[Column]:
        return [F.get(words, i + k) for k in range(WINDOW)]

    def covered(positions: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            positions, start,
            lambda a, p: F.struct(p.alias("last"), (a["total"] + F.least(F.lit(WINDOW), p - a["last"])).alias("total")),
            lambda a: a["total"])

    def repeated(windows: Column) -> Column:
        same = F.filter(windows, lambda x, j: F.coalesce(F.get(windows, j - 1)["g"] == x["g"], F.lit(False))
                        | F.coalesce(F.get(windows, j + 1)["g"] == x["g"], F.lit(False)))
        return covered(F.array_sort(F.transform(same, lambda x: x["p"])))

    exact = let(F.sort_array(F.transform(starts, lambda i: F.struct(
        F.concat_ws(" ", *at(i)).alias("g"), i.alias("p")))), repeated)
    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(F.transform(starts, lambda i: F.xxhash64(*at(i))),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(exact)))


def measured(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and the measures of its text."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    long = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_repeat_words": let(F.col("words"), repeated_words),
    }
    return (docs.select(F.struct(*docs.columns).alias("row"))
            .withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
            .select("row", *(c.cast("long").alias(k) for k, c in long.items())))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def log_odds(prior: Column, good: list[Column], bad: list[Column], votes: list[Column]) -> Column:
    """Log-odds of a good document; ``good[j]`` and ``bad[j]`` say how often
    rule j, when it votes, is right about good and about bad documents."""
    terms = [F.when(v == 1, F.ln(g / (1 - b))).when(v == -1, F.ln((1 - g) / b)).otherwise(0.0)
             for g, b, v in zip(good, bad, votes, strict=True)]
    return reduce(lambda x, y: x + y, terms, F.ln(prior / (1 - prior)))


def probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


@dataclass(frozen=True)
class Accuracies:
    """What expectation-maximisation learned: one entry per rule."""

    prior: float
    good: tuple[float, ...]
    bad: tuple[float, ...]


def fit(measures: DataFrame) -> Accuracies:
    """Estimate the rules' accuracies from all rows.

    The rows are first counted by vote pattern.  There are at most 3 to the
    number of rules of these, whatever the size of the table, so the
    iteration itself runs over one small array.
    """
    names = [r.name for r in rules()]
    patterns = (measures.where(~base_failed()).select(*(r.vote().alias(r.name) for r in rules()))
                .groupBy(*names).agg(F.count("*").alias("n")))
    # A bad document shows in some measures only, while good ones seldom alarm any rule.
    step0 = F.struct(F.lit(0.8).alias("prior"), *(
        F.lit(x).alias(f"{side}{j}") for side, x in (("good", 0.98), ("bad", 0.3)) for j in range(len(names))))

    def step(a: Column, _: Column) -> Column:
        good, bad = ([a[f"{side}{j}"] for j in range(len(names))] for side in ("good", "bad"))

        def improved(scored: Column) -> Column:
            def share(top, of) -> Column:
                """Weighted share with one row for and one against, so none is 0 or 1."""
                start = F.struct(F.lit(1.0).alias("t"), F.lit(2.0).alias("o"))
                return F.aggregate(scored, start, lambda s, p: F.struct(
                    (s["t"] + top(p)).alias("t"), (s["o"] + of(p)).alias("o")), lambda s: s["t"] / s["o"])

            def right(p: Column, name: str, vote: int, weight: Column) -> Column:
                return F.when(p[name] == vote, weight).otherwise(0.0)

            goods = [share(lambda p, k=k: right(p, k, 1, p["q"] * p["n"]),
                           lambda p, k=k: F.when(p[k] != 0, p["q"] * p["n"]).otherwise(0.0)) for k in names]
            bads = [share(lambda p, k=k: right(p, k, -1, (1 - p["q"]) * p["n"]),
                          lambda p, k=k: F.when(p[k] != 0, (1 - p["q"]) * p["n"]).otherwise(0.0)) for k in names]
            return F.struct(share(lambda p: p["q"] * p["n"], lambda p: p["n"].cast("double")).alias("prior"),
                            *(c.alias(f"good{j}") for j, c in enumerate(goods)),
                            *(c.alias(f"bad{j}") for j, c in enumerate(bads)))

        return let(F.transform("patterns", lambda p: F.struct(
            *(p[k].alias(k) for k in names), p["n"].alias("n"),
            probability(log_odds(a["prior"], good, bad, [p[k] for k in names])).alias("q"))), improved)

    fitted = (patterns.agg(F.collect_list(F.struct(*names, "n")).alias("patterns"))
              .select(F.aggregate(F.sequence(F.lit(1), F.lit(EM_STEPS)), step0, step).alias("a")).first()["a"])
    return Accuracies(fitted["prior"], *(tuple(fitted[f"{side}{j}"] for j in range(len(names)))
                                         for side in ("good", "bad")))


def judged(measures: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept``; ``measures`` is read twice."""
    model = fit(measures)
    odds = log_odds(F.lit(model.prior), [F.lit(x) for x in model.good], [F.lit(x) for x in model.bad],
                    [r.vote() for r in rules()])
    return (measures.withColumn("base_failed", base_failed())
            .withColumn("p_good", probability(odds))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    return judged(saved(measured(docs), "quality")).where("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: text measures, posterior quality and verdict."""
    docs = documents(spark, folder).select("doc_id", "text")
    measures = measured(docs).withColumn("doc_id", F.col("row.doc_id")).drop("row")
    return judged(saved(measures, "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")
