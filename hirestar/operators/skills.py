"""Skills across postings: one name for all spellings, skills that texts name, and
skills that are asked for together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.functions.json import parse_document, string_at
from hirestar.functions.text import loose_text
from hirestar.operators.joins import checkpointed

# Where the words of a job stand in a document of either shape.
TEXT_PATHS = ("$.job_title", "$.name", "$.description", "$.snippet.requirement", "$.snippet.responsibility")
# How many texts are sorted at once when they meet the skills they may name.
TEXTS_A_TASK = 10_000
_LETTER = r"[\p{L}\p{Nd}]"


def merged_skill(name: Column) -> Column:
    """The name that stands for all spellings of a skill; may end up empty.

    Case, white space, hyphens and the object that some sources wrap a name in make no
    difference: 'Power-BI' and '{"name": "power bi"}' are both 'power bi'."""
    wrapped = F.when(name.rlike(r"^\s*\{"), string_at(parse_document(name), "$.name"))
    return loose_text(F.coalesce(wrapped, name))


def merged_skills(names: Column) -> Column:
    """Distinct merged names of an array of skills, without empty ones."""
    return F.filter(F.array_distinct(F.transform(names, merged_skill)), lambda s: s != "")


def job_text(doc: Column) -> Column:
    """What a document says about the job, without markup and with loose spelling.

    Its texts are told apart by line breaks, which no merged name holds."""
    return F.concat_ws("\n", *(loose_text(F.regexp_replace(string_at(doc, p), "<[^>]*>", " ")) for p in TEXT_PATHS))


def named_skills(texts: DataFrame, names: DataFrame, key: list) -> DataFrame:
    """The skills that each text names: ``key`` and ``skill_name``, once each.

    ``texts`` has ``text`` by ``key``; ``names`` holds merged skill names.  A name counts
    where no letter or digit touches it.  Such a name consists of whole words of the text,
    so texts meet names on each name's longest word, and only those are looked for."""
    split = r"[^\p{L}\p{Nd}]+"
    longest = F.array_max(F.transform(F.split("skill_name", split), lambda w: F.struct(F.length(w).alias("size"), w.alias("word"))))
    sought = names.select("skill_name").distinct().select("skill_name", longest["word"].alias("word"))
    # A name of signs alone has no word; the empty one stands in.
    words = F.explode(F.array_union(F.split("text", split), F.array(F.lit(""))))
    likely = (texts.select(*key, words.alias("word")).join(sought, "word")
              .groupBy(*key).agg(F.collect_set("skill_name").alias("likely")))

    def stands_alone(name: Column) -> Column:
        # Names are in lower case, so none can end the quotation.
        pattern = F.concat(F.lit(rf"(?<!{_LETTER})\Q"), name, F.lit(rf"\E(?!{_LETTER})"))
        return F.contains(F.col("text"), name) & F.rlike(F.col("text"), pattern)

    # Texts compress so well that a task sized by its shuffled bytes may hold very many of them.
    tasks = texts.count() // TEXTS_A_TASK + 1
    return texts.repartition(tasks, *key).join(likely, key).select(
        *key, F.explode(F.filter("likely", stands_alone)).alias("skill_name"))


def skill_pairs(links: DataFrame) -> DataFrame:
    """Pairs of skills that at least one posting asks for, and their lift: how much more
    often they meet than if they were independent.

    ``links`` has vacancy_id, source and skill_name.  Pairs are drawn from each posting's
    own list and counted where they arise, so a common skill costs no more than a rare one."""
    postings = checkpointed(links.groupBy("vacancy_id", "source").agg(
        F.array_sort(F.collect_set("skill_name")).alias("skills")))
    total = postings.count()
    counts = postings.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count("*").alias("n"))
    first = postings.select("skills", F.posexplode("skills").alias("at", "skill_a"))
    pairs = (first.select("skill_a", F.explode(F.expr("slice(skills, at + 2, size(skills))")).alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count("*").alias("postings_both")))
    a = counts.select(F.col("skill").alias("skill_a"), F.col("n").alias("postings_a"))
    b = counts.select(F.col("skill").alias("skill_b"), F.col("n").alias("postings_b"))
    lift = F.col("postings_both").cast("double") * total / (F.col("postings_a").cast("double") * F.col("postings_b"))
    return pairs.join(a, "skill_a").join(b, "skill_b").select(
        "skill_a", "skill_b", "postings_both", "postings_a", "postings_b", lift.alias("lift"))
