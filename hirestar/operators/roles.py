"""The search role that a posting belongs to, learned from the postings that searches found."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.functions.json import integer_id, parse_document, text_at
from hirestar.functions.text import loose_text
from hirestar.operators.extract import skill_texts, title
from hirestar.operators.joins import checkpointed
from hirestar.operators.skills import merged_skills
from hirestar.sources.landing import feed_objects

KEY = ["vacancy_id", "source"]
FEATURES = 1 << 16


def role_traits(doc: Column) -> Column:
    """A document's words and pairs of words of the title, and its skills, as texts."""
    words = F.filter(F.split(loose_text(F.coalesce(title(doc), F.lit(""))), r"[^\p{L}\p{N}+#]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    skills = F.transform(F.coalesce(merged_skills(skill_texts(doc)), F.array().cast("array<string>")),
                         lambda s: F.concat(F.lit("skill="), s))
    return F.array_distinct(F.flatten(F.array(words, pairs, skills)))


def assigned_roles(staged: DataFrame, feed: DataFrame, held_out: Column) -> DataFrame:
    """Every staged or landed posting with its ``role``: one of the searches of the feed.

    A landed posting takes the first of its own searches, unless it is ``held_out`` to
    check the others' roles.  All others get the role that their title and skills make
    likeliest.  Of several documents of a posting, the smallest text speaks for it."""
    def rows(df: DataFrame, doc: Column, search: Column) -> DataFrame:
        return df.select(integer_id(text_at(doc, "$.id")).alias("vacancy_id"), "source", F.to_json(doc).alias("text"),
                         role_traits(doc).alias("traits"), search.alias("search")).where("vacancy_id is not null")

    landed = rows(feed_objects(feed), F.col("_v"), F.col("search"))
    docs = staged.select("source", parse_document(F.col("raw_json")).alias("doc"))
    known = landed.unionByName(rows(docs, F.col("doc"), F.lit(None).cast("string")))
    postings = checkpointed(known.withColumn("text", F.sha2("text", 256)).groupBy(*KEY).agg(
        F.min(F.struct("text", "traits"))["traits"].alias("traits"), F.min("search").alias("search"))
        .withColumn("held_out", F.col("search").isNotNull() & held_out))
    hashed = HashingTF(inputCol="traits", outputCol="features", numFeatures=FEATURES, binary=True).transform(postings)
    learned = hashed.where("search is not null and not held_out")
    if learned.isEmpty():
        return postings.select(*KEY, "held_out", F.lit(None).cast("string").alias("role"))
    names = StringIndexer(inputCol="search", outputCol="label").fit(learned)
    model = LogisticRegression(regParam=0.003, maxIter=60, family="multinomial").fit(names.transform(learned))
    likeliest = F.element_at(F.array(*map(F.lit, names.labels)), F.col("prediction").cast("int") + 1)
    return model.transform(hashed).select(
        *KEY, "held_out", F.when(F.col("held_out") | F.col("search").isNull(), likeliest).otherwise(F.col("search")).alias("role"))
