"""What happens to a posting over time: when it was seen, how it changed, and
whether it is the same opening as an earlier one.

A posting is observed when its document is staged and whenever it is found in a
landed file.  Observations of one day are ordered: the staged document first, then
landed ones by file and line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_RULES, Rules
from hirestar.functions.json import integer_id, parse_document, text_at, value_at
from hirestar.functions.text import plain_name
from hirestar.functions.time import date_lit
from hirestar.operators.extract import document_fields, money
from hirestar.operators.quality import row_reasons
from hirestar.sources.landing import feed_objects, trim_document

KEY = ["vacancy_id", "source"]
# The order of observations within a day.
PLACE = ["landed", "loaded_at", "staged_id", "file_path", "line_no"]
VERSIONED = ["title", "company_name", "city_name", "salary_from_rub", "salary_to_rub"]


def observations(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Every staged and landed document with its source, ``day`` and place in it."""
    nothing = {"loaded_at": "timestamp_ntz", "staged_id": "string", "file_path": "string", "line_no": "int"}

    def row(df: DataFrame, day: Column, landed: bool, doc: Column) -> DataFrame:
        own = {c: F.col(c) if c in df.columns else F.lit(None).cast(kind) for c, kind in nothing.items()}
        return df.select("vacancy_id", "source", doc.alias("doc"), day.alias("day"), F.lit(landed).alias("landed"),
                         *(value.alias(c) for c, value in own.items()))

    return row(staged.withColumn("staged_id", F.col("vacancy_id")), F.to_date("loaded_at"), False,
               parse_document(F.col("raw_json"))).unionByName(row(feed_objects(feed), F.col("ds"), True, F.col("_v")))


# ---- open and closed postings -------------------------------------------------

def sightings(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Each observation of a document with an integer id, and whether it is marked as archived."""
    archived = F.coalesce(F.to_json(value_at(F.col("doc"), "$.archived")) == "true", F.lit(False))
    return observations(staged, feed).select(
        integer_id(text_at(F.col("doc"), "$.id")).alias("vacancy_id"), "source", "day", *PLACE,
        archived.alias("archived")).where(F.col("vacancy_id").isNotNull())


def last_sightings(seen: DataFrame) -> DataFrame:
    """The day each posting was last seen, and whether it was archived by then."""
    last = seen.groupBy(*KEY).agg(F.max(F.struct("day", *PLACE, "archived")).alias("last"))
    return last.select(*KEY, F.col("last.day").alias("last_seen"), "last.archived")


def still_open(as_of: dt.datetime, days: int) -> Column:
    """Whether a posting of ``last_sightings`` is open: not archived, and seen within ``days``."""
    return ~F.col("archived") & (F.col("last_seen") >= date_lit(as_of.date() - dt.timedelta(days=days)))


# ---- versions --------------------------------------------------------------------

def posting_versions(staged: DataFrame, feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per version of a posting: its values and the days from which and until
    which they held.

    A day counts with its last observation.  A version begins with the first day and
    wherever a value differs from the day before, so values that change and return make
    three versions.  Documents that break a rule by themselves are not observed.  A
    posting's days are the only rows that meet in one window."""
    doc = F.when((F.col("source") == "theirstack") & F.col("landed"), trim_document(F.col("doc"), rules)).otherwise(F.col("doc"))
    fields = document_fields(observations(staged, feed).withColumn("doc", doc), rules, keep=["day", *PLACE])
    valid = F.col("int_id").isNotNull() & (F.size(row_reasons(rules)) == 0)
    values = F.struct("title", "company_name", "city_name", money(F.col("salary_from_rub_x")).alias("salary_from_rub"),
                      money(F.col("salary_to_rub_x")).alias("salary_to_rub"))
    # Tested inside the aggregate: a filter would move below the fields and parse each document again for every rule.
    days = fields.groupBy(F.col("int_id").alias("vacancy_id"), "source", "day").agg(
        F.max(F.when(valid, F.struct(*PLACE, values.alias("values")))).alias("last")).where(
        "last is not null").select(*KEY, "day", "last.values")
    posting = Window.partitionBy(*KEY).orderBy("day")
    starts = days.withColumn("before", F.lag("values").over(posting)).where(~F.col("values").eqNullSafe(F.col("before")))
    return starts.select(*KEY, F.row_number().over(posting).alias("version"), F.col("day").alias("valid_from"),
                         F.lead("day").over(posting).alias("valid_to"), *(f"values.{c}" for c in VERSIONED))


# ---- openings ----------------------------------------------------------------------

def openings(facts: DataFrame, gap: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Postings of the same job, published again and again, gathered into openings.

    A job is a company, title and city, whatever their case and white space.  Its
    postings belong to one opening as long as none is published more than ``gap`` after
    the one before.  Postings of one day are summed up first, so that a window holds a
    row per day, however many postings a job has."""
    if gap < dt.timedelta(days=1):
        raise ValueError("the gap between openings must be a day or more")
    job = ["company", "title", "city"]
    named = facts.where(F.col("company_name").isNotNull() & F.col("published_at").isNotNull()).select(
        plain_name(F.col("company_name")).alias("company"), plain_name(F.col("title")).alias("title"),
        plain_name(F.col("city_name")).alias("city"), "published_at", "source")
    days = named.groupBy(*job, F.to_date("published_at").alias("day")).agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last"),
        F.count("*").alias("postings"), F.collect_set("source").alias("sources"))
    over = Window.partitionBy(*job).orderBy("day")
    pause = F.lit(gap)
    begins = F.coalesce(F.col("first") > F.lag("last").over(over) + pause, F.lit(True)).cast("int")
    numbered = days.withColumn("begins", begins).withColumn("opening", F.sum("begins").over(over))
    return numbered.groupBy(*job, "opening").agg(
        F.min("first").alias("first_published"), F.max("last").alias("last_published"), F.sum("postings").alias("postings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sources")))).cast("long").alias("sources")).drop("opening")
