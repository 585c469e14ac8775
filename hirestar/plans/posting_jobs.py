"""Jobs that follow postings over time and clean up what they name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF
from hirestar.operators import drift, lifecycle, pay, roles, skills
from hirestar.operators.conform import conform_vacancies
from hirestar.operators.joins import checkpointed
from hirestar.plans import core_jobs, pipeline
from hirestar.plans.common import checked, inputs, open_warehouse
from hirestar.plans.history_jobs import at_noon, landing_days, replay_days


def expire_postings(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Close postings that are gone and rebuild the marts from the open ones; every posting's state."""
    wh = open_warehouse(spark, root, "expiry")
    pipeline.build_core(wh, as_of)
    states = pipeline.expire_postings(wh, inputs(spark, root, "feed_lines"), as_of, days)
    pipeline.rebuild_marts(wh, as_of)
    return states


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every posting, from staging and all landings."""
    return lifecycle.posting_versions(inputs(spark, root, "staged_docs"), inputs(spark, root, "feed_lines"))


def incremental_core_build(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 5, 25),
                           last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """The fact with its skills after a full build and a daily build for each landing day."""
    wh = open_warehouse(spark, root, "incremental")
    pipeline.build_core(wh)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    replay_days(wh, inputs(spark, root, "feed_lines"), inputs(spark, root, "sheet_rows"), days, marts=())
    core = wh.core()
    own = pipeline.skill_name_links(core).groupBy("vacancy_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))
    return core["vacancies"].join(own, "vacancy_id", "left").select(
        "vacancy_id", "source", "title", F.coalesce("skills", F.array().cast("array<string>")).alias("skills"))


def merge_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies merged in the core; every name with the one it is merged into."""
    wh = open_warehouse(spark, root, "merge")
    pipeline.build_core(wh)
    return pipeline.merge_companies(wh)


def skill_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Skills that postings ask for together."""
    return skills.skill_pairs(core_jobs.star_join(spark, root))


def reposted_openings(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Openings, with postings of the same job published again counted once."""
    return lifecycle.openings(conform_vacancies(checked(spark, root)), gap)


def estimate_salary(spark: SparkSession, root: str) -> DataFrame:
    """Estimated pay where none is named, and for every fifth posting to check the estimates."""
    facts = conform_vacancies(checked(spark, root), keep=["skills"])
    return pay.estimated_pay(facts, F.col("vacancy_id") % 5 == 0)


def merge_skills(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The skill mart's day with every skill counted once, however its name is spelled."""
    wh = open_warehouse(spark, root, "merge-skills")
    pipeline.build_core(wh, as_of)
    pipeline.merge_skills(wh)
    pipeline.rebuild_marts(wh, as_of, names=("skills_stats",))
    return wh.mart("skills_stats").where(F.col("stat_date") == F.lit(as_of.date()))


def skills_from_text(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Skills that postings name in their texts, linked where their own list lacks them."""
    wh = open_warehouse(spark, root, "named-skills")
    pipeline.build_core(wh, as_of)
    return pipeline.skills_from_text(wh, as_of)


def skill_premium(spark: SparkSession, root: str) -> DataFrame:
    """How much more a posting pays for asking for a skill."""
    facts = checkpointed(conform_vacancies(checked(spark, root), keep=["skills"]))
    pooled = facts.groupBy("vacancy_id").agg(F.flatten(F.collect_set("skills")).alias("skills"))
    return pay.skill_factors(facts, pooled.select("vacancy_id", skills.merged_skills("skills").alias("skills")))


def field_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields that each source's documents carry, week by week."""
    return drift.field_drift(inputs(spark, root, "staged_docs"))


def assign_roles(spark: SparkSession, root: str) -> DataFrame:
    """The search role of every posting; every fifth landed one is held out to check them."""
    return roles.assigned_roles(inputs(spark, root, "staged_docs"), inputs(spark, root, "feed_lines"),
                                F.col("vacancy_id") % 5 == 0)


def rollback_load(spark: SparkSession, root: str, source: str = "hh.ru", ds: dt.date = dt.date(2026, 5, 26),
                  first: dt.date = dt.date(2026, 5, 25), last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Stage the landing days in order, build core and marts, then undo one day's load of one source."""
    wh, feed = open_warehouse(spark, root, "rollback"), inputs(spark, root, "feed_lines")
    for day in landing_days(first, last):
        pipeline.ingest_feed(wh, feed.where(F.col("ds") == F.lit(day)), at_noon(day))
    pipeline.build_core(wh, at_noon(last))
    pipeline.rebuild_marts(wh, at_noon(last))
    return pipeline.rollback_load(wh, feed, source, ds, at_noon(last))
