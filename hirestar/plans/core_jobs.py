"""Jobs that build the star schema and the marts from a folder of input tables.

Jobs that only describe a step (dimension growth, keys, lookups, the bridge)
return lazy DataFrames.  Jobs that stand for a stored step (the core build,
mart rebuilds, publishing) run it against a fresh warehouse under the shared
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from hirestar.operators import dimensions, trends
from hirestar.operators.bridge import name_links, rebuild_bridge as _rebuild_bridge
from hirestar.operators.bridge import star_join as _star_join
from hirestar.operators.conform import conform_vacancies
from hirestar.operators.joins import checkpointed
from hirestar.plans import pipeline
from hirestar.plans.common import checked, checked_once, inputs, open_warehouse
from hirestar.schemas import VACANCY_SKILLS


def grow_companies(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Known companies plus one row per unseen company name."""
    grown = dimensions.grow_companies(checked(spark, root), inputs(spark, root, "known_companies"), as_of)
    return grown.select("company_id", "name", "industry")


def grow_cities(spark: SparkSession, root: str) -> DataFrame:
    """Known cities plus one row per unseen city name."""
    return dimensions.grow_cities(checked(spark, root), inputs(spark, root, "known_cities"))


def grow_skills(spark: SparkSession, root: str) -> DataFrame:
    """Known skills plus one row per unseen skill name."""
    return dimensions.grow_skills(checked(spark, root), inputs(spark, root, "known_skills"))


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate ids of the new company names."""
    known = inputs(spark, root, "known_companies")
    new = dimensions.new_companies(checked(spark, root), known)
    keyed = dimensions.assign_keys(new, "name", "company_id", known.select("company_id"), "company")
    return keyed.select("name", "company_id")


def lookup_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Company and city ids of every fact row, by exact name."""
    docs = checked_once(spark, root)
    companies = dimensions.grow_companies(docs, inputs(spark, root, "known_companies"))
    cities = dimensions.grow_cities(docs, inputs(spark, root, "known_cities"))
    return dimensions.lookup_dimensions(conform_vacancies(docs), companies, cities)


def _links(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    skills = dimensions.grow_skills(docs, inputs(spark, root, "known_skills"))
    empty = spark.createDataFrame([], VACANCY_SKILLS)
    return name_links(_rebuild_bridge(empty, docs, skills), skills)


def rebuild_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Vacancy-skill links rebuilt from all of staging, shown by skill name."""
    return _links(spark, root, checked_once(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Active facts joined to their skill links, with their city."""
    docs = checked_once(spark, root)
    rows = _star_join(conform_vacancies(docs), _links(spark, root, docs))
    return rows.select("vacancy_id", "source", "skill_name", "city_name")


def approx_distinct_companies_by_skill(spark: SparkSession, root: str, exact_below: int = 1000) -> DataFrame:
    """Distinct hiring companies per skill: approximate for skills of many companies
    (HyperLogLog++), exact for those of fewer than ``exact_below``."""
    docs = checked_once(spark, root)
    rows = checkpointed(_star_join(conform_vacancies(docs), _links(spark, root, docs)).select("skill_name", "company_name"))
    rough = checkpointed(rows.groupBy("skill_name").agg(F.approx_count_distinct("company_name", 0.01).alias("approx_companies")))
    few = F.col("approx_companies") < exact_below
    exact = rows.join(rough.where(few), "skill_name", "left_semi").groupBy("skill_name").agg(
        F.count_distinct("company_name").alias("approx_companies"))
    return rough.where(~few).unionByName(exact)


def build_core_tables(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the five core tables from all of staging; row count of each."""
    wh = open_warehouse(spark, root, "core")
    pipeline.build_core(wh, as_of, rules)
    return pipeline.core_counts(wh)


def core_audit(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Core row counts built from staging alone, with empty starting dimensions."""
    wh = open_warehouse(spark, root, "core-audit", with_known=False)
    pipeline.build_core(wh, as_of)
    return pipeline.core_counts(wh)


def _mart_day(spark: SparkSession, root: str, mart: str, as_of: dt.datetime, rules: Rules) -> DataFrame:
    wh = open_warehouse(spark, root, mart)
    pipeline.build_core(wh, as_of, rules)
    pipeline.rebuild_marts(wh, as_of, rules, names=(mart,))
    return wh.mart(mart).where(F.col("stat_date") == F.lit(as_of.date()))


def skills_stats(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The skills_stats day for ``as_of``, as stored in the mart."""
    return _mart_day(spark, root, "skills_stats", as_of, rules)


def company_stats(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The company_stats day for ``as_of``, as stored in the mart."""
    return _mart_day(spark, root, "company_stats", as_of, rules)


def market_dynamics(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The market_dynamics day for ``as_of``, as stored in the mart."""
    return _mart_day(spark, root, "market_dynamics", as_of, rules)


def rebuild_marts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild all three marts for ``as_of``; rows each holds for that day."""
    wh = open_warehouse(spark, root, "marts")
    pipeline.build_core(wh, as_of)
    pipeline.rebuild_marts(wh, as_of)
    return pipeline.mart_counts(wh, as_of.date())


def mart_audit(spark: SparkSession, root: str,
               as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """Mart row counts for a day past every posting's recent window."""
    wh = open_warehouse(spark, root, "mart-audit")
    pipeline.build_core(wh)
    pipeline.rebuild_marts(wh, as_of)
    return pipeline.mart_counts(wh, as_of.date())


def serving_projection(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """skills_stats rows for ``as_of`` in serving columns and types."""
    rows = skills_stats(spark, root, as_of)
    return pipeline.serving_projection(rows, "skills_stats", as_of)


def publish_marts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  day: dt.date | None = None) -> DataFrame:
    """Build, rebuild and publish one day of every mart to serving."""
    wh = open_warehouse(spark, root, "publish")
    pipeline.build_core(wh, as_of)
    pipeline.rebuild_marts(wh, as_of)
    return pipeline.publish_marts(wh, as_of, day)


def run_daily(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole daily run over the input folder; row counts per layer and table."""
    wh = open_warehouse(spark, root, "daily")
    return pipeline.run_daily(wh, inputs(spark, root, "feed_lines"),
                              inputs(spark, root, "sheet_rows"), as_of)


def weekly_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Postings and exact median rouble pay per skill and publication week."""
    docs = checked_once(spark, root)
    return trends.weekly_skill_demand(_star_join(conform_vacancies(docs), _links(spark, root, docs)))
