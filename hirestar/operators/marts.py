"""The three daily marts: pay and demand per skill, per company and per city.

The marts are drawn from the conformed fact (names in place of dimension ids)
and the skill links.  Those with medians first write a pay profile, a small
table of counts and sums per group and amount, and take everything from it.
``stat_date`` is the date of the run's ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from hirestar.functions.time import date_lit
from hirestar.operators.aggregates import (
    median_of_counts, midpoint_mean, null_safe_join, pay_profile, profile_mean, total_of, with_total,
)
from hirestar.operators.bridge import star_join
from hirestar.operators.conform import active_recent

SKILLS_STATS_COLUMNS = (
    "stat_date", "skill_name", "city_name", "vacancy_count", "avg_salary_from",
    "avg_salary_to", "median_salary", "min_salary", "max_salary", "junior_count",
    "middle_count", "senior_count", "remote_count", "office_count")
COMPANY_STATS_COLUMNS = (
    "stat_date", "company_name", "active_vacancies", "avg_salary", "max_salary", "cities_count")
MARKET_DYNAMICS_COLUMNS = (
    "stat_date", "city_name", "is_total", "total_vacancies", "active_companies", "avg_salary",
    "median_salary", "remote_vacancies", "office_vacancies", "junior_vacancies",
    "middle_vacancies", "senior_vacancies")
BUCKETS = ("junior", "middle", "senior", "remote", "office")


def skills_stats(fact: DataFrame, links: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per skill and city: counts, mean, median and range of rouble salaries."""
    keys = ["skill_name", "city_name"]
    profile = pay_profile(star_join(fact, links), keys, rules)
    agg = profile.groupBy(*keys).agg(
        F.sum("_rows").alias("vacancy_count"),
        profile_mean("low").alias("avg_salary_from"),
        profile_mean("high").alias("avg_salary_to"),
        F.min("lowest").alias("min_salary"),
        F.max("highest").alias("max_salary"),
        *(F.sum(c).alias(f"{c}_count") for c in BUCKETS))
    med = median_of_counts(profile, keys).drop("n")
    out = null_safe_join(agg, med, keys, "left")
    return out.select(
        date_lit(as_of.date()).alias("stat_date"), "skill_name",
        F.coalesce("city_name", F.lit(rules.unknown_city_label)).alias("city_name"),
        "vacancy_count", "avg_salary_from", "avg_salary_to",
        F.col("median").alias("median_salary"), "min_salary", "max_salary",
        "junior_count", "middle_count", "senior_count", "remote_count", "office_count")


def company_stats(fact: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per company over the recent window: postings, mean midpoint, top pay, cities."""
    rows = active_recent(fact, as_of, rules.recent_days).where(F.col("company_name").isNotNull())
    return rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("active_vacancies"),
        midpoint_mean(F.col("salary_from_rub"), F.col("salary_to_rub")).alias("avg_salary"),
        F.max("salary_to_rub").alias("max_salary"),
        F.count_distinct("city_name").alias("cities_count"),
    ).select(date_lit(as_of.date()).alias("stat_date"), *COMPANY_STATS_COLUMNS[1:])


def market_dynamics(fact: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per city and overall; the total exists even with no facts.

    Cities are summed up first, and the total is drawn from their sums.  Only the
    distinct companies need a second look at the fact, at two of its columns."""
    active = fact.where(F.col("is_active"))
    keys = ["city_name", "is_total"]
    profile = with_total(pay_profile(active, ["city_name"], rules), "city_name")
    agg = profile.groupBy(*keys).agg(
        total_of("_rows").alias("total_vacancies"),
        profile_mean("both").alias("avg_salary"),
        *(total_of(c).alias(f"{c}_vacancies") for c in BUCKETS))
    companies = (with_total(active.select("city_name", "company_name").distinct(), "city_name")
                 .groupBy(*keys).agg(F.count_distinct("company_name").alias("active_companies")))
    out = null_safe_join(null_safe_join(agg, companies, keys), median_of_counts(profile, keys).drop("n"), keys)
    return out.select(
        date_lit(as_of.date()).alias("stat_date"),
        F.coalesce("city_name", F.lit(rules.all_cities_label)).alias("city_name"),
        "is_total", "total_vacancies", "active_companies", "avg_salary",
        F.col("median").alias("median_salary"), "remote_vacancies", "office_vacancies",
        "junior_vacancies", "middle_vacancies", "senior_vacancies")
