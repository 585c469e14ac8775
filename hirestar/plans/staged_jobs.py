"""Jobs over the staging table alone: fields, checks, the fact and its summaries.

Each takes (spark, root), reads ``<root>/staged_docs.parquet`` and returns a
lazy DataFrame; nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from hirestar.operators import aggregates, extract, trends
from hirestar.operators.conform import active_recent as _active_recent
from hirestar.operators.conform import conform_vacancies as _conform_vacancies
from hirestar.operators.quality import check_constraints as _check_constraints
from hirestar.plans.common import checked, inputs


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return extract.parse_staged(inputs(spark, root, "staged_docs"))


def extract_company(spark: SparkSession, root: str) -> DataFrame:
    """Company name and industry of every staged document."""
    return extract.extract_company(_parsed(spark, root))


def extract_city(spark: SparkSession, root: str) -> DataFrame:
    """City and region of every staged document."""
    return extract.extract_city(_parsed(spark, root))


def explode_skills(spark: SparkSession, root: str) -> DataFrame:
    """One row per skill element of every staged document."""
    return extract.explode_skills(_parsed(spark, root))


def conform_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Integer id, title, experience level and employment type."""
    return extract.conform_attributes(_parsed(spark, root))


def monthly_salary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly salary bounds and currency."""
    return extract.monthly_salary(_parsed(spark, root))


def salary_to_rub(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly salary bounds in roubles."""
    return extract.salary_to_rub(_parsed(spark, root), rules)


def classify_schedule(spark: SparkSession, root: str) -> DataFrame:
    """remote, hybrid or office from the shape A flags."""
    return extract.classify_schedule(_parsed(spark, root))


def remote_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether remote work is possible, unknown kept as NULL."""
    return extract.remote_flag(_parsed(spark, root))


def parse_published_at(spark: SparkSession, root: str) -> DataFrame:
    """Publication time of every posting with an integer id."""
    return extract.parse_published_at(_parsed(spark, root))


def check_constraints(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rejected staged documents with every reason."""
    return _check_constraints(checked(spark, root, rules))


def conform_vacancies(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The conformed vacancy fact of all of staging."""
    return _conform_vacancies(checked(spark, root, rules), as_of)


def active_recent(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  days: int = 90) -> DataFrame:
    """Active facts published within ``days`` before ``as_of``."""
    fact = conform_vacancies(spark, root, as_of)
    return _active_recent(fact, as_of, days).select("vacancy_id", "source", "published_at")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (company_name, industry) pairs across staged documents."""
    rows = extract.extract_company(_parsed(spark, root))
    return (rows.where(F.col("company_name").isNotNull())
            .select("company_name", "industry").distinct())


def bucket_counts(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Seniority and work-mode counts per city."""
    return aggregates.bucket_counts(conform_vacancies(spark, root, rules=rules), rules)


def median_salary(spark: SparkSession, root: str) -> DataFrame:
    """Exact median base rouble salary per city."""
    return aggregates.median_salary(conform_vacancies(spark, root))


def average_salary(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean rouble salaries per city."""
    return aggregates.average_salary(conform_vacancies(spark, root))


def salary_range(spark: SparkSession, root: str) -> DataFrame:
    """Lowest lower bound and highest upper bound per company."""
    return aggregates.salary_range(conform_vacancies(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct companies per city and distinct cities per company."""
    return aggregates.distinct_counts(conform_vacancies(spark, root))


def with_grand_total(spark: SparkSession, root: str) -> DataFrame:
    """Posting counts per city plus a grand total."""
    return aggregates.with_grand_total(conform_vacancies(spark, root))


def approx_median_salary_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median base rouble salary per city from a quantile sketch."""
    fact = conform_vacancies(spark, root)
    return aggregates.approx_median(fact, ["city_name"], aggregates.base_salary(fact))


def salary_bands(spark: SparkSession, root: str) -> DataFrame:
    """Postings and companies per city and monthly rouble pay band."""
    return trends.salary_bands(conform_vacancies(spark, root))


def hiring_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Postings per company and publication day, with a trailing 7-day total."""
    return trends.hiring_velocity(conform_vacancies(spark, root))
