"""The conformed vacancy fact: one row per valid posting in one schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF
from hirestar.functions.time import timestamp_lit
from hirestar.operators.extract import money
from hirestar.operators.quality import accepted

FACT_COLUMNS = (
    "vacancy_id", "source", "title", "company_name", "city_name",
    "salary_from", "salary_to", "salary_currency", "salary_gross",
    "salary_from_rub", "salary_to_rub", "experience_level", "employment_type",
    "schedule", "remote_possible", "published_at", "is_active",
    "created_at", "updated_at",
)


def conform_vacancies(checked: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      keep: Sequence[str | Column] = ()) -> DataFrame:
    """Accepted documents with an integer id, as fact rows carrying names.

    ``keep`` names more columns of ``checked`` to carry along.

    ``salary_gross`` is false in every row, and every fact is active; the
    audit timestamps are the run's ``as_of``."""
    stamp = timestamp_lit(as_of)
    return accepted(checked).where(F.col("int_id").isNotNull()).select(
        F.col("int_id").alias("vacancy_id"), "source", "title",
        "company_name", "city_name",
        money(F.col("salary_from_x")).alias("salary_from"),
        money(F.col("salary_to_x")).alias("salary_to"),
        "salary_currency",
        F.lit(False).alias("salary_gross"),
        money(F.col("salary_from_rub_x")).alias("salary_from_rub"),
        money(F.col("salary_to_rub_x")).alias("salary_to_rub"),
        "experience_level", "employment_type", "schedule", "remote_possible",
        "published_at",
        F.lit(True).alias("is_active"),
        stamp.alias("created_at"), stamp.alias("updated_at"), *keep,
    )


def recent_cutoff(as_of: dt.datetime, days: int):
    return timestamp_lit(as_of - dt.timedelta(days=days))


def active_recent(fact: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Active rows published at or after ``as_of - days``; no upper bound."""
    return fact.where(F.col("is_active") & (F.col("published_at") >= recent_cutoff(as_of, days)))
