"""Demand views over the conformed fact: pay bands and hiring pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestar.operators.aggregates import base_salary, median_of_counts, null_safe_join, value_counts

# Upper edges (exclusive) of the monthly rouble pay bands, with their labels;
# the last label is open-ended.
BAND_EDGES = (50000, 100000, 200000, 300000, 500000)
BAND_LABELS = ("<50k", "50k-100k", "100k-200k", "200k-300k", "300k-500k", "500k+")
UNKNOWN_BAND = "unknown"


def salary_band(base) -> F.Column:
    expr = F.when(base.isNull(), F.lit(UNKNOWN_BAND))
    for edge, label in zip(BAND_EDGES, BAND_LABELS):
        expr = expr.when(base < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(BAND_LABELS[-1]))


def salary_bands(fact: DataFrame) -> DataFrame:
    """Postings and distinct companies per city and pay band of the base salary."""
    rows = fact.withColumn("band", salary_band(base_salary(fact)))
    return rows.groupBy("city_name", "band").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("company_name").alias("companies"))


def hiring_velocity(fact: DataFrame, window_days: int = 7) -> DataFrame:
    """Postings per company and publication day, with the total over that day
    and the ``window_days - 1`` days before it.

    Rows are first reduced to one per (company, day), so the range window
    only ever sees one row per day a company published on."""
    daily = (fact.where(F.col("company_name").isNotNull() & F.col("published_at").isNotNull())
             .groupBy("company_name", F.to_date("published_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("postings")))
    trailing = (Window.partitionBy("company_name").orderBy(F.unix_date("day"))
                .rangeBetween(-(window_days - 1), 0))
    return daily.withColumn("postings_7d", F.sum("postings").over(trailing))


def weekly_skill_demand(rows: DataFrame) -> DataFrame:
    """Per skill and publication week (weeks start on Monday): postings and the
    exact median base rouble salary.  ``rows`` are star-join rows (fact rows
    with their skill links); rows without a publication time are left out."""
    dated = (rows.where(F.col("published_at").isNotNull())
             .withColumn("week", F.to_date(F.date_trunc("week", F.col("published_at")))))
    keys = ["skill_name", "week"]
    amounts = value_counts(dated, keys, base_salary(dated))
    counts = amounts.groupBy(*keys).agg(F.sum("_rows").alias("postings"))
    med = median_of_counts(amounts, keys).drop("n")
    out = null_safe_join(counts, med, keys, "left")
    return out.select("skill_name", "week", "postings", F.col("median").alias("median_salary"))
