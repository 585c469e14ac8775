"""Jobs that build or replay mart history over several days.

Days are replayed strictly in order: each day stages what landed for it,
rebuilds the core and replaces that day of the marts.  Progress is recorded
per completed day, so a stopped replay resumes after the last completed one.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from hirestar.functions.time import date_lit, timestamp_lit
from hirestar.operators.conform import conform_vacancies
from hirestar.operators.quality import checked_documents
from hirestar.operators.staging import FEED_ORDER, feed_candidates, pick_per_key
from hirestar.plans import pipeline
from hirestar.plans.common import DIMENSION_TABLES, inputs, open_warehouse
from hirestar.plans.warehouse import Warehouse
from hirestar.session import new_run_dir
from hirestar.sources.tables import table_path

NOON = dt.time(12, 0)


def landing_days(first: dt.date, last: dt.date) -> list:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def at_noon(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, NOON)


# ---- replays ------------------------------------------------------------------

def completed_days(wh: Warehouse, job: str) -> set:
    return {r.day for r in wh.progress(job).collect()}


def mark_completed(wh: Warehouse, job: str, day: dt.date) -> None:
    wh.spark.range(1).select(date_lit(day).alias("day")).write.mode("append").parquet(
        f"{wh.root}/progress/{job}")


def replay_days(wh: Warehouse, feed: DataFrame, sheet: DataFrame, days: Iterable[dt.date],
                marts=("company_stats",), rules: Rules = DEFAULT_RULES) -> None:
    """For each day in order: stage that day's landed lines and workbooks,
    build the core and replace the day in ``marts``; skip completed days."""
    done = completed_days(wh, "replay")
    for day in sorted(days):
        if day in done:
            continue
        as_of = at_noon(day)
        pipeline.ingest_feed(wh, feed.where(F.col("ds") == date_lit(day)), as_of, rules)
        pipeline.ingest_sheet(wh, sheet.where(F.col("workbook").contains(day.isoformat())), as_of)
        pipeline.build_core(wh, as_of, rules, incremental=True)
        if marts:
            pipeline.rebuild_marts(wh, as_of, rules, names=marts)
        mark_completed(wh, "replay", day)


def backfill_mart_history(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 5, 25),
                          last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Company mart history of a day-by-day replay of the landing days."""
    wh = open_warehouse(spark, root, "backfill")
    replay_days(wh, inputs(spark, root, "feed_lines"), inputs(spark, root, "sheet_rows"),
                landing_days(first, last))
    return wh.mart("company_stats")


def two_day_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage two landing periods in turn and rerun the second; rows added."""
    wh = open_warehouse(spark, root, "two-day")
    feed = inputs(spark, root, "feed_lines")
    day_one = feed.where(F.col("ds").between(date_lit(dt.date(2026, 5, 25)), date_lit(dt.date(2026, 5, 28))))
    day_two = feed.where(F.col("ds").between(date_lit(dt.date(2026, 5, 29)), date_lit(dt.date(2026, 5, 31))))
    added = [pipeline.ingest_feed(wh, day_one, dt.datetime(2026, 5, 28, 12))]
    added.append(pipeline.ingest_feed(wh, day_two, dt.datetime(2026, 5, 31, 12)))
    added.append(pipeline.ingest_feed(wh, day_two, dt.datetime(2026, 5, 31, 12)))
    out = added[0]
    for frame in added[1:]:
        out = out.unionByName(frame)
    return out


# ---- changes between stored days -------------------------------------------------

def mart_history(spark: SparkSession, root: str, mart: str, days: Iterable[dt.date]) -> DataFrame:
    """A mart as it stood on each day: stored day by day, each over the core of
    what was staged by noon of that day."""
    history = Warehouse.create(spark, new_run_dir(spark, "history"))
    staged = inputs(spark, root, "staged_docs")
    for day in sorted(set(days)):
        path = new_run_dir(spark, "staged-by")
        staged.where(F.col("loaded_at") <= timestamp_lit(at_noon(day))).write.parquet(path)
        past = Warehouse.create(spark, new_run_dir(spark, "past"), [path], _known_paths(root))
        pipeline.build_core(past, at_noon(day))
        rows = pipeline.compute_marts(past.core(), at_noon(day), names=(mart,))[mart]
        history.replace_snapshot(mart, rows, day)
    return history.mart(mart)


def company_changes(history: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Companies that ``company_stats`` holds on exactly one of two days."""
    change = F.when(F.max("stat_date") == date_lit(to_date), "appeared").otherwise("disappeared")
    return (history.where(F.col("stat_date").isin(from_date, to_date)).groupBy("company_name")
            .agg(F.countDistinct("stat_date").alias("days"), change.alias("change"),
                 F.max("active_vacancies").alias("active_vacancies"))
            .where((F.col("days") == 1) & F.lit(from_date != to_date)).drop("days"))


def company_churn(spark: SparkSession, root: str, from_date: dt.date = dt.date(2026, 3, 31),
                  to_date: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Companies that began or stopped hiring between two days."""
    return company_changes(mart_history(spark, root, "company_stats", (from_date, to_date)), from_date, to_date)


def weekly_changes(history: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Each of the ``days`` of ``skills_stats`` against the day a week before.

    A day without rows counts as one where nothing was asked for.
    Every row is counted once for its own day and once, as the earlier side,
    for the day a week later, so one aggregate sees both."""
    cols = ["skill_name", "city_name"]
    now = history.select("stat_date", *cols, "vacancy_count", "median_salary",
                         F.lit(0).cast("long").alias("old_count"), F.lit(None).cast("decimal(12,2)").alias("old_median"))
    before = history.select(F.date_add("stat_date", 7).alias("stat_date"), *cols, F.lit(0).cast("long"),
                            F.lit(None).cast("decimal(12,2)"), "vacancy_count", "median_salary")
    pairs = now.union(before).where(F.col("stat_date").isin(list(days)))
    by_city = pairs.groupBy("stat_date", *cols).agg(
        F.sum("vacancy_count").alias("vacancy_count"), F.sum("old_count").alias("old_count"),
        F.max("median_salary").alias("median_salary"), F.max("old_median").alias("old_median"))
    by_skill = pairs.groupBy("stat_date", "skill_name").agg(
        F.sum("vacancy_count").alias("skill_count"),
        (F.sum("vacancy_count") - F.sum("old_count")).alias("skill_change"))
    return by_city.join(by_skill, ["stat_date", "skill_name"]).select(
        "stat_date", *cols, "vacancy_count", (F.col("vacancy_count") - F.col("old_count")).alias("count_change"),
        "median_salary", (F.col("median_salary") - F.col("old_median")).alias("median_change"),
        "skill_count", "skill_change")


def skills_trend(spark: SparkSession, root: str, last: dt.date = dt.date(2026, 5, 24), weeks: int = 5) -> DataFrame:
    """How demand and pay per skill and city moved from week to week.

    The first of the Sundays is only compared with."""
    sundays = [last - dt.timedelta(weeks=i) for i in range(weeks)]
    return weekly_changes(mart_history(spark, root, "skills_stats", sundays), sundays[:-1])


# ---- snapshots ------------------------------------------------------------------

def _core_warehouse(spark: SparkSession, root: str, name: str) -> Warehouse:
    wh = open_warehouse(spark, root, name)
    pipeline.build_core(wh)
    return wh


def replace_snapshot(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """skills_stats history where the last day is rebuilt from older staging only."""
    wh = _core_warehouse(spark, root, "snapshot")
    for day in (dt.date(2026, 5, 31), dt.date(2026, 6, 1)):
        pipeline.rebuild_marts(wh, at_noon(day), names=("skills_stats",))
    older_path = new_run_dir(spark, "staging-before")
    (inputs(spark, root, "staged_docs").where(F.col("loaded_at") < timestamp_lit(cutoff))
     .write.parquet(older_path))
    older = Warehouse.create(spark, new_run_dir(spark, "snapshot-older"), [older_path],
                             _known_paths(root))
    pipeline.build_core(older)
    as_of = at_noon(dt.date(2026, 6, 1))
    rows = pipeline.compute_marts(older.core(), as_of, names=("skills_stats",))["skills_stats"]
    wh.replace_snapshot("skills_stats", rows, as_of.date())
    return wh.mart("skills_stats")


def _known_paths(root: str) -> dict:
    return {k: table_path(root, v) for k, v in DIMENSION_TABLES.items()}


def scan_snapshot(spark: SparkSession, root: str, ds: dt.date = dt.date(2026, 5, 30)) -> DataFrame:
    """One day of a market_dynamics history of three days."""
    wh = _core_warehouse(spark, root, "scan")
    for day in landing_days(dt.date(2026, 5, 29), dt.date(2026, 5, 31)):
        pipeline.rebuild_marts(wh, at_noon(day), names=("market_dynamics",))
    return wh.mart("market_dynamics").where(F.col("stat_date") == date_lit(ds))


def publish_mart(spark: SparkSession, root: str, scope: str = "day") -> DataFrame:
    """Publish two days of company_stats in turn; all serving rows afterwards."""
    wh = _core_warehouse(spark, root, "publish-mart")
    for day in (dt.date(2026, 5, 30), dt.date(2026, 5, 31)):
        pipeline.rebuild_marts(wh, at_noon(day), names=("company_stats",))
    for day in (dt.date(2026, 5, 30), dt.date(2026, 5, 31)):
        pipeline.publish_mart(wh, "company_stats", day, at_noon(day), scope)
    return wh.serving("company_stats").drop("stat_month")


def sorted_layout(spark: SparkSession, root: str) -> DataFrame:
    """A week of market_dynamics stored by month and day, read back."""
    wh = _core_warehouse(spark, root, "layout")
    for day in landing_days(dt.date(2026, 5, 25), dt.date(2026, 5, 31)):
        pipeline.rebuild_marts(wh, at_noon(day), names=("market_dynamics",))
        pipeline.publish_mart(wh, "market_dynamics", day, at_noon(day))
    return wh.serving("market_dynamics").select(
        "stat_month", "stat_date", "city_name", "is_total", "total_vacancies")


# ---- fact maintenance -----------------------------------------------------------

def upsert_vacancies(spark: SparkSession, root: str,
                     existing_as_of: dt.datetime = dt.datetime(2026, 5, 25),
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Replace fact rows whose posting arrived again in the feed, add new ones.

    The new fact is written to a new folder, never over the files it reads."""
    existing = conform_vacancies(checked_documents(inputs(spark, root, "staged_docs")), existing_as_of)
    feed_docs = pick_per_key(feed_candidates(inputs(spark, root, "feed_lines")), FEED_ORDER, last=True)
    incoming = conform_vacancies(checked_documents(feed_docs), as_of)
    out = upsert(existing, incoming)
    path = new_run_dir(spark, "vacancies")
    out.write.parquet(path)
    return spark.read.parquet(path)


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing rows whose key is not incoming, plus every incoming row."""
    keys = ["vacancy_id", "source"]
    kept = existing.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))
