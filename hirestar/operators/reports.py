"""Run reports: loader throughput, source readiness, rejects and row counts."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.operators.quality import rejected
from hirestar.sources.landing import parse_lines
from hirestar.sources.workbook import nest_flat_rows

READINESS_SOURCES = ("theirstack_extraction_dag", "hh_synth_load_dag")


def load_report(batches: DataFrame) -> DataFrame:
    """Per source, day, search and target: batches, rows and rows per second.

    A batch logged twice counts once.  Seconds add up only finished batches."""
    distinct = batches.distinct()
    secs = F.expr("timestampdiff(MICROSECOND, started_at, finished_at)") / F.lit(1e6)
    agg = distinct.groupBy("source", "ds", "search", "target").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("extracted").alias("extracted"),
        F.sum("loaded").alias("loaded"),
        F.sum(F.coalesce("failed", F.lit(0))).alias("failed"),
        F.sum(secs).alias("seconds"))
    rate = F.when(F.coalesce(F.col("seconds"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.col("loaded") / F.col("seconds"))
    return agg.select("source", "ds", "search", "target", "batches", "extracted", "loaded",
                      "failed", "seconds", (F.col("failed") == 0).alias("success"),
                      rate.alias("rows_per_second"))


def source_readiness(run_log: DataFrame, required: Sequence[str] = READINESS_SOURCES,
                     window: dt.timedelta = dt.timedelta(minutes=15),
                     check_time: dt.time = dt.time(2, 30)) -> DataFrame:
    """For each day from the first to the last run, whether every required
    source had a successful run in the window before that day's check.

    A run can only satisfy the checks whose window covers it; those check days
    are computed per run, so runs meet checks through an equi-join on
    (source, day) instead of a range join."""
    offset = dt.timedelta(hours=check_time.hour, minutes=check_time.minute,
                          seconds=check_time.second)
    offset_us = int(offset.total_seconds() * 1e6)
    window_us = int(window.total_seconds() * 1e6)
    runs = run_log.where((F.col("run_state") == "success") & F.col("source").isin(*required))
    shifted = F.timestamp_add("MICROSECOND", F.lit(-offset_us), F.col("run_at"))
    first_day = F.to_date(shifted)
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(window_us), shifted))
    cand = runs.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    check_at = F.timestamp_add("MICROSECOND", F.lit(offset_us), F.col("day").cast("timestamp_ntz"))
    start = F.timestamp_add("MICROSECOND", F.lit(-window_us), check_at)
    cand = cand.where((F.col("run_at") >= start) & (F.col("run_at") <= check_at))
    latest = cand.groupBy("day", "source").agg(
        F.max_by(F.struct("run_id", "task_state"), F.struct("run_at", "run_id")).alias("_r"))

    bounds = run_log.agg(F.min(F.to_date("run_at")).alias("lo"), F.max(F.to_date("run_at")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    checks = days.select("day", F.explode(F.array(*[F.lit(s) for s in required])).alias("source"))
    joined = checks.join(latest, ["day", "source"], "left")
    state = F.col("_r.task_state")
    status = (F.when(F.col("_r").isNull(), F.lit("waiting"))
              .when(state == "success", F.lit("ready"))
              .when(state.isin("failed", "skipped", "running"), F.lit("failed"))
              .otherwise(F.lit("waiting")))
    per_source = joined.select("day", "source", F.col("_r.run_id").alias("run_id"), status.alias("status"))
    ready = per_source.groupBy("day").agg(F.bool_and(F.col("status") == "ready").alias("all_ready"))
    return per_source.join(ready, "day")


def reject_report(feed: DataFrame, sheet: DataFrame, checked: DataFrame) -> DataFrame:
    """Rejected inputs per stage, source and reason."""
    landing = parse_lines(feed).where(F.col("error").isNotNull()).select(
        F.lit("landing").alias("stage"), "source", F.col("error").alias("reason"))
    workbook = nest_flat_rows(sheet).where(F.col("error").isNotNull()).select(
        F.lit("workbook").alias("stage"), F.lit("synthetic_hh").alias("source"),
        F.col("error").alias("reason"))
    staging = rejected(checked).select(
        F.lit("staging").alias("stage"), "source", F.explode("reasons").alias("reason"))
    return (landing.unionByName(workbook).unionByName(staging)
            .groupBy("stage", "source", "reason").agg(F.count(F.lit(1)).alias("items")))


def table_count(tables: dict) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
