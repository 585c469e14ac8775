"""Jobs reporting on loads, readiness, rejects and table sizes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hirestar.operators import reports
from hirestar.plans.common import checked, inputs
from hirestar.sources.tables import INPUT_TABLES


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Loader batches summarised per source, day, search and target."""
    return reports.load_report(inputs(spark, root, "load_batches"))


def source_readiness(spark: SparkSession, root: str,
                     required=reports.READINESS_SOURCES,
                     window: dt.timedelta = dt.timedelta(minutes=15),
                     check_time: dt.time = dt.time(2, 30)) -> DataFrame:
    """Per day, whether the required sources loaded recently enough."""
    return reports.source_readiness(inputs(spark, root, "run_log"), required, window, check_time)


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines, rows and documents per stage, source and reason."""
    return reports.reject_report(inputs(spark, root, "feed_lines"),
                                 inputs(spark, root, "sheet_rows"), checked(spark, root))


def table_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each input table."""
    return reports.table_count({name: inputs(spark, root, name) for name in INPUT_TABLES})
