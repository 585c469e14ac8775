"""Appending rows to an existing table: a Parquet folder or a JDBC table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

JDBC_BATCH_ROWS = 1000


def append_rows(spark: SparkSession, rows: DataFrame, target: str,
                jdbc_properties: dict | None = None) -> None:
    """Append ``rows`` to ``target``.

    Existing rows are never rewritten.  Empty input writes nothing.  A target
    that does not exist is an error raised before anything is written.  A
    ``jdbc:`` target is written with at most 1,000 rows per statement batch;
    ``jdbc_properties`` must then name the table under ``dbtable``."""
    if target.startswith("jdbc:"):
        props = dict(jdbc_properties or {})
        table = props.pop("dbtable")
        existing = spark.read.jdbc(target, table, properties=props)
        cols = existing.columns
        if rows.isEmpty():
            return
        props["batchsize"] = str(JDBC_BATCH_ROWS)
        rows.select(*cols).write.jdbc(target, table, mode="append", properties=props)
        return
    try:
        cols = spark.read.parquet(target).columns
    except AnalysisException as err:
        raise FileNotFoundError(f"unknown target table {target}") from err
    if rows.isEmpty():
        return
    rows.select(*cols).write.mode("append").parquet(target)
