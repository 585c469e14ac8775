"""Stage landed feed files as they arrive.

A file stream picks up new landing files without rereading old ones; each
micro-batch runs the batch staging rules against staging as it stands, so a
key staged earlier is skipped and, within a batch, the first line by (ds,
file_path, line_no) wins.  Progress lives in the checkpoint and the staged
rows in the staging table, so a micro-batch that is run again after a stop
finds its keys staged and adds nothing: no row is lost or staged twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirestar.config import DEFAULT_RULES, Rules
from hirestar.plans import pipeline
from hirestar.plans.warehouse import Warehouse

FEED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("search", T.StringType()),
    T.StructField("line", T.StringType()),
])


def _batch_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def stream_feed_to_staging(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                           files_per_batch: int = 1, rules: Rules = DEFAULT_RULES,
                           batch_time=_batch_time) -> None:
    """Stage every landed file not yet processed, then stop.

    ``landing`` is a path (or glob) of Parquet files holding feed lines;
    files are taken oldest first, ``files_per_batch`` at a time.  Each row
    staged gets the micro-batch's time as ``loaded_at``."""

    def stage_batch(lines: DataFrame, epoch_id: int) -> None:
        lines = lines.persist()
        try:
            pipeline.ingest_feed(wh, lines, batch_time(), rules)
        finally:
            lines.unpersist()

    query = (spark.readStream.schema(FEED_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch)
             .option("latestFirst", "false")
             .parquet(landing)
             .writeStream.foreachBatch(stage_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
