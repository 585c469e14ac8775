"""Shared helpers: run tables in the shared folder and gapless numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestar.session import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs at most the
    tasks it was running, never the steps before this one.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row."""
    return F.transform(F.array(value), body)[0]


def learning_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """True for rows a model may learn from: crc32 of the id as text, mod folds."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out, F.lit(True))


def numbered(df: DataFrame, by: Sequence[str], name: str, slices: int | None = None) -> DataFrame:
    """Add ``name``: a gapless number from 0 inside each group of ``by``.

    A group is cut into hash slices; rows are numbered inside their slice and
    shifted by the sizes of the slices before it, so no task ever holds a
    whole group.  ``df`` should be a stored table, as it is read twice.  The
    order is that of the row hash, so equal tables are numbered alike.
    """
    slices = slices or 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, "_slice"]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (sliced.groupBy(*keys).count()
              .select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")))
    within = Window.partitionBy(*keys).orderBy(*df.columns)
    return (sliced.withColumn("_row", F.row_number().over(within) - 1)
            .join(shifts, keys)
            .select(*df.columns, (F.col("_row") + F.col("_shift")).cast("long").alias(name)))
