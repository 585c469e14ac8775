"""Files holding one JSON value each, such as a JSON array of documents.

Writing streams the group's documents as the lines of one file ('[' before the
first, ',' between, ']' after the last), sorted by the given order, so a
group never has to fit in memory as one value.  Files laid out like that are read
line by line, by several tasks where they are large; any other file is parsed as a
whole.  A top-level array is turned into one row per element.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestar.functions.json import parse_line, strip_bom
from hirestar.operators.joins import checkpointed


def write_json_documents(docs: DataFrame, by: Sequence[str], order: Sequence[str], path: str) -> None:
    """Write each group of ``by`` as one file holding a JSON array of the
    variant column ``_v``, elements in ``order``; folders are ``by`` partitions."""
    by, order = list(by), list(order)
    # A window keeps its groups whole; a repartition after a join may be planned away.
    group = Window.partitionBy(*by).orderBy(*order)
    text = F.concat(F.when(F.row_number().over(group) == 1, "[").otherwise(","), "_text",
                    F.when(F.lead(F.lit(True)).over(group).isNull(), "]").otherwise(""))
    (docs.select(*by, *order, F.to_json("_v").alias("_text"))
     .select(*by, *order, text.alias("value"))
     .sortWithinPartitions(*by, *order)
     .select(*by, "value")
     .write.mode("overwrite").partitionBy(*by).text(path))


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of each file's top-level array (position 0-based);
    a file holding another JSON value gives one row at position 0.  A file
    that is not valid JSON fails the read with its name; one of no bytes gives no row."""
    lines = checkpointed(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), strip_bom(F.col("value")).alias("_text")).select(
        "file_path", "block", "row", F.col("_text").startswith("[").alias("opens"), *_element(F.col("_text"))))
    place = F.struct("block", "row")
    others = lines.groupBy("file_path").agg(
        ((F.count("doc") == F.count("*")) & (F.count_if("opens") == 1) & (F.count_if("closes") == 1)
         & F.min_by("opens", place) & F.max_by("closes", place)).alias("listed")).where("not listed")
    names = [r.file_path for r in others.collect()]
    # The lines of a block are numbered without gaps.
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_path", "block").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "file_path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    listed = lines.where(~F.col("file_path").isin(names)).join(blocks, ["file_path", "block"]).select(
        "file_path", (F.col("row") + F.col("shift")).cast("int").alias("position"), "doc")
    return listed.unionByName(_whole_files(spark, path, names)) if names else listed


def _element(line: Column) -> list[Column]:
    """``doc``, the one array element on a line that begins with '[' or ',', and
    whether the line ``closes`` the array after it."""
    rest = F.when(line.startswith("[") | line.startswith(","), line.substr(F.lit(2), F.length(line)))
    alone = parse_line(rest)
    last = F.when(alone.isNull() & rest.endswith("]"), parse_line(rest.substr(F.lit(1), F.length(rest) - 1)))
    return [F.to_json(F.coalesce(alone, last)).alias("doc"), last.isNotNull().alias("closes")]


def _whole_files(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The elements of the named files, each parsed as one value."""
    invalid = F.raise_error(F.concat(F.lit("not valid JSON: "), "file_path"))
    files = (spark.read.text(path, wholetext=True)
             .where(F.col("_metadata.file_path").isin(names))
             .select(F.col("_metadata.file_path").alias("file_path"), parse_line(strip_bom(F.col("value"))).alias("_v"))
             .withColumn("_v", F.coalesce("_v", F.parse_json(invalid.cast("string")))))
    arr = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    elements = F.when(arr.isNotNull(), arr).otherwise(F.array(F.col("_v")))
    return files.select("file_path", F.posexplode(elements).alias("position", "_e")).select(
        "file_path", F.col("position").cast("int").alias("position"), F.to_json("_e").alias("doc"))
