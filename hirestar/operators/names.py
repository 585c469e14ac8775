"""Companies whose names are spelled in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.functions.text import plain_name


def merged_names(names: DataFrame) -> DataFrame:
    """``names``, one row each with their ``postings``, with the name that they are merged into.

    Names that differ only in case or white space belong together.  The one with
    the most postings stands for all, the smallest of those with equally many;
    ``merged_postings`` counts the postings of all.  Punctuation, accents and legal
    forms tell companies apart."""
    keyed = names.withColumn("_plain", plain_name(F.col("name")))
    groups = keyed.groupBy("_plain").agg(
        F.min(F.struct((-F.col("postings")).alias("fewest"), "name")).alias("_first"),
        F.sum("postings").alias("merged_postings"))
    return keyed.join(groups, "_plain").select(*names.columns, F.col("_first.name").alias("merged_name"), "merged_postings")
