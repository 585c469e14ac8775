"""Staging: add each posting key once, whatever repeats in the feed.

The staging table is keyed by (vacancy_id, source).  A key already staged is
never restaged (the first write wins); among new copies the first by the
input's natural order wins, so a run is repeatable.  The merge variant lets
the latest version win instead.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from hirestar.functions.time import timestamp_lit
from hirestar.operators.joins import keys_present
from hirestar.sources.landing import feed_objects, trim_document
from hirestar.sources.workbook import nested_workbooks

KEY = ["vacancy_id", "source"]
STAGING_COLUMNS = ("vacancy_id", "source", "raw_json", "loaded_at")
FEED_ORDER = ("ds", "file_path", "line_no")
SHEET_ORDER = ("workbook", "row_no")


def feed_candidates(feed: DataFrame, trim: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Feed documents ready to stage: key, order columns and raw_json.

    Shape A documents are trimmed to the keys the transform reads."""
    docs = feed_objects(feed)
    doc = docs["_v"]
    if trim:
        doc = F.when(F.col("source") == "theirstack", trim_document(doc, rules)).otherwise(doc)
    return docs.select("vacancy_id", "source", *FEED_ORDER, "search",
                       F.to_json(doc).alias("raw_json"))


def sheet_candidates(nested: DataFrame) -> DataFrame:
    """Documents of ``nested_workbooks`` ready to stage."""
    return nested.where(F.col("error").isNull()).select("vacancy_id",
                         F.lit("synthetic_hh").alias("source"), *SHEET_ORDER,
                         F.col("doc").alias("raw_json"))


def pick_per_key(docs: DataFrame, order: Sequence[str], last: bool = False) -> DataFrame:
    """One document per key: the first (or last) by ``order``.

    ``min``/``max`` of a struct is an ordinary partial aggregate, so a key
    repeated on many lines is reduced map-side before the shuffle."""
    pick = F.max if last else F.min
    chosen = docs.groupBy(*KEY).agg(pick(F.struct(*order, "raw_json")).alias("_p"))
    return chosen.select(*KEY, F.col("_p.raw_json").alias("raw_json"))


def stage_new(candidates: DataFrame, staged: DataFrame, order: Sequence[str],
              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows to append: keys not staged yet, the first copy of each.

    Staging is probed with the candidates' keys (see ``keys_present``), so a
    day's staging never shuffles the whole staging table."""
    firsts = pick_per_key(candidates, order)
    known = keys_present(staged, firsts, KEY)
    new = firsts.join(known, KEY, "left_anti")
    return new.select(*KEY, "raw_json", timestamp_lit(as_of).alias("loaded_at"))


def canonical_json(text) -> F.Column:
    """JSON text in one canonical form (sorted keys), to compare documents."""
    return F.to_json(F.try_parse_json(text))


def latest_version_restage(candidates: DataFrame, staged: DataFrame,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows to merge: new keys ('insert') and keys whose document changed ('update')."""
    latest = pick_per_key(candidates, FEED_ORDER, last=True)
    known = keys_present(staged, latest, KEY)
    current = staged.join(known, KEY, "left_semi").select(*KEY, F.col("raw_json").alias("_staged"))
    joined = latest.join(current, KEY, "left")
    action = (F.when(F.col("_staged").isNull(), F.lit("insert"))
              .when(~canonical_json(F.col("_staged")).eqNullSafe(canonical_json(F.col("raw_json"))),
                    F.lit("update")))
    return (joined.withColumn("action", action).where(F.col("action").isNotNull())
            .select(*KEY, "raw_json", timestamp_lit(as_of).alias("loaded_at"), "action"))


def merge_staging(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Staging after a merge: changed keys replaced, new keys added."""
    kept = staged.join(changes.select(*KEY), KEY, "left_anti")
    return kept.select(*STAGING_COLUMNS).unionByName(changes.select(*STAGING_COLUMNS))


def union_sources(feed: DataFrame, sheet: DataFrame) -> DataFrame:
    """Feed documents and spreadsheet documents in one frame, tagged by source."""
    lines = feed_objects(feed).select(
        F.col("file_path").alias("origin"), F.col("line_no").alias("position"),
        "source", "vacancy_id")
    rows = sheet_candidates(nested_workbooks([sheet])).select(
        F.col("workbook").alias("origin"), F.col("row_no").alias("position"),
        "source", "vacancy_id")
    return lines.unionByName(rows)


def batch_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Keys landed on two or more lines of one day, with their distinct versions.

    Versions are told apart by a SHA-256 digest of the canonical JSON text, so
    only 32 bytes per line cross the shuffle instead of the document."""
    docs = feed_objects(feed).select("source", "ds", "vacancy_id",
                                     F.sha2(F.to_json("_v"), 256).alias("_doc"))
    return (docs.groupBy("source", "ds", "vacancy_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_doc").alias("versions"))
            .where(F.col("copies") >= 2))
