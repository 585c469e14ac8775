"""Jobs over the landed feed and the spreadsheet rows.

Reading jobs return lazy DataFrames.  Staging and landing jobs write to a
fresh warehouse or landing folder under the shared folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from hirestar.operators import search, staging
from hirestar.operators.joins import checkpointed
from hirestar.plans import pipeline
from hirestar.plans.common import inputs, open_warehouse
from hirestar.session import new_run_dir, shared_dir
from hirestar.functions.time import date_lit
from hirestar.sources import landing
from hirestar.sources.documents import read_json_documents
from hirestar.sources.documents import write_json_documents as _write_json_documents
from hirestar.sources.sink import append_rows
from hirestar.sources.workbook import nest_flat_rows as _nest_flat_rows

log = logging.getLogger(__name__)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return inputs(spark, root, "feed_lines")


def read_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank landed line parsed, with 'malformed' or 'not_object' errors."""
    return landing.read_ndjson(_feed(spark, root))


def scan_landing(spark: SparkSession, root: str, source: str | None = None,
                 ds: dt.date | None = None) -> DataFrame:
    """Valid landed documents of one source and day, or of every pair present.

    A day with no landed file fails for hh.ru and warns for theirstack."""
    feed = _feed(spark, root)
    if source is not None and ds is not None:
        present = feed.where((F.col("source") == source) & (F.col("ds") == F.lit(ds)))
        if present.isEmpty():
            if source == "hh.ru":
                raise FileNotFoundError(f"no hh.ru landing file for {ds}")
            log.warning("no %s landing file for %s", source, ds)
    return landing.scan_landing(feed, source, ds)


def trim_fields(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shape A documents reduced to the keys the transform needs."""
    return landing.trim_fields(_feed(spark, root), rules)


def wrap_envelope(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each landed document in an envelope with its source and extraction time."""
    return landing.wrap_envelope(_feed(spark, root), as_of)


def nest_flat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Spreadsheet rows as shape B documents."""
    return _nest_flat_rows(inputs(spark, root, "sheet_rows"))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Feed and spreadsheet documents together, tagged by source."""
    return staging.union_sources(_feed(spark, root), inputs(spark, root, "sheet_rows"))


def batch_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys landed more than once on the same day, with their version count."""
    return staging.batch_duplicate_keys(_feed(spark, root))


def stage_new(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append untrimmed feed documents with unseen keys to staging; the rows added."""
    wh = open_warehouse(spark, root, "stage-new")
    cands = staging.feed_candidates(_feed(spark, root), trim=False)
    return wh.append_staging(staging.stage_new(cands, wh.staging(), staging.FEED_ORDER, as_of))


def ingest_feed_to_staging(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stage the whole landed feed; the rows added."""
    wh = open_warehouse(spark, root, "ingest")
    return pipeline.ingest_feed(wh, _feed(spark, root), as_of, rules)


def load_workbook_to_staging(spark: SparkSession, root: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stage the spreadsheet rows under synthetic_hh; the rows added."""
    wh = open_warehouse(spark, root, "workbook")
    return pipeline.ingest_sheet(wh, inputs(spark, root, "sheet_rows"), as_of)


def latest_version_restage(spark: SparkSession, root: str,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge the feed into staging so the latest version of each key wins.

    The merged staging table is written as a new table; the rows inserted or
    updated are returned."""
    staged = inputs(spark, root, "staged_docs")
    cands = staging.feed_candidates(_feed(spark, root), trim=True)
    changes_path = new_run_dir(spark, "restage-changes")
    staging.latest_version_restage(cands, staged, as_of).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    staging.merge_staging(staged, changes).write.parquet(new_run_dir(spark, "restaged"))
    return changes


def write_table(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append the new feed rows to a copy of staging; the copy read back."""
    target = new_run_dir(spark, "staging-copy")
    inputs(spark, root, "staged_docs").write.parquet(target)
    wh = open_warehouse(spark, root, "write-table")
    new = staging.stage_new(staging.feed_candidates(_feed(spark, root)), wh.staging(),
                            staging.FEED_ORDER, as_of)
    append_rows(spark, new, target)
    return spark.read.parquet(target)


def lookback_window(spark: SparkSession, root: str, days: int = DEFAULT_RULES.lookback_days) -> DataFrame:
    """Landed lines dated within the lookback of their landing day."""
    return search.lookback_window(_feed(spark, root), days)


def lookup_details(spark: SparkSession, root: str) -> DataFrame:
    """The landed document of each staged hh.ru id, NULL when never landed."""
    ids = (inputs(spark, root, "staged_docs").where(F.col("source") == "hh.ru")
           .select("vacancy_id").distinct())
    return search.lookup_details(ids, search.catalogue(_feed(spark, root), "hh.ru"))


def search_feed(spark: SparkSession, root: str, **params) -> DataFrame:
    """Ids of shape A postings passing the search filters."""
    cat = search.catalogue(_feed(spark, root), "theirstack")
    return search.search_feed(cat, **params).select("vacancy_id")


def search_by_area(spark: SparkSession, root: str, area: str = "1") -> DataFrame:
    """Shape B postings of one area matching each search title."""
    cat = search.catalogue(_feed(spark, root), "hh.ru")
    return search.search_by_area(cat, area=area).select("search", "vacancy_id")


def newest_per_search(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The newest shape A postings of each search title."""
    cat = search.catalogue(_feed(spark, root), "theirstack")
    return search.newest_per_search(cat, limit=limit).select("search", "rank", "vacancy_id")


def land_theirstack_search(spark: SparkSession, root: str, ds: dt.date = dt.date(2026, 5, 31),
                           rules: Rules = DEFAULT_RULES, landing_root: str | None = None) -> DataFrame:
    """One day's shape A landing files built from the catalogue, trimmed."""
    cat = search.catalogue(_feed(spark, root), "theirstack")
    picked = search.theirstack_landing(cat, ds, rules.search_titles, rules.lookback_days)
    picked = picked.withColumn("_v", landing.trim_document(F.col("_v"), rules))
    out = _land_search(spark, picked, "theirstack", ds, rules.search_titles, landing_root)
    return out.select("search", "slug", "rank", "vacancy_id", "document")


def land_hh_search(spark: SparkSession, root: str, ds: dt.date = dt.date(2026, 5, 31), area: str = "1",
                   limit: int = 500, rules: Rules = DEFAULT_RULES, landing_root: str | None = None) -> DataFrame:
    """One day's hh.ru landing files: per title up to ``limit`` postings of one area."""
    cat = search.catalogue(_feed(spark, root), "hh.ru")
    picked = search.hh_landing(cat, rules.search_titles, area, limit)
    out = _land_search(spark, picked, "hh.ru", ds, rules.search_titles, landing_root)
    return out.select("search", "slug", "vacancy_id", "document")


def _land_search(spark: SparkSession, picked: DataFrame, source: str, ds: dt.date, titles: Sequence[str],
                 landing_root: str | None) -> DataFrame:
    """Land the picked documents, one file per search, in ``landing_root`` (by
    default one folder beside the library's other tables); a rerun replaces them."""
    rows = checkpointed(picked.select(
        "search", "slug", F.col("rank").cast("int").alias("rank"), F.col("vacancy_id"),
        F.to_json("_v").alias("document"), F.lit(source).alias("source"), date_lit(ds).alias("ds")))
    if source == "hh.ru" and rows.isEmpty():
        raise FileNotFoundError(f"no hh.ru landing file written for {ds}")
    fetches = spark.createDataFrame([(source, ds, title) for title in titles], "source string, ds date, search string")
    landing.land(rows.select("source", "ds", "search", F.col("rank").alias("line_no"), F.parse_json("document").alias("_v")),
                 landing_root or f"{shared_dir(spark)}/hirestar/landing", fetches)
    return rows


def write_landing(spark: SparkSession, root: str) -> DataFrame:
    """Write the valid landed documents back as NDJSON, one file per source,
    day and search; the files read back with their metadata."""
    out = new_run_dir(spark, "landing")
    landing.land(landing.parse_lines(_feed(spark, root)).where(F.col("error").isNull()), out)
    return landing.landed(spark, out).groupBy("source", "ds", "slug", "search").agg(F.count(F.lit(1)).alias("count"))


def write_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write each (source, ds) group of valid documents as one JSON array file;
    the files read back: element count and first element."""
    out = new_run_dir(spark, "json-documents")
    docs = landing.parse_lines(_feed(spark, root)).where(F.col("error").isNull())
    _write_json_documents(docs.select("source", "ds", "file_path", "line_no", "_v"), ["source", "ds"],
           ["file_path", "line_no"], out)
    back = read_json_documents(spark, out)
    per_file = back.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min_by("doc", "position").alias("first_line_doc"))
    return per_file.select(
        F.regexp_extract("file_path", r"source=([^/]*)", 1).alias("source"),
        F.regexp_extract("file_path", r"ds=([^/]*)", 1).cast("date").alias("ds"),
        "documents", "first_line_doc")
