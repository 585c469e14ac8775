"""The warehouse's storage layout on any Hadoop-compatible file system.

``<root>/staging``     the staging table: registered base folders plus
                       appended batches, each registered once written; a
                       batch may take the place of earlier ones, without the
                       documents of a load that was undone
``<root>/core``        the five core tables and the rejected documents, in
                       pieces; an append-only commit log names the pieces that
                       each version wrote and the staging batches it absorbed
``<root>/marts/<m>``   one folder per ``stat_date``; a day is replaced whole
``<root>/serving/<m>`` serving copies by ``stat_month`` and ``stat_date``,
                       rows sorted by date and names within each file
``<root>/quarantine``  rejected lines and rows with reasons

The vacancy fact and its skill links are stored in parts by the hash of the
vacancy id.  A version writes only the parts it changes; new dimension rows and
rejected documents are pieces of their own.  What a run writes goes to a fresh
version folder and becomes visible only when the run appends its commit rows, so
readers never see a half-written core, and a run that failed leaves nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql.utils import AnalysisException

from hirestar import schemas
from hirestar.functions.time import month_id
from hirestar.plans.parallel import run_all

_COMMITS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("tbl", T.StringType()),
    # The piece of the table that ``path`` replaces; NULL replaces all of them.
    T.StructField("part", T.LongType()),
    T.StructField("path", T.StringType()),
])
_DAYS = T.StructType([T.StructField("day", T.DateType())])
_BATCHES = T.StructType([
    T.StructField("path", T.StringType()),
    # Earlier batches that this one takes the place of.
    T.StructField("replaces", T.ArrayType(T.StringType())),
    # The landed load that this batch undoes, and the folder listing its postings.
    T.StructField("source", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("listing", T.StringType()),
])
# Commit-log rows that are not core tables: staging base folders (version 0)
# and the staging batches a version absorbed.
_BASE = "_staging_base"
_ABSORBED = "_absorbed_batch"
_PARTS = "_fact_parts"
FACT_PARTS = 16
# A table in more pieces than this is written whole by the next version.
MOST_PIECES = 32


class Warehouse:
    """Handle on one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._bases = None
        self._commit_rows = None

    # ---- creation --------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, staging_paths: Iterable[str] = (),
               dimension_paths: dict | None = None, fact_parts: int = FACT_PARTS) -> "Warehouse":
        """Lay out an empty warehouse.

        ``staging_paths`` are Parquet folders registered as the staging
        table's starting content (read in place, never copied);
        ``dimension_paths`` name Parquet tables holding the dimension rows
        known before the first run (companies, cities, skills).
        ``fact_parts`` is the number of parts that the fact and its links are
        stored in; a part should fit a few tasks, and a day's new postings touch
        at most as many parts as there are postings."""
        wh = cls(spark, root)
        rows = [(0, name, None, (dimension_paths or {}).get(name, "")) for name in schemas.STORED]
        rows += [(0, _BASE, None, p) for p in staging_paths] + [(0, _PARTS, fact_parts, "")]
        spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(
            f"{wh.root}/core/_commits")
        return wh

    def _read(self, schema: T.StructType, path: str, **options) -> DataFrame:
        """A stored table, or an empty one of ``schema`` when nothing was written yet."""
        if path:
            try:
                return self.spark.read.schema(schema).options(**options).parquet(path)
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
        return self.spark.createDataFrame([], schema)

    # ---- staging ---------------------------------------------------------
    def _batches(self) -> list:
        return self._read(_BATCHES, f"{self.root}/staging/_batches").collect()

    def appended_batches(self) -> list:
        """Folders of the appended batches, without those that others replaced."""
        rows = self._batches()
        replaced = {path for r in rows for path in r.replaces or ()}
        return [r.path for r in rows if r.path not in replaced]

    def staging_batches(self) -> list:
        """Folders making up staging: registered base tables, then appended
        batches in the order they were appended."""
        if self._bases is None:
            self._bases = [r.path for r in self._log() if r.tbl == _BASE]
        return self._bases + self.appended_batches()

    def staging(self, batches: list | None = None) -> DataFrame:
        """Staged rows of the given batch folders (all of staging by default)."""
        batches = self.staging_batches() if batches is None else batches
        cols = schemas.STAGING.fieldNames()
        if not batches:
            return self.spark.createDataFrame([], schemas.STAGING)
        return self.spark.read.parquet(*batches).select(*cols)

    def appended(self) -> DataFrame:
        """Rows appended to staging since the warehouse was created."""
        return self.staging(self.appended_batches())

    def append_staging(self, rows: DataFrame) -> DataFrame:
        """Append rows as a new batch folder and register it; returns the batch
        as written.  A batch is visible once registered; one without rows never is.

        Each batch is logged with its row count (read from the written files'
        footers) under ``reports/loads``."""
        batch = f"{self.root}/staging/appended/{uuid.uuid4().hex}"
        rows.select(*schemas.STAGING.fieldNames()).write.mode("errorifexists").parquet(batch)
        written = self.spark.read.schema(schemas.STAGING).parquet(batch)
        count = written.count()
        if not count:
            return written
        self._register(batch)
        self.report("loads", self.spark.createDataFrame(
            [(batch, count)], "batch string, rows bigint")
            .withColumn("logged_at", F.current_timestamp()))
        return written

    def _register(self, *batch) -> None:
        row = (*batch, *[None] * (len(_BATCHES) - len(batch)))
        self.spark.createDataFrame([row], _BATCHES).coalesce(1).write.mode("append").parquet(
            f"{self.root}/staging/_batches")

    def replace_batches(self, old: list, rows: DataFrame, source: str, ds: dt.date, listing: str) -> None:
        """Let ``rows`` take the place of the batches ``old`` and record that the load of
        ``source`` and ``ds`` is undone, both in one step."""
        batch = f"{self.root}/staging/appended/{uuid.uuid4().hex}"
        rows.select(*schemas.STAGING.fieldNames()).write.parquet(batch)
        self._register(batch, old, source, ds, listing)

    def undone_loads(self) -> dict:
        """Loads that were undone, by source and landing day, with the folder listing their postings."""
        return {(r.source, r.ds): r.listing for r in self._batches() if r.listing}

    # ---- quarantine and reports -------------------------------------------
    def quarantine(self, kind: str, rows: DataFrame, keys: tuple = ()) -> None:
        """Keep rejected rows; those whose ``keys`` are kept already are not repeated."""
        if keys:
            known = self._read(rows.schema, f"{self.root}/quarantine/{kind}").select(*keys)
            rows = rows.join(known, list(keys), "left_anti").select(*rows.columns)
            if rows.isEmpty():
                return
        rows.write.mode("append").parquet(f"{self.root}/quarantine/{kind}")

    def progress(self, job: str) -> DataFrame:
        """The days that a job over several days has completed."""
        return self._read(_DAYS, f"{self.root}/progress/{job}")

    def report(self, kind: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/reports/{kind}")

    def reported(self, kind: str, schema: str) -> DataFrame:
        """The named columns of all reports of a kind."""
        return self._read(T.StructType.fromDDL(schema), f"{self.root}/reports/{kind}")

    # ---- core ------------------------------------------------------------
    def _commits(self) -> DataFrame:
        return self.spark.read.schema(_COMMITS).parquet(f"{self.root}/core/_commits")

    def _log(self) -> list:
        """Rows of the commit log, read once per handle and refreshed by its
        own commits (one writer per warehouse, as the runs assume)."""
        if self._commit_rows is None:
            self._commit_rows = self._commits().collect()
        return self._commit_rows

    def core_version(self) -> int:
        return max(r.version for r in self._log() if r.tbl in schemas.STORED)

    def pieces(self, table: str) -> dict:
        """The table's current pieces: folder by part."""
        found: dict = {}
        # Within a version, the row that replaces all pieces comes first.
        for r in sorted((r for r in self._log() if r.tbl == table), key=lambda r: (r.version, r.part is not None)):
            if r.part is None:
                found = {}
            found[r.part] = r.path
        return {part: path for part, path in found.items() if path}

    def stored(self, table: str, parts: Iterable[int] | None = None) -> DataFrame:
        """A table of the latest committed version with all stored columns, or only some parts of it."""
        pieces = self.pieces(table)
        paths = [path for part, path in pieces.items() if parts is None or part in set(parts)]
        schema = schemas.STORED[table]
        # A piece that the log names must be there; only a table without pieces is empty.
        return (self.spark.read.schema(schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], schema))

    def core(self) -> dict:
        """The five tables of the latest committed version."""
        return {name: self.stored(name).select(*schema.fieldNames()) for name, schema in schemas.CORE.items()}

    def rejects(self) -> DataFrame:
        """Staged documents that the committed core turned down, with their reasons."""
        return self.stored("rejects")

    def known_before(self, table: str) -> DataFrame:
        """The rows of a dimension that the warehouse was created with."""
        path = next(r.path for r in self._log() if r.tbl == table and not r.version)
        return self._read(schemas.STORED[table], path)

    def processed_batches(self) -> set:
        """Staging batches that the committed core is made of."""
        found: set = set()
        # A version built from all of staging first forgets what earlier ones absorbed.
        for r in sorted((r for r in self._log() if r.tbl == _ABSORBED), key=lambda r: (r.version, r.path != "")):
            found = found | {r.path} if r.path else set()
        return found

    def fact_part(self, vacancy_id: Column) -> Column:
        """The part that a vacancy id's fact rows and skill links are stored in."""
        parts = next(r.part for r in self._log() if r.tbl == _PARTS)
        return F.pmod(F.xxhash64(vacancy_id), F.lit(parts)).cast("int")

    def commit_core(self, changed: dict, added: dict | None = None, parts: Iterable[int] | None = None,
                    processed: Iterable[str] = ()) -> int:
        """Write changes to a new version folder, then commit them together,
        recording the staging batches this version absorbed.

        ``changed`` tables replace the stored ones; with ``parts``, the fact and
        its links hold those parts only and leave the others as they are.
        ``added`` tables hold new rows.  The writes are independent and run
        concurrently; the commit rows are appended only after all succeeded."""
        version = self.core_version() + 1
        folder = f"{self.root}/core/v{version}-{uuid.uuid4().hex[:8]}"

        def write(name: str, rows: DataFrame, whole: bool) -> list:
            path, columns = f"{folder}/{name}", schemas.STORED[name].fieldNames()
            if name not in schemas.PARTED:
                rows.select(*columns).write.parquet(path)
                return [(version, name, None if whole else version, path)]
            laid = rows.select(*columns, self.fact_part(F.col("vacancy_id")).alias("part"))
            laid.hint("rebalance", "part").write.partitionBy("part").parquet(path)
            found = {r.part for r in self.spark.read.schema("part int").parquet(path).distinct().collect()}
            rewritten = found if parts is None else found | set(parts)
            clear = [(version, name, None, "")] if parts is None else []
            return clear + [(version, name, p, f"{path}/part={p}" if p in found else "") for p in sorted(rewritten)]

        jobs = [(name, rows, True) for name, rows in changed.items()]
        for name, rows in (added or {}).items():
            many = len(self.pieces(name)) >= MOST_PIECES
            jobs.append((name, self.stored(name).unionByName(rows.select(*schemas.STORED[name].fieldNames()))
                         if many else rows, many))
        rows = [row for written in run_all([lambda job=job: write(*job) for job in jobs]) for row in written]
        processed = list(processed)
        if processed and parts is None:  # built from these batches alone
            rows.append((version, _ABSORBED, None, ""))
        rows += [(version, _ABSORBED, None, b) for b in processed]
        self.spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/core/_commits")
        self._commit_rows = None
        return version

    def work_path(self, name: str) -> str:
        """A fresh folder for an intermediate table of one run."""
        return f"{self.root}/work/{name}-{uuid.uuid4().hex[:12]}"

    # ---- marts -----------------------------------------------------------
    def mart(self, name: str) -> DataFrame:
        schema = schemas.MARTS[name]
        return self._read(schema, f"{self.root}/marts/{name}").select(*schema.fieldNames())

    def replace_snapshot(self, name: str, rows: DataFrame, day: dt.date) -> None:
        """Replace one day of a mart with ``rows``; an empty input clears the day."""
        path = f"{self.root}/marts/{name}/stat_date={day.isoformat()}"
        cols = [c for c in schemas.MARTS[name].fieldNames() if c != "stat_date"]
        rows.where(F.col("stat_date") == F.lit(day)).select(*cols) \
            .write.mode("overwrite").parquet(path)

    # ---- serving ---------------------------------------------------------
    def serving(self, name: str) -> DataFrame:
        schema = T.StructType(schemas.serving_schema(name).fields
                              + [T.StructField("stat_month", T.IntegerType())])
        return self._read(schema, f"{self.root}/serving/{name}").select(*schema.fieldNames())

    def write_serving(self, name: str, rows: DataFrame, day: dt.date, scope: str = "day") -> None:
        """Store one day of serving rows, laid out by month and day and sorted
        by date and names; replaces that day, or the whole month with
        ``scope='month'``."""
        laid = sorted_layout(rows, schemas.SERVING_SORT[name])
        if scope == "day":
            (laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("stat_month", "stat_date").parquet(f"{self.root}/serving/{name}"))
        elif scope == "month":
            path = f"{self.root}/serving/{name}/stat_month={day.strftime('%Y%m')}"
            laid.drop("stat_month").write.mode("overwrite").partitionBy("stat_date").parquet(path)
        else:
            raise ValueError(f"unknown publish scope {scope!r}")


def sorted_layout(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Serving rows in ranges of stat_month, stat_date and the table's names,
    each file sorted by them.  A large day is written by several tasks."""
    laid = rows.withColumn("stat_month", month_id(F.col("stat_date")))
    # Leading with the partition columns makes this ordering satisfy the
    # partitioned writer, which would otherwise re-sort by them alone.
    order = ["stat_month", "stat_date", *(n for n in names if n != "stat_date")]
    return laid.repartitionByRange(*order).sortWithinPartitions(*order)
