"""Queries checked by laws, brute force or round trips on sf0.01."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hirestar.plans import core_jobs, feed_jobs, history_jobs, report_jobs, staged_jobs
from hirestar.schemas import SERVING_SORT
from tests import brute


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_reject_report_adds_up(spark, root):
    got = {(r.stage, r.source, r.reason): r.items for r in report_jobs.reject_report(spark, root).collect()}
    staging = {}
    for r in staged_jobs.check_constraints(spark, root).collect():
        for reason in r.reasons:
            staging[("staging", r.source, reason)] = staging.get(("staging", r.source, reason), 0) + 1
    landing = {}
    for r in feed_jobs.read_ndjson(spark, root).where(F.col("error").isNotNull()).collect():
        landing[("landing", r.source, r.error)] = landing.get(("landing", r.source, r.error), 0) + 1
    sheet = {}
    for r in feed_jobs.nest_flat_rows(spark, root).where(F.col("error").isNotNull()).collect():
        sheet[("workbook", "synthetic_hh", r.error)] = sheet.get(("workbook", "synthetic_hh", r.error), 0) + 1
    assert got == {**staging, **landing, **sheet}


def test_two_day_load_keeps_first_writes(spark, root):
    rows = history_jobs.two_day_incremental_load(spark, root).collect()
    got = {(r.vacancy_id, r.source): (json.loads(r.raw_json), r.loaded_at) for r in rows}
    assert len(got) == len(rows)
    staged = {(r["vacancy_id"], r["source"]) for r in pq.read_table(f"{root}/staged_docs.parquet").to_pylist()}
    first = {}
    for day_range, stamp in (((dt.date(2026, 5, 25), dt.date(2026, 5, 28)), dt.datetime(2026, 5, 28, 12)),
                             ((dt.date(2026, 5, 29), dt.date(2026, 5, 31)), dt.datetime(2026, 5, 31, 12))):
        best = {}
        for row, doc in brute.feed_objects(root):
            if not day_range[0] <= row["ds"] <= day_range[1]:
                continue
            key = (brute.id_text(doc), row["source"])
            if key in staged or key in first:
                continue
            order = (row["ds"], row["file_path"], row["line_no"])
            if key not in best or order < best[key][0]:
                best[key] = (order, brute.trim(doc) if row["source"] == "theirstack" else doc)
        first.update({k: (v[1], stamp) for k, v in best.items()})
    assert got == first


def test_load_workbook_to_staging(spark, root):
    staged = {(r["vacancy_id"], r["source"]) for r in pq.read_table(f"{root}/staged_docs.parquet").to_pylist()}
    nested = {(r.workbook, r.row_no): r.doc for r in feed_jobs.nest_flat_rows(spark, root).collect()}
    best = {}
    for (book, row_no), doc in nested.items():
        if doc is None:
            continue
        vid = json.loads(doc)["id"]
        if (vid, "synthetic_hh") in staged:
            continue
        if vid not in best or (book, row_no) < best[vid][0]:
            best[vid] = ((book, row_no), json.loads(doc))
    got = {r.vacancy_id: json.loads(r.raw_json)
           for r in feed_jobs.load_workbook_to_staging(spark, root).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_lookup_dimensions_never_drops_or_repeats(spark, root):
    fact = staged_jobs.conform_vacancies(spark, root)
    looked = core_jobs.lookup_dimensions(spark, root)
    assert looked.count() == fact.count() == looked.select("vacancy_id", "source").distinct().count()
    bad = looked.join(fact.select("vacancy_id", "source", F.col("company_name").alias("f_company")),
                      ["vacancy_id", "source"]).where(~F.col("company_name").eqNullSafe(F.col("f_company")))
    assert bad.count() == 0
    assert looked.where(F.col("company_name").isNotNull() & F.col("company_id").isNull()).count() == 0


def test_upsert_vacancies_one_row_per_key(spark, root):
    out = history_jobs.upsert_vacancies(spark, root)
    assert out.count() == out.select("vacancy_id", "source").distinct().count()
    assert out.where(F.col("updated_at") == F.lit("2026-06-01 12:00:00").cast("timestamp_ntz")).count() > 0


def test_wrap_envelope_round_trip(spark, root):
    rows = feed_jobs.wrap_envelope(spark, root).collect()
    objects = {(row["file_path"], row["line_no"]): doc for row, doc in brute.feed_objects(root)}
    assert {(r.file_path, r.line_no): json.loads(r.raw_data) for r in rows} == objects
    assert {r.extracted_at for r in rows} == {dt.datetime(2026, 6, 1, 12)}


def test_scan_snapshot_equals_that_days_mart(spark, root):
    got = sorted(map(tuple, history_jobs.scan_snapshot(spark, root).collect()))
    direct = sorted(map(tuple, core_jobs.market_dynamics(spark, root, dt.datetime(2026, 5, 30, 12)).collect()))
    assert got == direct
