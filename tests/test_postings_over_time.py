"""Postings over time: closing, versions, openings, daily core builds, mixed workbooks.

All documents here are made up for the tests."""

import datetime as dt
import json
import math
import os
import re
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirestar.operators import lifecycle
from hirestar.plans import pipeline, posting_jobs
from hirestar.plans.common import inputs, open_warehouse
from hirestar.plans.history_jobs import replay_days
from hirestar.plans.warehouse import Warehouse
from hirestar.session import new_run_dir
from hirestar.schemas import STAGING
from tests import brute
from tests.fixtures import AS_OF, staged_frame
from tests.test_strict_reading import sheet_schema

FEED = "file_path string, line_no int, source string, ds date, search string, line string"
DAY = dt.date(2026, 5, 20)


def feed(spark, rows):
    """Landed lines from (day, file, line number, source, document)."""
    return spark.createDataFrame([(f, n, s, d, "Data Engineer", json.dumps(doc)) for d, f, n, s, doc in rows], FEED)


def staged(spark, rows):
    return spark.createDataFrame([(str(doc.get("id")), s, json.dumps(doc), at) for at, s, doc in rows], STAGING)


def hh(i, **fields):
    return {"id": str(i), "name": "Engineer", "published_at": "2026-05-15T10:00:00+0300", "employer": {"name": "Acme"},
            "key_skills": [{"name": "SQL"}], **fields}


def test_values_that_return_make_three_versions(spark):
    first = staged(spark, [(dt.datetime(2026, 5, 1, 3), "hh.ru", hh(1)), (dt.datetime(2026, 5, 1, 3), "hh.ru", hh("x"))])
    days = [dt.date(2026, 5, d) for d in (1, 2, 3, 5)]
    lines = feed(spark, [
        (days[0], "f", 1, "hh.ru", hh(1)), (days[1], "g", 1, "hh.ru", hh(1)), (days[1], "f", 7, "hh.ru", hh(1, name="other")),
        (days[2], "f", 1, "hh.ru", hh(1, name="Other")), (days[3], "f", 1, "hh.ru", hh(1)),
        (days[3], "f", 2, "hh.ru", hh(1, area={"name": "z" * 50}))])
    got = [tuple(r)[:6] for r in lifecycle.posting_versions(first, lines).orderBy("version").collect()]
    assert got == [(1, "hh.ru", 1, days[0], days[2], "Engineer"), (1, "hh.ru", 2, days[2], days[3], "Other"),
                   (1, "hh.ru", 3, days[3], None, "Engineer")]


def test_versions_on_the_whole_feed(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = posting_jobs.posting_history(spark, root).collect()
    own = {}
    for r in sorted(rows, key=lambda r: (r.vacancy_id, r.source, r.version)):
        own.setdefault((r.vacancy_id, r.source), []).append(r)
    for versions in own.values():
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        assert [v.valid_to for v in versions] == [v.valid_from for v in versions[1:]] + [None]
        assert all(a[5:] != b[5:] for a, b in zip(versions, versions[1:]))
    # The title of the last landed document of each posting, if that is valid, is its current one.
    titles = {}
    for row, doc in sorted(brute.feed_objects(root), key=lambda x: (x[0]["ds"], x[0]["file_path"], x[0]["line_no"])):
        if str(doc.get("id") or "").lstrip("-").isdigit() and row["source"] == "hh.ru" and doc.get("name"):
            titles[int(doc["id"]), "hh.ru"] = doc["name"]
    same = [own[k][-1].title == t for k, t in titles.items() if k in own]
    assert len(same) > 20 and statistics.mean(same) > 0.95


def test_daily_builds_rewrite_only_touched_parts(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "parts"))
    wh.append_staging(staged(spark, [(AS_OF, "hh.ru", hh(i)) for i in range(200)]))
    pipeline.build_core(wh, AS_OF, incremental=True)
    before = wh.pieces("vacancies"), wh.pieces("vacancy_skills")
    assert len(before[0]) == 16
    wh.append_staging(staged(spark, [(AS_OF, "hh.ru", {**hh(7), "id": "007"}), (AS_OF, "hh.ru", hh(1000))]))
    pipeline.build_core(wh, AS_OF, incremental=True)
    for old, new in zip(before, (wh.pieces("vacancies"), wh.pieces("vacancy_skills")), strict=True):
        assert 1 <= sum(old[p] != new[p] for p in old) <= 2
        assert all(os.path.exists(path) for path in old.values())
    assert {r.vacancy_id for r in wh.core()["vacancies"].collect()} == {*range(200), 1000} - {7}
    assert sorted((r.vacancy_id, *r.reasons) for r in wh.rejects().collect()) == [("007", "duplicate_key"), ("7", "duplicate_key")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_builds_end_like_one_full_build(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    daily = posting_jobs.incremental_core_build(spark, root).collect()
    wh = open_warehouse(spark, root, "full")
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("feed_lines", "sheet_rows")]
    for day in range(25, 32):
        ds = dt.date(2026, 5, day)
        pipeline.ingest_feed(wh, tables[0].where(F.col("ds") == ds), AS_OF)
        pipeline.ingest_sheet(wh, tables[1].where(F.col("workbook").contains(ds.isoformat())), AS_OF)
    pipeline.build_core(wh, AS_OF)
    skills = {}
    for r in pipeline.skill_name_links(wh.core()).collect():
        skills.setdefault(r.vacancy_id, set()).add(r.skill_name)
    full = [(r.vacancy_id, r.source, r.title, sorted(skills.get(r.vacancy_id, []))) for r in wh.core()["vacancies"].collect()]
    assert sorted(tuple(r) for r in daily) == sorted(full)


def test_openings_end_after_a_pause_of_more_than_the_gap(spark):
    start = dt.datetime(2026, 1, 1, 10)
    rows = [("Acme  Ltd ", "Dev", None, start, "a"), ("ACME LTD", " dev", None, start + dt.timedelta(days=30), "b"),
            ("acme ltd", "dev", None, start + dt.timedelta(days=60, seconds=1), "a"), ("acme ltd", "dev", "X", start, "a"),
            ("acme, ltd", "dev", None, start, "a"), (None, "dev", None, start, "a"), ("acme ltd", "dev", None, None, "a")]
    facts = spark.createDataFrame(rows, "company_name string, title string, city_name string, published_at timestamp_ntz, source string")
    got = {(r.company, r.city, r.first_published, r.postings, r.sources) for r in lifecycle.openings(facts).collect()}
    assert got == {("acme ltd", None, start, 2, 2), ("acme ltd", None, rows[2][3], 1, 1), ("acme ltd", "x", start, 1, 1),
                   ("acme, ltd", None, start, 1, 1)}


def test_merged_companies_share_one_row_and_keep_their_postings(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "merge"))
    names = ["Acme", "ACME", "Acme ", "ACME", "Beta", "Acme, Inc"]
    wh.append_staging(staged(spark, [(AS_OF, "hh.ru", hh(i, employer={"name": n})) for i, n in enumerate(names)]))
    pipeline.build_core(wh, AS_OF)
    merged = {r.company_name: (r.merged_name, r.postings, r.merged_postings) for r in pipeline.merge_companies(wh).collect()}
    assert merged == {"Acme": ("ACME", 1, 4), "ACME": ("ACME", 2, 4), "Acme ": ("ACME", 1, 4), "Beta": ("Beta", 1, 1),
                      "Acme, Inc": ("Acme, Inc", 1, 1)}
    facts = {r.vacancy_id: r.company_name for r in pipeline.fact_with_names(wh.core()).collect()}
    assert facts == {0: "ACME", 1: "ACME", 2: "ACME", 3: "ACME", 4: "Beta", 5: "Acme, Inc"}
    assert sorted(r.name for r in wh.core()["companies"].collect()) == ["ACME", "Acme, Inc", "Beta"]


def test_columns_are_told_apart_from_blank_cells(spark):
    cells = {"workbook": "full", "row_no": 2, "name": "a", "employer_name": "b", "area_name": "c", "area_parent_name": "d"}
    full = spark.createDataFrame([{**cells, "id": "1"}, {**cells, "id": "2", "workbook": "later"}], sheet_schema())
    few = full.withColumn("workbook", F.lit("few")).withColumn("id", F.concat("id", F.lit("0"))).drop(
        "salary_currency", "salary_to", "salary_gross", "schedule_id")
    broken = full.withColumn("workbook", F.lit("broken")).drop("key_skills")
    no_id = full.withColumn("workbook", F.lit("anonymous")).drop("id")
    wh = Warehouse.create(spark, new_run_dir(spark, "layouts"))
    for _ in range(2):
        new = pipeline.ingest_workbooks(wh, [broken, no_id, few, full], AS_OF)
    assert new.count() == 0
    docs = {r.vacancy_id: json.loads(r.raw_json) for r in wh.staging().collect()}
    assert set(docs) == {"1", "2", "10", "20"}
    assert docs["1"]["salary"]["currency"] == "nan" and docs["1"]["schedule"]["id"] == "nan"
    assert docs["10"]["salary"] == {"from": None, "to": None, "currency": "RUR", "gross": False}
    assert docs["10"]["schedule"] == {"id": "", "name": "nan"}
    left = spark.read.parquet(f"{wh.root}/quarantine/workbook").groupBy("workbook", "reason").count().collect()
    assert {tuple(r) for r in left} == {("broken", "missing_column", 2), ("anonymous", "missing_column", 2)}


def test_versions_parse_each_staged_document_once(spark, data_dir, capsys):
    lifecycle.posting_versions(*(inputs(spark, f"{data_dir}/sf0.001", t) for t in ("staged_docs", "feed_lines"))).explain()
    assert len(re.findall(r"parseJson\(raw_json", capsys.readouterr().out)) == 1
