"""Staging-side queries against plain-Python versions, on sf0.01 and odd."""

import json

import pyarrow.parquet as pq
import pytest

from hirestar.plans import feed_jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _docs(df):
    return {(r.vacancy_id, r.source): json.loads(r.raw_json) for r in df.collect()}


def test_ingest_feed_to_staging(spark, root):
    got = _docs(feed_jobs.ingest_feed_to_staging(spark, root))
    assert got == brute.stage(root, trimmed=True)


def test_stage_new_keeps_documents_whole(spark, root):
    got = _docs(feed_jobs.stage_new(spark, root))
    assert got == brute.stage(root, trimmed=False)


def test_union_sources(spark, root):
    expected = sorted((row["file_path"], row["line_no"], row["source"], brute.id_text(doc))
                      for row, doc in brute.feed_objects(root))
    sheet = pq.read_table(f"{root}/sheet_rows.parquet").to_pylist()
    required = ("name", "employer_name", "area_name", "area_parent_name")
    for r in sheet:
        if all(r[c] not in (None, "") for c in required):
            expected.append((r["workbook"], r["row_no"], "synthetic_hh",
                             "nan" if r["id"] in (None, "") else r["id"]))
    got = sorted((r.origin, r.position, r.source, r.vacancy_id)
                 for r in feed_jobs.union_sources(spark, root).collect())
    assert got == sorted(expected)


def test_lookup_details(spark, root):
    cat = brute.catalogue(root, "hh.ru")
    ids = {r["vacancy_id"] for r in pq.read_table(f"{root}/staged_docs.parquet").to_pylist()
           if r["source"] == "hh.ru"}
    got = {r.vacancy_id: (json.loads(r.document) if r.document else None)
           for r in feed_jobs.lookup_details(spark, root).collect()}
    assert got == {i: cat.get(i) for i in ids}


def test_latest_version_restage(spark, root):
    staged = {(r["vacancy_id"], r["source"]): json.loads(r["raw_json"])
              for r in pq.read_table(f"{root}/staged_docs.parquet").to_pylist()}
    last = {}
    for row, doc in brute.feed_objects(root):
        key = (brute.id_text(doc), row["source"])
        order = (row["ds"], row["file_path"], row["line_no"])
        if key not in last or order > last[key][0]:
            last[key] = (order, brute.trim(doc) if row["source"] == "theirstack" else doc)
    expected = {}
    for key, (_, doc) in last.items():
        if key not in staged:
            expected[key] = ("insert", doc)
        elif staged[key] != doc:
            expected[key] = ("update", doc)
    got = {(r.vacancy_id, r.source): (r.action, json.loads(r.raw_json))
           for r in feed_jobs.latest_version_restage(spark, root).collect()}
    assert got == expected


def test_land_theirstack_search(spark, root):
    import datetime as dt
    from hirestar.config import SEARCH_TITLES
    cat = brute.catalogue(root, "theirstack")
    ds = dt.date(2026, 5, 31)
    expected = set()
    for t in SEARCH_TITLES:
        rows = []
        for vid, doc in cat.items():
            title = doc.get("job_title")
            day = brute.date_posted(doc)
            usd = next((doc[k] for k in ("max_annual_salary_usd", "min_annual_salary_usd")
                        if doc.get(k) is not None), None)
            if (isinstance(title, str) and t.lower() in title.lower() and day is not None
                    and day >= ds - dt.timedelta(days=10) and usd is not None and usd >= 1):
                rows.append((vid, doc))

        def key(item):
            vid, doc = item
            disc = doc.get("discovered_at")
            day = brute.date_posted(doc)
            return (disc is None, "".join(chr(0x10FFFF - ord(c)) for c in (disc or "")),
                    day is None, -(day.toordinal() if day else 0), vid)
        for rank, (vid, doc) in enumerate(sorted(rows, key=key)[:10], start=1):
            expected.add((t, rank, vid, brute.canon(brute.trim(doc))))
    got = {(r.search, r.rank, r.vacancy_id, brute.canon(json.loads(r.document)))
           for r in feed_jobs.land_theirstack_search(spark, root).collect()}
    assert got == expected
