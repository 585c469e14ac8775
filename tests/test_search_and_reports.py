"""Searches, readiness and feed reports against plain-Python versions (sf0.01)."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from hirestar.config import SEARCH_TITLES
from hirestar.plans import feed_jobs, report_jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _usd(doc):
    for k in ("max_annual_salary_usd", "min_annual_salary_usd"):
        if doc.get(k) is not None:
            return doc[k]
    return None


def test_search_feed(spark, root):
    cat = brute.catalogue(root, "theirstack")
    since = dt.date(2026, 6, 1) - dt.timedelta(days=30)
    expected = set()
    for vid, doc in cat.items():
        title = (doc.get("job_title") or "")
        if not isinstance(title, str) or not any(t.lower() in title.lower() for t in SEARCH_TITLES):
            continue
        locs = doc.get("locations") if isinstance(doc.get("locations"), list) else []
        if not any(isinstance(l, dict) and l.get("country_code") in ("DE", "PL", "GB") for l in locs):
            continue
        slugs = doc.get("technology_slugs") if isinstance(doc.get("technology_slugs"), list) else []
        if not any(s in ("python", "apache-spark", "sql") for s in slugs):
            continue
        usd = _usd(doc)
        if usd is None or usd < 1:
            continue
        day = brute.date_posted(doc)
        if day is None or day < since:
            continue
        expected.add(vid)
    got = {r.vacancy_id for r in feed_jobs.search_feed(spark, root).collect()}
    assert got == expected


def test_search_by_area(spark, root):
    cat = brute.catalogue(root, "hh.ru")
    expected = set()
    for vid, doc in cat.items():
        area = doc.get("area") if isinstance(doc.get("area"), dict) else {}
        name = doc.get("name")
        if area.get("id") != "1" or not isinstance(name, str):
            continue
        for t in SEARCH_TITLES:
            if t.lower() in name.lower():
                expected.add((t, vid))
    got = {(r.search, r.vacancy_id) for r in feed_jobs.search_by_area(spark, root).collect()}
    assert got == expected


def test_newest_per_search(spark, root):
    cat = brute.catalogue(root, "theirstack")
    expected = set()
    for t in SEARCH_TITLES:
        rows = [(vid, doc) for vid, doc in cat.items()
                if isinstance(doc.get("job_title"), str) and t.lower() in doc["job_title"].lower()]

        def key(item):
            vid, doc = item
            disc = doc.get("discovered_at")
            day = brute.date_posted(doc)
            return (disc is None, "" if disc is None else _neg(disc),
                    day is None, -(day.toordinal() if day else 0), vid)
        for rank, (vid, _) in enumerate(sorted(rows, key=key)[:10], start=1):
            expected.add((t, rank, vid))
    got = {(r.search, r.rank, r.vacancy_id) for r in feed_jobs.newest_per_search(spark, root).collect()}
    assert got == expected


def _neg(text):
    return "".join(chr(0x10FFFF - ord(c)) for c in text)


def test_lookback_window(spark, root):
    expected = set()
    for row, doc in brute.feed_objects(root):
        day = brute.posted_day(doc)
        if day is not None and day >= row["ds"] - dt.timedelta(days=10):
            expected.add((row["file_path"], row["line_no"], day))
    got = {(r.file_path, r.line_no, r.posted) for r in feed_jobs.lookback_window(spark, root).collect()}
    assert got == expected


def test_batch_duplicate_keys(spark, root):
    import json
    groups = {}
    for row, doc in brute.feed_objects(root):
        key = (row["source"], row["ds"], brute.id_text(doc))
        groups.setdefault(key, []).append(json.dumps(doc, sort_keys=True))
    expected = {k + (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.source, r.ds, r.vacancy_id, r.copies, r.versions)
           for r in feed_jobs.batch_duplicate_keys(spark, root).collect()}
    assert got == expected


def test_source_readiness(spark, root):
    runs = pq.read_table(f"{root}/run_log.parquet").to_pylist()
    required = ("theirstack_extraction_dag", "hh_synth_load_dag")
    first = min(r["run_at"] for r in runs).date()
    last = max(r["run_at"] for r in runs).date()
    expected = set()
    day = first
    while day <= last:
        check = dt.datetime.combine(day, dt.time(2, 30))
        statuses = {}
        for src in required:
            cands = [r for r in runs if r["source"] == src and r["run_state"] == "success"
                     and check - dt.timedelta(minutes=15) <= r["run_at"] <= check]
            best = max(cands, key=lambda r: (r["run_at"], r["run_id"])) if cands else None
            if best is None:
                status = "waiting"
            elif best["task_state"] == "success":
                status = "ready"
            elif best["task_state"] in ("failed", "skipped", "running"):
                status = "failed"
            else:
                status = "waiting"
            statuses[src] = (best["run_id"] if best else None, status)
        all_ready = all(s == "ready" for _, s in statuses.values())
        for src, (run_id, status) in statuses.items():
            expected.add((day, src, run_id, status, all_ready))
        day += dt.timedelta(days=1)
    got = {(r.day, r.source, r.run_id, r.status, r.all_ready)
           for r in report_jobs.source_readiness(spark, root).collect()}
    assert got == expected
