"""Repeatable runs: the daily run, day-by-day replay, appends and landing rewrites."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from hirestar.plans import feed_jobs
from hirestar.session import new_run_dir
from hirestar.sources import landing
from hirestar.sources.sink import append_rows
from tests.fixtures import staged_frame


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def _counts(df):
    return {(r.layer, r.tbl): r.rows for r in df.collect()}


def test_append_rows_rules(spark):
    target = new_run_dir(spark, "target")
    rows = staged_frame(spark, [("1", "theirstack", '{"id":1}')])
    rows.write.parquet(target)
    append_rows(spark, rows.where(F.lit(False)), target)
    assert spark.read.parquet(target).count() == 1
    append_rows(spark, staged_frame(spark, [("2", "theirstack", '{"id":2}')]), target)
    assert spark.read.parquet(target).count() == 2
    with pytest.raises(FileNotFoundError):
        append_rows(spark, rows, new_run_dir(spark, "missing"))


def test_landing_rewrite_replaces_only_its_file(spark):
    root = new_run_dir(spark, "landing")
    schema = "source string, ds date, search string, line_no int, line string"

    def docs(rows):
        df = spark.createDataFrame(rows, schema)
        return df.select("source", "ds", "search", "line_no", F.parse_json("line").alias("_v"))

    d = dt.date(2026, 5, 25)
    landing.write_landing(docs([("theirstack", d, "Data Engineer", 1, '{"id":1,"a":null}'),
                                ("theirstack", d, "Data Engineer", 2, '{"id":2,"b":"é"}'),
                                ("hh.ru", d, "Data Analyst", 1, '{"id":"3"}')]), root)
    landing.write_landing(docs([("theirstack", d, "Data Engineer", 1, '{"id":9}')]), root)
    back = landing.read_landing(spark, root).collect()
    by_slug = {}
    for r in back:
        by_slug.setdefault((r.src, r.slug), []).append(json.loads(r.value))
    assert by_slug == {("theirstack", "data_engineer"): [{"id": 9}],
                       ("hh_ru", "data_analyst"): [{"id": "3"}]}
    files = [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".txt")]
    assert len(files) == 2


def test_a_second_fetch_replaces_its_own_files_and_metadata(spark):
    root, d1, d2 = new_run_dir(spark, "landing"), dt.date(2026, 5, 25), dt.date(2026, 5, 26)

    def docs(*rows):
        df = spark.createDataFrame(rows, "source string, ds date, search string, line_no int, line string")
        return df.select("source", "ds", "search", "line_no", F.parse_json("line").alias("_v"))

    def state():
        files = spark.read.parquet(f"{root}/metadata").select("source", F.col("ds"), "search", "count")
        return (sorted((r.source, r.ds, r.slug, r.document) for r in landing.landed(spark, root).collect()),
                {tuple(r)[:3]: r["count"] for r in files.collect()})

    landing.land(docs(*[(s, d, q, 1, '{"id":1}') for s in ("hh.ru", "theirstack") for d in (d1, d2) for q in ("A b", "C")]), root)
    fetches = spark.createDataFrame([(s, d1, q) for s in ("hh.ru", "theirstack") for q in ("A b", "C")],
                                    "source string, ds date, search string")
    for _ in range(2):
        landing.land(docs(("hh.ru", d1, "A b", 2, '{"id":3}'), ("hh.ru", d1, "A b", 1, '{"id":2}')), root, fetches)
        rows, counts = state()
        assert [r for r in rows if r[:2] == ("hh.ru", d1)] == [("hh.ru", d1, "a_b", '{"id":2}'), ("hh.ru", d1, "a_b", '{"id":3}')]
        assert len(rows) == 8 - 2 + 2 and all(r[3] == '{"id":1}' for r in rows if r[:2] != ("hh.ru", d1))
        assert counts == {(s, d, q): 1 for s in ("hh.ru", "theirstack") for d in (d1, d2) for q in ("A b", "C")} | {
            ("hh.ru", d1, "A b"): 2, ("hh.ru", d1, "C"): 0}


def test_landing_a_search_again_overwrites_its_file(spark, root):
    folder = new_run_dir(spark, "search-landing")
    for _ in range(2):
        rows = feed_jobs.land_hh_search(spark, root, landing_root=folder)
        landed = landing.landed(spark, folder)
        assert landed.count() == rows.count() > 0
    feed_jobs.land_theirstack_search(spark, root, landing_root=folder)
    assert landing.landed(spark, folder).where("source = 'hh.ru'").count() == rows.count()
    with pytest.raises(FileNotFoundError):
        feed_jobs.land_hh_search(spark, root, area="nowhere", landing_root=folder)
