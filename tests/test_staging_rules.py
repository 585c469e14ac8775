"""Landed lines, trimming and the staging rules (first write wins, replays add nothing)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirestar.operators import staging
from hirestar.plans import pipeline
from hirestar.plans.warehouse import Warehouse
from hirestar.session import new_run_dir
from hirestar.sources import landing
from tests.fixtures import AS_OF, staged_frame

FEED_SCHEMA = "file_path string, line_no int, source string, ds date, search string, line string"
D1, D2 = dt.date(2026, 5, 25), dt.date(2026, 5, 26)


def _feed(spark, lines):
    return spark.createDataFrame(lines, FEED_SCHEMA)


def test_read_ndjson_errors(spark):
    lines = [
        ("f", 1, "theirstack", D1, "Data Engineer", "\ufeff" + '{"id":1,"a":"é"}'),
        ("f", 2, "theirstack", D1, "Data Engineer", "   \t"),
        ("f", 3, "theirstack", D1, "Data Engineer", ""),
        ("f", 4, "theirstack", D1, "Data Engineer", '{"id":2,"job_title":"x'),
        ("f", 5, "theirstack", D1, "Data Engineer", "{'id':3}"),
        ("f", 6, "theirstack", D1, "Data Engineer", "[1,2]"),
        ("f", 7, "theirstack", D1, "Data Engineer", '{"id":4,"id":5}'),
    ]
    got = {r.line_no: r for r in landing.read_ndjson(_feed(spark, lines)).collect()}
    assert set(got) == {1, 4, 5, 6, 7}
    assert json.loads(got[1].doc) == {"id": 1, "a": "é"} and got[1].error is None
    assert got[4].error == "malformed" and got[4].doc is None
    assert got[5].error == "malformed"
    assert got[6].error == "not_object"
    assert json.loads(got[7].doc) == {"id": 5}


def test_trim_fields(spark):
    doc = {"id": 1, "job_title": "x", "description": "long", "remote": None,
           "company_object": {"name": "A", "industry": "IT", "size": 5},
           "locations": [{"city": "B", "state": "S", "country_code": "DE"}, "odd"]}
    other = {"id": 2, "company_object": "plain", "locations": {"city": "C"}}
    lines = [("f", 1, "theirstack", D1, "s", json.dumps(doc)),
             ("f", 2, "theirstack", D1, "s", json.dumps(other)),
             ("f", 3, "hh.ru", D1, "s", json.dumps(doc))]
    got = {r.line_no: json.loads(r.doc) for r in landing.trim_fields(_feed(spark, lines)).collect()}
    assert got[1] == {"id": 1, "job_title": "x", "remote": None,
                      "company_object": {"name": "A", "industry": "IT"},
                      "locations": [{"city": "B", "country_code": "DE"}, "odd"]}
    assert got[2] == other
    assert 3 not in got


@pytest.fixture()
def warehouse(spark):
    staged = staged_frame(spark, [("1", "theirstack", '{"id":1,"job_title":"old"}')])
    base = new_run_dir(spark, "base")
    staged.write.parquet(base)
    return Warehouse.create(spark, new_run_dir(spark, "wh"), [base])


def test_first_write_wins_and_replay_adds_nothing(spark, warehouse):
    lines = [
        ("b", 1, "theirstack", D1, "s", '{"id":1,"job_title":"changed"}'),
        ("b", 2, "theirstack", D1, "s", '{"id":2,"job_title":"second copy"}'),
        ("a", 9, "theirstack", D1, "s", '{"id":2,"job_title":"first copy"}'),
        ("a", 1, "theirstack", D2, "s", '{"id":2,"job_title":"later day"}'),
        ("a", 2, "hh.ru", D1, "s", '{"name":"no id"}'),
        ("a", 3, "hh.ru", D1, "s", '{"id":null,"name":"null id"}'),
    ]
    feed = _feed(spark, lines)
    first = {(r.vacancy_id, r.source): json.loads(r.raw_json)
             for r in pipeline.ingest_feed(warehouse, feed, AS_OF).collect()}
    assert set(first) == {("2", "theirstack"), ("", "hh.ru"), ("None", "hh.ru")}
    assert first[("2", "theirstack")]["job_title"] == "first copy"
    assert pipeline.ingest_feed(warehouse, feed, AS_OF).count() == 0
    staged = {r.vacancy_id: json.loads(r.raw_json)
              for r in warehouse.staging().where(F.col("source") == "theirstack").collect()}
    assert staged["1"]["job_title"] == "old"


def test_latest_version_restage(spark):
    staged = staged_frame(spark, [("1", "theirstack", '{"id":1,"job_title":"a"}'),
                                  ("2", "theirstack", '{"job_title":"b","id":2}')])
    lines = [
        ("f", 1, "theirstack", D1, "s", '{"id":1,"job_title":"old"}'),
        ("f", 2, "theirstack", D2, "s", '{"id":1,"job_title":"new"}'),
        ("f", 3, "theirstack", D1, "s", '{"id":2,"job_title":"b"}'),
        ("f", 4, "theirstack", D1, "s", '{"id":3,"job_title":"c"}'),
    ]
    cands = staging.feed_candidates(_feed(spark, lines))
    got = {r.vacancy_id: (r.action, json.loads(r.raw_json)["job_title"])
           for r in staging.latest_version_restage(cands, staged, AS_OF).collect()}
    assert got == {"1": ("update", "new"), "3": ("insert", "c")}
