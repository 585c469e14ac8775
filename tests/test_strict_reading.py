"""Values that are easy to lose: odd lines, huge numbers, long texts, shared numbers.

All documents here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from hirestar.operators.extract import monthly_salary, parse_published_at, parse_staged
from hirestar.operators.quality import check_constraints, checked_documents
from hirestar.operators.search import catalogue, search_feed
from hirestar.plans import history_jobs, pipeline
from hirestar.plans.warehouse import Warehouse
from hirestar.session import new_run_dir
from hirestar.sources.documents import read_json_documents
from hirestar.sources.landing import read_ndjson
from tests.fixtures import AS_OF, staged_frame
from tests.test_workbook import CELLS


def feed(spark, lines, source="theirstack"):
    return spark.createDataFrame(
        [("f", i, source, dt.date(2026, 5, 31), "Data Engineer", line) for i, line in enumerate(lines)],
        "file_path string, line_no int, source string, ds date, search string, line string")


def test_text_after_a_value_is_malformed(spark):
    lines = ['{"id":1} trailing', '{"id":2}{"id":3}', '{"id":5}}', '{"id":6}]', '1],[2', '{"id":7},{"id":8}',
             ' {"id":9} ', '[1]', '{"a":"]"}']
    got = {r.line_no: r.error for r in read_ndjson(feed(spark, lines)).collect()}
    assert [got[i] for i in range(9)] == ["malformed"] * 6 + [None, "not_object", None]


def test_long_skill_texts_and_escapes(spark):
    long = "z" * 1_000_000
    docs = staged_frame(spark, [
        ("1", "hh.ru", '{"id":"1","name":"a","key_skills":[{"name":"%s"}]}' % long),
        ("2", "hh.ru", '{"id":"2","name":"a","key_skills":[{"name":"a,b\\"c:d"}]}')])
    checked = checked_documents(docs)
    assert [(r.vacancy_id, r.reasons) for r in check_constraints(checked).collect()] == [("1", ["long_skill"])]
    assert checked.where("vacancy_id = '2'").first().skills == ['{"name": "a,b\\"c:d"}']


@pytest.mark.parametrize("amount", ["1e21", "1e25", "1e40"])
def test_a_huge_amount_is_an_overflow_not_missing(spark, amount):
    docs = staged_frame(spark, [("1", "theirstack", '{"id":1,"job_title":"a","min_annual_salary":%s,'
                                 '"min_annual_salary_usd":120000}' % amount)])
    assert check_constraints(checked_documents(docs)).first().reasons == ["salary_overflow"]
    assert monthly_salary(parse_staged(docs)).first().salary_from is None


def test_a_number_with_a_line_break_is_no_id(spark):
    docs = staged_frame(spark, [("3\n", "hh.ru", '{"id":"3\\n","name":"a"}')])
    assert check_constraints(checked_documents(docs)).first().reasons == ["bad_id"]


def test_search_needs_its_own_date(spark):
    def doc(i, date):
        return ('{"id":%d,"job_title":"Data Engineer","locations":[{"country_code":"DE"}],"technology_slugs":["sql"],'
                '"max_annual_salary_usd":9,%s}' % (i, date))
    lines = [doc(1, '"date_posted":"2026-05-30"'), doc(2, '"published_at":"2026-05-30T10:00:00+0300"'),
             doc(3, '"date_posted":"2026-05-30junk"')]
    assert [r.vacancy_id for r in search_feed(catalogue(feed(spark, lines), "theirstack")).collect()] == [1]


def test_catalogue_keeps_every_id_that_is_not_null(spark):
    lines = ['{"id":"None"}', '{"id":""}', '{"id":null}', '{"name":"a"}']
    assert sorted(r.vacancy_id for r in catalogue(feed(spark, lines, "hh.ru"), "hh.ru").collect()) == ["", "None"]


def test_one_number_under_two_sources_pools_its_skills_over_days(spark):
    first = [("5", "hh.ru", '{"id":"5","name":"a","employer":{"name":"A"},"key_skills":["A"]}'),
             ("6", "hh.ru", '{"id":"6","name":"a","key_skills":["A"]}')]
    later = [("5", "theirstack", '{"id":5,"job_title":"a","technology_slugs":["b"]}')]
    links = []
    for incremental in (True, False):
        wh = Warehouse.create(spark, new_run_dir(spark, "pool"))
        for batch in (first, later):
            wh.append_staging(staged_frame(spark, batch))
            pipeline.build_core(wh, AS_OF, incremental=incremental)
        links.append(sorted(tuple(r) for r in pipeline.skill_name_links(wh.core()).collect()))
    assert links[0] == links[1] == [(5, "A"), (5, "b"), (6, "A")]


def test_a_second_daily_run_changes_nothing(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "rerun"))
    lines = feed(spark, ['{"id":1,"job_title":"a"}', "{broken"])
    sheet = spark.createDataFrame([], sheet_schema())

    def state():
        return (wh.core_version(), len(wh.staging_batches()),
                spark.read.parquet(f"{wh.root}/quarantine/landing").count())
    pipeline.run_daily(wh, lines, sheet, AS_OF)
    before = state()
    pipeline.run_daily(wh, lines, sheet, AS_OF)
    assert state() == before == (1, 1, 1)


def test_other_bad_rows_at_old_positions_are_kept_too(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "replaced"))
    for broken, title in (("{one", "a"), ("{two", "b"), ("{two", "b")):
        pipeline.ingest_feed(wh, feed(spark, [broken]), AS_OF)
        row = {"workbook": "w", "row_no": 1, "name": title}
        pipeline.ingest_sheet(wh, spark.createDataFrame([row], sheet_schema()), AS_OF)
    assert [spark.read.parquet(f"{wh.root}/quarantine/{kind}").count() for kind in ("landing", "workbook")] == [2, 2]


def sheet_schema():
    texts = ", ".join(f"{c} string" for c in CELLS)
    return f"workbook string, row_no int, {texts}, salary_from double, salary_to double"


def test_a_lost_core_table_is_an_error(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "lost"), (), {"companies": new_run_dir(spark, "gone")})
    with pytest.raises(AnalysisException, match="gone"):
        wh.core()["companies"].count()


def test_company_churn_labels_swap_with_the_days(spark):
    a, b = dt.date(2026, 3, 31), dt.date(2026, 5, 31)
    history = spark.createDataFrame([(a, "A", 1), (b, "A", 5), (a, "B", 2), (b, "C", 3)],
                                    "stat_date date, company_name string, active_vacancies long")

    def got(*days):
        return {tuple(r) for r in history_jobs.company_changes(history, *days).collect()}
    assert got(a, b) == {("B", "disappeared", 2), ("C", "appeared", 3)}
    assert got(b, a) == {("B", "appeared", 2), ("C", "disappeared", 3)}
    assert got(a, a) == set()


def test_text_that_is_no_date_gives_none(spark):
    def doc(i, **fields):
        return str(i), "hh.ru", json.dumps({"id": str(i), "name": "a", **fields})
    docs = staged_frame(spark, [
        doc(1, published_at="2026"), doc(2, date_posted="2026-05-01\n"), doc(3, published_at="2026-05-15T10:00:00+0300"),
        doc(4, date_posted="2026-02-30", published_at="2026-03-01"), doc(5, published_at="T10:00"), doc(6, published_at="2026-05")])
    got = {r.vacancy_id: r.published_at for r in parse_published_at(parse_staged(docs)).collect()}
    assert got == {1: None, 2: None, 3: dt.datetime(2026, 5, 15, 10), 4: dt.datetime(2026, 3, 1), 5: None, 6: None}


@pytest.mark.parametrize("text", ['[{"a":1}] junk', '[{"a":1}][{"a":2}]', '[{"a":1}', " "])
def test_a_file_with_more_or_less_than_one_value_is_an_error(spark, tmp_path, text):
    (tmp_path / "good.json").write_text('\ufeff[{"a":1},\n null]\n', encoding="utf-8")
    assert [(r.position, r.doc) for r in read_json_documents(spark, str(tmp_path)).collect()] == [(0, '{"a":1}'), (1, "null")]
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(Exception, match="not valid JSON: .*bad.json"):
        read_json_documents(spark, str(tmp_path)).collect()


def test_a_failed_commit_leaves_one_reject_with_its_true_reason(spark, monkeypatch):
    wh = Warehouse.create(spark, new_run_dir(spark, "retry"))
    wh.append_staging(staged_frame(spark, [("1", "hh.ru", '{"id":"1","name":"a","area":{"name":"%s"}}' % ("z" * 50))]))
    with monkeypatch.context() as patch:
        patch.setattr(wh, "commit_core", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.build_core(wh, AS_OF, incremental=True)
    for incremental in (True, True, False, False):
        pipeline.build_core(wh, AS_OF, incremental=incremental)
        assert [(r.vacancy_id, r.int_id, r.reasons) for r in wh.rejects().collect()] == [("1", 1, ["long_city"])]
