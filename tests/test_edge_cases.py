"""Edge cases of the conform rules, one small hand-made input each."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from hirestar.operators import aggregates, marts
from hirestar.operators.bridge import skill_links, star_join
from hirestar.operators.conform import active_recent, conform_vacancies
from hirestar.operators.dimensions import grow_companies, new_companies
from hirestar.operators.extract import explode_skills, parse_staged
from hirestar.operators.quality import check_constraints, checked_documents
from hirestar.schemas import COMPANIES
from tests.fixtures import AS_OF, staged_frame


def _fact(spark, docs):
    return conform_vacancies(checked_documents(staged_frame(spark, docs)), AS_OF)


def test_other_currency_uses_dollar_rate(spark):
    row = _fact(spark, [("1", "hh.ru", '{"id":"1","name":"x","salary":{"from":1000,"currency":"KZT"}}')]).first()
    assert row.salary_from_rub == D("90000.00")


def test_eur_with_only_dollar_amount(spark):
    row = _fact(spark, [("1", "theirstack",
                         '{"id":1,"job_title":"x","salary_currency":"EUR","min_annual_salary_usd":1200}')]).first()
    assert row.salary_from == D("100.00")
    assert row.salary_from_rub is None


def test_rejections_with_reasons(spark):
    docs = [
        ("abc", "theirstack", '{"id":"abc","job_title":"x"}'),
        ("2", "theirstack", '{"id":2}'),
        ("3", "theirstack", '{"id":3,"job_title":"x","locations":[{"city":"' + "c" * 41 + '"}]}'),
        ("4", "theirstack", '{"id":4,"job_title":"x","technology_slugs":"python"}'),
        ("5", "theirstack", '{"id":5,"job_title":"x","min_annual_salary":1e20}'),
        ("6", "hh.ru", '{"id":"6","name":"x"}'),
        ("06", "hh.ru", '{"id":"06","name":"y"}'),
    ]
    got = {r.vacancy_id: list(r.reasons) for r in
           check_constraints(checked_documents(staged_frame(spark, docs))).collect()}
    assert got == {"abc": ["bad_id"], "2": ["no_title"], "3": ["long_city"],
                   "4": ["skills_not_array"], "5": ["salary_overflow"],
                   "6": ["duplicate_key"], "06": ["duplicate_key"]}


def test_skills_choice(spark):
    docs = [
        ("1", "theirstack", '{"id":1,"technology_slugs":[],"key_skills":[{"name":"SQL"}]}'),
        ("2", "theirstack", '{"id":2,"technology_slugs":null,"key_skills":[{"name":"SQL"}]}'),
        ("3", "theirstack", '{"id":3,"technology_slugs":["a",null,"","a",{"k":"v,w"}]}'),
    ]
    rows = explode_skills(parse_staged(staged_frame(spark, docs))).collect()
    got = sorted((r.vacancy_id, r.position, r.skill_name) for r in rows)
    assert got == [("2", 0, '{"name": "SQL"}'), ("3", 0, "a"), ("3", 3, "a"),
                   ("3", 4, '{"k": "v,w"}')]


def test_median_and_mean_round_half_up(spark):
    docs = [(str(i), "hh.ru", f'{{"id":"{i}","name":"x","salary":{{"from":{v},"currency":"RUR"}}}}')
            for i, v in ((1, "1.01"), (2, "1.02"))]
    fact = _fact(spark, docs)
    med = aggregates.median_salary(fact).first()
    avg = aggregates.average_salary(fact).first()
    assert med.median_salary == D("1.02") and med.n == 2
    assert avg.avg_from == D("1.02")


def test_mean_rounds_once(spark):
    rows = [(D("0.01"),)] * 10000 + [(D("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "salary_from_rub decimal(12,2)")
    got = df.agg(aggregates.exact_mean(F.col("salary_from_rub")).alias("m")).first().m
    assert got == D("0.00")


def test_recent_window_bounds(spark):
    cutoff = AS_OF - dt.timedelta(days=90)
    docs = [
        ("1", "theirstack", '{"id":1,"job_title":"x"}'),
        ("2", "theirstack", '{"id":2,"job_title":"x"}'),
        ("3", "theirstack", '{"id":3,"job_title":"x"}'),
    ]
    fact = _fact(spark, docs).withColumn(
        "published_at",
        F.when(F.col("vacancy_id") == 1, F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz"))
        .when(F.col("vacancy_id") == 2,
              F.lit((cutoff - dt.timedelta(seconds=1)).isoformat(" ")).cast("timestamp_ntz")))
    kept = [r.vacancy_id for r in active_recent(fact, AS_OF, 90).collect()]
    assert kept == [1]


def test_new_company_takes_smallest_industry(spark):
    docs = [
        ("1", "theirstack", '{"id":1,"job_title":"x","company":"New","company_object":{"industry":"Retail"}}'),
        ("2", "theirstack", '{"id":2,"job_title":"x","company":"New","company_object":{"industry":"IT"}}'),
        ("", "theirstack", '{"job_title":"x","company":"NoId"}'),
    ]
    checked = checked_documents(staged_frame(spark, docs))
    known = spark.createDataFrame([(5, "Old", None, AS_OF)], COMPANIES)
    grown = {r.name: r for r in grow_companies(checked, known, AS_OF).collect()}
    assert set(grown) == {"Old", "New", "NoId"}
    assert grown["New"].industry == "IT"
    assert grown["Old"].company_id == 5
    assert len({r.company_id for r in grown.values()}) == 3
    assert new_companies(checked, known).count() == 2
    assert _fact(spark, docs).count() == 2


def test_same_id_two_sources_pool_skills(spark):
    docs = [
        ("7", "theirstack", '{"id":7,"job_title":"x","technology_slugs":["a"]}'),
        ("7", "hh.ru", '{"id":"7","name":"y","key_skills":[{"name":"b"}]}'),
    ]
    checked = checked_documents(staged_frame(spark, docs))
    rows = star_join(conform_vacancies(checked, AS_OF), skill_links(checked)).collect()
    got = sorted((r.source, r.skill_name) for r in rows)
    assert got == [("hh.ru", "a"), ("hh.ru", '{"name": "b"}'),
                   ("theirstack", "a"), ("theirstack", '{"name": "b"}')]


def test_repeated_json_key_keeps_last(spark):
    row = _fact(spark, [("1", "theirstack", '{"id":1,"job_title":"a","job_title":"b"}')]).first()
    assert row.title == "b"


def test_skills_stats_labels_unknown_city(spark):
    docs = [("1", "theirstack", '{"id":1,"job_title":"x","technology_slugs":["a"]}')]
    checked = checked_documents(staged_frame(spark, docs))
    row = marts.skills_stats(conform_vacancies(checked, AS_OF), skill_links(checked), AS_OF).first()
    assert (row.skill_name, row.city_name, row.vacancy_count) == ("a", "Unknown", 1)
