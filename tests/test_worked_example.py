"""The four-document example, checked against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from hirestar.operators import marts
from hirestar.operators.bridge import skill_links
from hirestar.operators.conform import conform_vacancies
from hirestar.operators.quality import checked_documents
from tests.fixtures import AS_OF, WORKED_EXAMPLE, staged_frame


@pytest.fixture(scope="module")
def core(spark):
    checked = checked_documents(staged_frame(spark, WORKED_EXAMPLE)).cache()
    return checked, conform_vacancies(checked, AS_OF).cache(), skill_links(checked).cache()


def test_fact_rows(core):
    _, fact, _ = core
    rows = {r.vacancy_id: r for r in fact.collect()}
    assert set(rows) == {1, 2, 3, 4}
    expected = {
        1: (D("5000.00"), D("7000.00"), D("500000.00"), D("700000.00"), "remote", True,
            dt.datetime(2026, 5, 21)),
        2: (D("8333.33"), None, D("187500.00"), None, "hybrid", False, dt.datetime(2026, 5, 1)),
        3: (D("8333.33"), D("10000.00"), D("750000.00"), D("900000.00"), "office", None,
            dt.datetime(2026, 1, 10)),
        4: (D("200000.00"), D("300000.00"), D("200000.00"), D("300000.00"), "office", True,
            dt.datetime(2026, 5, 15, 10)),
    }
    for vid, exp in expected.items():
        r = rows[vid]
        got = (r.salary_from, r.salary_to, r.salary_from_rub, r.salary_to_rub, r.schedule,
               r.remote_possible, r.published_at)
        assert got == exp, vid
        assert r.salary_gross is False
        assert r.is_active is True


def test_bridge_rows(core):
    _, _, links = core
    got = sorted((r.vacancy_id, r.skill_name) for r in links.collect())
    assert got == [(1, "python"), (1, "spark"), (2, "python"), (3, "python"), (4, '{"name": "SQL"}')]


def test_skills_stats(core):
    _, fact, links = core
    rows = marts.skills_stats(fact, links, AS_OF).collect()
    got = {(r.skill_name, r.city_name): r for r in rows}
    assert set(got) == {("python", "Berlin"), ("spark", "Berlin"), ("python", "Unknown"),
                        ('{"name": "SQL"}', "Москва")}
    r = got[("python", "Berlin")]
    assert (r.vacancy_count, r.avg_salary_from, r.avg_salary_to, r.median_salary, r.min_salary,
            r.max_salary) == (2, D("343750.00"), D("700000.00"), D("343750.00"),
                              D("187500.00"), D("700000.00"))
    assert (r.junior_count, r.middle_count, r.senior_count, r.remote_count, r.office_count) == (
        0, 1, 1, 1, 1)
    r = got[("python", "Unknown")]
    assert (r.vacancy_count, r.median_salary, r.junior_count) == (1, D("750000.00"), 1)
    r = got[('{"name": "SQL"}', "Москва")]
    assert (r.avg_salary_from, r.remote_count, r.office_count) == (D("200000.00"), 1, 0)
    assert all(r.stat_date == dt.date(2026, 6, 1) for r in rows)


def test_company_stats(core):
    _, fact, _ = core
    rows = {r.company_name: r for r in marts.company_stats(fact, AS_OF).collect()}
    assert set(rows) == {"Acme", "Gamma"}
    assert (rows["Acme"].active_vacancies, rows["Acme"].avg_salary, rows["Acme"].max_salary,
            rows["Acme"].cities_count) == (2, D("600000.00"), D("700000.00"), 1)
    assert (rows["Gamma"].active_vacancies, rows["Gamma"].avg_salary,
            rows["Gamma"].max_salary) == (1, D("250000.00"), D("300000.00"))


def test_market_dynamics(core):
    _, fact, _ = core
    rows = marts.market_dynamics(fact, AS_OF).collect()
    got = {(r.city_name, r.is_total): r for r in rows}
    assert len(rows) == 4
    berlin = got[("Berlin", False)]
    assert (berlin.total_vacancies, berlin.active_companies, berlin.avg_salary,
            berlin.median_salary) == (2, 1, D("600000.00"), D("343750.00"))
    unknown = got[("All Cities", False)]
    assert (unknown.total_vacancies, unknown.avg_salary, unknown.median_salary,
            unknown.junior_vacancies) == (1, D("825000.00"), D("750000.00"), 1)
    total = got[("All Cities", True)]
    assert (total.total_vacancies, total.active_companies, total.avg_salary, total.median_salary,
            total.remote_vacancies, total.office_vacancies) == (
        4, 3, D("558333.33"), D("350000.00"), 2, 1)


def test_empty_core_gives_one_total_row(spark, core):
    _, fact, _ = core
    rows = marts.market_dynamics(fact.where(F.lit(False)), AS_OF).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.city_name, r.is_total, r.total_vacancies, r.avg_salary, r.median_salary) == (
        "All Cities", True, 0, None, None)
