"""Warehouse storage rules: atomic core versions, day snapshots, publishing scopes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirestar.plans import pipeline
from hirestar.plans.warehouse import Warehouse
from hirestar.session import new_run_dir
from tests.fixtures import AS_OF, WORKED_EXAMPLE, staged_frame


@pytest.fixture()
def warehouse(spark):
    base = new_run_dir(spark, "base")
    staged_frame(spark, WORKED_EXAMPLE).write.parquet(base)
    return Warehouse.create(spark, new_run_dir(spark, "wh"), [base])


def _snapshot(wh):
    return {name: sorted(map(tuple, df.collect())) for name, df in wh.core().items()}


def test_core_rerun_changes_nothing(warehouse):
    pipeline.build_core(warehouse, AS_OF)
    first = _snapshot(warehouse)
    assert {k: len(v) for k, v in first.items()} == {
        "companies": 3, "cities": 2, "skills": 3, "vacancies": 4, "vacancy_skills": 5}
    pipeline.build_core(warehouse, AS_OF)
    assert _snapshot(warehouse) == first


def test_failed_commit_leaves_previous_core(spark, warehouse):
    pipeline.build_core(warehouse, AS_OF)
    version = warehouse.core_version()
    before = _snapshot(warehouse)
    broken = {name: warehouse.stored(name) for name in before}
    broken["vacancy_skills"] = broken["vacancy_skills"].withColumn(
        "vacancy_id", F.raise_error(F.lit("lost in transit")).cast("bigint"))
    with pytest.raises(Exception, match="lost in transit"):
        warehouse.commit_core(broken)
    assert warehouse.core_version() == version
    assert _snapshot(warehouse) == before


def test_incremental_build_equals_full_build(spark):
    from tests.fixtures import LOADED
    first = [("1", "theirstack", '{"id":1,"job_title":"a","company":"A","technology_slugs":["x"]}'),
             ("2", "theirstack", '{"id":2,"job_title":"b","company":"B","technology_slugs":["y"]}')]
    later = [("3", "theirstack", '{"id":3,"job_title":"c","company":"C","technology_slugs":["z"]}'),
             ("02", "theirstack", '{"id":"02","job_title":"dup","company":"D"}')]
    base = new_run_dir(spark, "base")
    staged_frame(spark, first).write.parquet(base)
    inc = Warehouse.create(spark, new_run_dir(spark, "inc"), [base])
    full = Warehouse.create(spark, new_run_dir(spark, "full"), [base])
    for wh in (inc, full):
        pipeline.build_core(wh, AS_OF, incremental=wh is inc)
        wh.append_staging(staged_frame(spark, later, LOADED))
    v = pipeline.build_core(inc, AS_OF, incremental=True)
    assert pipeline.build_core(inc, AS_OF, incremental=True) == v
    pipeline.build_core(full, AS_OF)

    def tables(wh):
        out = {}
        for name, df in wh.core().items():
            cols = [c for c in df.columns if c not in ("company_id", "city_id", "skill_id", "created_at", "updated_at")]
            out[name] = sorted(map(tuple, df.select(*cols).collect()))
        return out
    assert tables(inc) == tables(full)
    assert sorted(r.vacancy_id for r in inc.core()["vacancies"].collect()) == [1, 3]


def test_appends_are_logged_with_counts(spark, warehouse):
    warehouse.append_staging(staged_frame(spark, [("9", "hh.ru", '{"id":"9"}'), ("8", "hh.ru", '{"id":"8"}')]))
    warehouse.append_staging(staged_frame(spark, []))
    logged = sorted(r.rows for r in spark.read.parquet(f"{warehouse.root}/reports/loads").collect())
    assert logged == [2]
    assert len(warehouse.staging_batches()) == 2
