"""Undoing a landed load.  Documents are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirestar.plans import pipeline
from hirestar.plans.common import inputs, open_warehouse
from hirestar.plans.warehouse import Warehouse
from hirestar.session import new_run_dir
from tests.fixtures import AS_OF
from tests.test_postings_over_time import feed, hh, staged

DAYS = [dt.date(2026, 5, d) for d in range(25, 32)]
BAD = ("hh.ru", DAYS[1])


def noon(day):
    return dt.datetime.combine(day, dt.time(12))


def contents(wh):
    """All rows of staging, core and marts; links by name."""
    core = wh.core()
    tables = {"staging": wh.staging(), "rejects": wh.rejects(), **core, **{m: wh.mart(m) for m in pipeline.MART_NAMES}}
    return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}


def loaded(wh, lines, days=DAYS):
    for day in days:
        pipeline.ingest_feed(wh, lines.where(F.col("ds") == F.lit(day)), noon(day))
    pipeline.build_core(wh, noon(days[-1]))
    pipeline.rebuild_marts(wh, noon(days[-1]))
    return wh


def test_everything_is_as_if_the_load_had_never_landed(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lines = inputs(spark, root, "feed_lines")
    clean = lines.where(~((F.col("source") == BAD[0]) & (F.col("ds") == F.lit(BAD[1]))))
    want = loaded(open_warehouse(spark, root, "clean"), clean)
    wh = loaded(open_warehouse(spark, root, "dirty"), lines)
    before = {(r.vacancy_id, r.source): r for r in wh.appended().collect()}
    undone = pipeline.rollback_load(wh, lines, *BAD, noon(DAYS[-1])).collect()
    expected = contents(want)
    assert contents(wh) == expected
    after = {(r.vacancy_id, r.source): r for r in wh.appended().collect()}
    theirs = {k for k, r in before.items() if k[1] == BAD[0] and r.loaded_at == noon(BAD[1])}
    assert theirs and {(r.vacancy_id, r.source) for r in undone} == theirs
    for r in undone:
        now = after.get((r.vacancy_id, r.source))
        assert (r.action, r.raw_json, r.loaded_at) == (("replaced", now.raw_json, now.loaded_at) if now else ("removed", None, None))
    version = wh.core_version()
    assert pipeline.rollback_load(wh, lines, *BAD, noon(DAYS[-1])).collect() == undone and wh.core_version() == version
    assert pipeline.ingest_feed(wh, lines, AS_OF).count() == 0
    assert contents(wh) == expected


@pytest.mark.parametrize("together", [True, False])
def test_later_landings_take_the_place_of_undone_ones(spark, together, monkeypatch):
    wh = Warehouse.create(spark, new_run_dir(spark, "undo"))
    wh.append_staging(staged(spark, [(noon(DAYS[0]), "hh.ru", hh(9, name="base"))]))
    lines = feed(spark, [
        (DAYS[0], "a", 1, "hh.ru", hh(1, name="early")), (DAYS[1], "b", 1, "hh.ru", hh(1, name="bad")),
        (DAYS[1], "b", 2, "hh.ru", hh(2, name="bad", employer={"name": "Wrong"})), (DAYS[1], "b", 3, "hh.ru", hh(3, name="bad")),
        (DAYS[1], "b", 4, "theirstack", hh(2)), (DAYS[1], "b", 5, "hh.ru", hh(9, name="bad")),
        (DAYS[2], "c", 2, "hh.ru", hh(3, name="second")), (DAYS[2], "c", 1, "hh.ru", hh(3, name="first"))])
    if together:
        pipeline.ingest_feed(wh, lines, noon(DAYS[2]))
        pipeline.build_core(wh, AS_OF)
    else:
        loaded(wh, lines, DAYS[:3])
    # A stop between staging and the core is made good by the next build.
    with monkeypatch.context() as stop:
        stop.setattr(pipeline, "build_core", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.rollback_load(wh, lines, *BAD, AS_OF)
    pipeline.build_core(wh, AS_OF, incremental=True)
    assert sorted((r.vacancy_id, r.source, json.loads(r.raw_json).get("name")) for r in wh.staging().collect()) == [
        ("1", "hh.ru", "early"), ("2", "theirstack", None), ("3", "hh.ru", "first"), ("9", "hh.ru", "base")]
    assert {r.name for r in wh.core()["companies"].collect()} == {"Acme"}
    assert {r.title for r in wh.core()["vacancies"].collect()} == {"early", "first", "base"}
    got = pipeline.rollback_load(wh, lines, *BAD, AS_OF).collect()
    assert sorted((r.vacancy_id, r.action, r.loaded_at) for r in got) == [("2", "removed", None), ("3", "replaced", noon(DAYS[2]))]
    # Undoing a load that staged nothing leaves all as it is.
    rows = contents(wh)
    assert pipeline.rollback_load(wh, lines, "hh.ru", DAYS[5], AS_OF).count() == 0 and contents(wh) == rows
