"""Merged skills, skills found in texts, and what skills pay.  Documents are made up for the tests."""

import json
import math

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from hirestar.operators.conform import conform_vacancies
from hirestar.operators.skills import merged_skill, named_skills
from hirestar.plans import core_jobs, pipeline, posting_jobs
from hirestar.plans.common import checked, inputs
from hirestar.plans.warehouse import Warehouse
from hirestar.session import new_run_dir
from tests.fixtures import AS_OF
from tests.test_postings_over_time import hh, staged

SPELLINGS = {
    "Power-BI": "power bi", '{"name": "Power  BI"}': "power bi", " SQL ": "sql", "ms - sql": "ms sql", "-": "",
    '{"name": 5}': '{"name": 5}', '{"name": ""}': "", "{broken": "{broken", "C++": "c++", '{"title": "a"}': '{"title": "a"}'}


def merged(name: str) -> str:
    """The same rule in plain Python."""
    try:
        value = json.loads(name)
        name = value["name"] if isinstance(value, dict) and isinstance(value.get("name"), str) else name
    except ValueError:
        pass
    return regex.sub(r"[\s\-]+", " ", name.lower()).strip()


def test_spellings_of_a_skill(spark):
    rows = spark.createDataFrame([(s,) for s in SPELLINGS], "s string").select("s", merged_skill(F.col("s"))).collect()
    assert dict(map(tuple, rows)) == SPELLINGS
    assert {s: merged(s) for s in SPELLINGS} == SPELLINGS


def test_merged_skills_share_one_row_and_stay_merged(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "skills"))
    lists = [["SQL", "sql", "Power BI"], ["power-bi"], ["-"], ["S Q L"]]
    wh.append_staging(staged(spark, [(AS_OF, "hh.ru", hh(i, key_skills=[{"name": n} for n in names]))
                                     for i, names in enumerate(lists)]))
    pipeline.build_core(wh, AS_OF)

    def links():
        return sorted(tuple(r) for r in pipeline.skill_name_links(wh.core()).collect())
    pipeline.merge_skills(wh)
    assert links() == [(0, "power bi"), (0, "sql"), (1, "power bi"), (3, "s q l")]
    assert sorted(r.skill_name for r in wh.core()["skills"].collect()) == ["power bi", "s q l", "sql"]
    version = wh.core_version()
    pipeline.merge_skills(wh)
    assert wh.core_version() == version
    wh.append_staging(staged(spark, [(AS_OF, "hh.ru", hh(i, key_skills=["SQL"])) for i in range(10, 60)]))
    pipeline.build_core(wh, AS_OF, incremental=True)
    pipeline.merge_skills(wh)
    assert links() == sorted([(0, "power bi"), (0, "sql"), (1, "power bi"), (3, "s q l")] + [(i, "sql") for i in range(10, 60)])


def test_merged_mart_counts_every_posting_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    own = {(merged(r.skill_name), r.city_name, r.vacancy_id, r.source) for r in core_jobs.star_join(spark, root).collect()}
    counts = {}
    for name, city, *_ in own:
        if name:
            counts[name, city or "Unknown"] = counts.get((name, city or "Unknown"), 0) + 1
    rows = posting_jobs.merge_skills(spark, root).collect()
    unknown = {r.city_name for r in rows} - {city for _, city in counts}
    assert sum(r.vacancy_count for r in rows) == sum(counts.values()) and len(rows) == len(counts)
    assert all(r.city_name in unknown or counts[r.skill_name, r.city_name] == r.vacancy_count for r in rows)


def test_names_stand_alone_in_texts(spark):
    texts = {1: "sql/python", 2: "nosql sql2 яsql", 3: "asp.net and .net, c++", 4: "ms sql", 5: "r&d in c", 6: "", 7: "ms\nsql c+++"}
    names = spark.createDataFrame([(n,) for n in ("sql", "python", ".net", "c++", "c", "r", "ms sql", "+", "sql")], "skill_name string")
    rows = named_skills(spark.createDataFrame(list(texts.items()), "id int, text string"), names, ["id"]).collect()
    assert sorted(map(tuple, rows)) == sorted([
        (1, "sql"), (1, "python"), (3, ".net"), (3, "c++"), (3, "c"), (3, "+"), (4, "sql"), (4, "ms sql"), (5, "r"), (5, "c"),
        (7, "sql"), (7, "c"), (7, "c++"), (7, "+")])


def test_skills_named_in_texts_match_a_plain_search(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {tuple(r) for r in posting_jobs.skills_from_text(spark, root).collect()}
    names = {merged(r.skill_name) for r in core_jobs.grow_skills(spark, root).collect()} - {""}
    listed = {}
    for r in conform_vacancies(checked(spark, root), keep=["skills", F.col("vacancy_id").alias("id")]).collect():
        listed[r.id, r.source] = r.vacancy_id, {merged(s) for s in r.skills or []}
    want = set()
    for row in inputs(spark, root, "staged_docs").collect():
        if (row.vacancy_id, row.source) not in listed:
            continue
        doc, (number, own) = json.loads(row.raw_json), listed[row.vacancy_id, row.source]
        snippet = doc.get("snippet") if isinstance(doc.get("snippet"), dict) else {}
        fields = [doc.get(k) for k in ("job_title", "name", "description")] + [snippet.get(k) for k in ("requirement", "responsibility")]
        for text in (regex.sub(r"[\s\-]+", " ", regex.sub("<[^>]*>", " ", f).lower()) for f in fields if isinstance(f, str)):
            want |= {(number, row.source, n, n in own) for n in names
                     if n in text and regex.search(rf"(?<![\p{{L}}\p{{Nd}}]){regex.escape(n)}(?![\p{{L}}\p{{Nd}}])", text)}
    assert got == want and {listed for *_, listed in got} == {True, False}


def test_named_skills_are_linked_and_survive_later_builds(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "named"))
    wh.append_staging(staged(spark, [(AS_OF, "hh.ru", hh(1, description="<b>Kafka</b> and sql")), (AS_OF, "hh.ru", hh(2, key_skills=["Kafka"])),
                                     (AS_OF, "hh.ru", hh(3, key_skills=None, name="kafka"))]))
    pipeline.build_core(wh, AS_OF)
    want = [(1, "Kafka"), (1, '{"name": "SQL"}'), (2, "Kafka"), (3, "Kafka")]
    for _ in range(2):
        pipeline.skills_from_text(wh, AS_OF)
        assert sorted(tuple(r) for r in pipeline.skill_name_links(wh.core()).collect()) == want
    wh.append_staging(staged(spark, [(AS_OF, "hh.ru", hh(i)) for i in range(10, 60)]))
    pipeline.build_core(wh, AS_OF, incremental=True)
    assert sorted(tuple(r) for r in pipeline.skill_name_links(wh.core()).where("vacancy_id < 10").collect()) == want


def test_few_companies_are_counted_exactly(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    names = {(r.vacancy_id, r.source): r.company_name for r in conform_vacancies(checked(spark, root)).collect()}
    own = {}
    for r in core_jobs.star_join(spark, root).collect():
        own.setdefault(r.skill_name, set()).add(names[r.vacancy_id, r.source])
    want = {skill: len(companies - {None}) for skill, companies in own.items()}
    assert {tuple(r) for r in core_jobs.approx_distinct_companies_by_skill(spark, root).collect()} == set(want.items())
    rough = dict(map(tuple, core_jobs.approx_distinct_companies_by_skill(spark, root, exact_below=5).collect()))
    assert rough.keys() == want.keys() and all(abs(rough[s] - n) <= max(1, 0.05 * n) for s, n in want.items())
