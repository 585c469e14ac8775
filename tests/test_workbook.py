"""Spreadsheet rows nested into shape B documents."""

import json

from hirestar.sources.workbook import nest_flat_rows

CELLS = ("id", "name", "published_at", "employer_id", "employer_name", "employer_industry",
         "area_id", "area_name", "area_parent_id", "area_parent_name", "key_skills",
         "salary_currency", "salary_gross", "experience_id", "experience_name", "employment_id",
         "employment_name", "schedule_id", "schedule_name")
SCHEMA = ("workbook string, row_no int, " + ", ".join(f"{c} string" for c in CELLS)
          + ", salary_from double, salary_to double")


def _row(**cells):
    base = {c: "v" for c in CELLS}
    base.update(cells)
    nums = (base.pop("salary_from", None), base.pop("salary_to", None))
    return ("book.xlsx", 2, *[base[c] for c in CELLS], *nums)


def test_nesting_rules(spark):
    rows = [
        _row(key_skills=" a, ,b,a ", salary_from=12.9, salary_to=float("nan"), salary_gross="True"),
        _row(key_skills=None, employer_industry=None, salary_gross="да"),
        _row(name=None),
    ]
    rows = [(r[0], i + 2, *r[2:]) for i, r in enumerate(rows)]
    got = {r.row_no: r for r in nest_flat_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = json.loads(got[2].doc)
    assert [s["name"] for s in first["key_skills"]] == ["a", "b", "a"]
    assert first["salary"] == {"from": 12, "to": None, "currency": "v", "gross": True}
    second = json.loads(got[3].doc)
    assert second["key_skills"] == [{"name": "nan"}]
    assert second["employer"]["industry"] == "nan"
    assert second["salary"]["gross"] is False
    assert got[4].doc is None and got[4].error == "blank_required"
