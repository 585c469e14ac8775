"""Spreadsheet rows turned into shape B documents.

Each workbook row holds 21 flat cells.  Nesting them gives the same document
shape as the hh.ru feed, so the rest of the warehouse never knows a posting
came from a spreadsheet.  Workbook parsing itself stays outside: the rows
arrive as a table with one column per cell.

Exports differ in their columns.  An optional column that a table lacks takes a
default for all its rows; without a required one, every row is rejected.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.functions.text import split_list, text_flag, whole_number

REQUIRED_CELLS = ("name", "employer_name", "area_name", "area_parent_name")
BLANK_TEXT = "nan"
# Columns that an export may lack, with the value its rows take then.
OPTIONAL_COLUMNS = {
    "salary_currency": "RUR", "salary_from": None, "salary_to": None, "salary_gross": "false",
    "employer_industry": "", "experience_id": "", "experience_name": "", "employment_id": "",
    "employment_name": "", "schedule_id": "", "schedule_name": "",
}
REQUIRED_COLUMNS = ("id", "name", "published_at", "employer_id", "employer_name", "area_id", "area_name",
                    "area_parent_id", "area_parent_name", "key_skills")


def _blank(cell: Column) -> Column:
    return cell.isNull() | (cell == "")


def _text(name: str, present: Collection[str] = REQUIRED_COLUMNS) -> Column:
    """A copied text cell: a blank cell gives 'nan', as a stringified empty cell,
    while a column that is not ``present`` gives its default."""
    if name not in present:
        return F.lit(OPTIONAL_COLUMNS[name])
    c = F.col(name)
    return F.when(_blank(c), F.lit(BLANK_TEXT)).otherwise(c)


def nested_document(present: Collection[str]) -> Column:
    """The shape B document built from the row's cells (a struct), given the
    names of the columns that the table has."""
    def text(name: str) -> Column:
        return _text(name, present)

    def amount(name: str) -> Column:
        return whole_number(F.col(name) if name in present else F.lit(OPTIONAL_COLUMNS[name]).cast("double"))

    skills_cell = F.col("key_skills")
    skills = F.when(_blank(skills_cell), F.array(F.lit(BLANK_TEXT))).otherwise(
        split_list(skills_cell))
    return F.struct(
        text("id").alias("id"),
        F.col("name").alias("name"),
        text("published_at").alias("published_at"),
        F.struct(text("employer_id").alias("id"), F.col("employer_name").alias("name"),
                 text("employer_industry").alias("industry")).alias("employer"),
        F.struct(text("area_id").alias("id"), F.col("area_name").alias("name"),
                 F.struct(text("area_parent_id").alias("id"),
                          F.col("area_parent_name").alias("name")).alias("parent")).alias("area"),
        F.struct(amount("salary_from").alias("from"),
                 amount("salary_to").alias("to"),
                 text("salary_currency").alias("currency"),
                 text_flag(F.col("salary_gross") if "salary_gross" in present else text("salary_gross")).alias("gross")).alias("salary"),
        F.struct(text("experience_id").alias("id"), text("experience_name").alias("name")).alias("experience"),
        F.struct(text("employment_id").alias("id"), text("employment_name").alias("name")).alias("employment"),
        F.struct(text("schedule_id").alias("id"), text("schedule_name").alias("name")).alias("schedule"),
        F.transform(skills, lambda s: F.struct(s.alias("name"))).alias("key_skills"),
    )


def nest_flat_rows(sheet: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """workbook, row_no, doc (JSON text, NULL when the row is rejected), error:
    'missing_column' for a table without a required column, 'blank_required' for a row
    without a required cell.

    ``keep`` names extra input columns to carry along."""
    if not set(REQUIRED_COLUMNS) <= set(sheet.columns):
        return sheet.select("workbook", "row_no", *keep, F.lit(None).cast("string").alias("doc"),
                            F.lit("missing_column").alias("error"))
    missing = None
    for cell in REQUIRED_CELLS:
        cond = _blank(F.col(cell))
        missing = cond if missing is None else (missing | cond)
    doc = F.to_json(nested_document(sheet.columns), {"ignoreNullFields": "false"})
    return sheet.select(
        "workbook", "row_no", *keep,
        F.when(missing, F.lit(None).cast("string")).otherwise(doc).alias("doc"),
        F.when(missing, F.lit("blank_required")).alias("error"))


def nested_workbooks(sheets: Sequence[DataFrame]) -> DataFrame:
    """Rows of several tables, each with its own columns, as documents: workbook,
    row_no, doc, error, the staging id ``vacancy_id`` and a ``digest`` of the cells."""
    def nested(sheet: DataFrame) -> DataFrame:
        digest = F.sha2(F.to_json(F.struct(*sorted(sheet.columns))), 256)
        own_id = _text("id") if "id" in sheet.columns else F.lit(None).cast("string")
        # Worked out first, as a column of either name may come from the table.
        keyed = sheet.select("*", digest.alias("_digest"), own_id.alias("_id"))
        return nest_flat_rows(keyed, keep=["_digest", "_id"]).withColumnsRenamed(
            {"_digest": "digest", "_id": "vacancy_id"})
    return reduce(DataFrame.unionByName, map(nested, sheets))


def read_workbooks(spark: SparkSession, paths: Iterable[str]) -> list[DataFrame]:
    """Exported Parquet tables, those with the same columns as one."""
    layouts: dict = {}
    for path in paths:
        layouts.setdefault(tuple(sorted(spark.read.parquet(path).columns)), []).append(path)
    return [spark.read.parquet(*own) for own in layouts.values()]
