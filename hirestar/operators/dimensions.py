"""Company, city and skill dimensions: grow by new names, never change old rows.

New names come from accepted documents, including those without an id.  A
new name with several attribute values gets one row carrying the smallest
non-null value, so a name never fans out into two rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF
from hirestar.functions.time import timestamp_lit
from hirestar.operators.joins import checkpointed
from hirestar.operators.quality import accepted

# Ids of new rows carry bit 62, which keeps them clear of small hand-made ids.
_ID_MASK = 0x3FFFFFFFFFFFFFFF
_ID_FLAG = 0x4000000000000000
MAX_KEY_ATTEMPTS = 16


def surrogate_id(name: Column, kind: str, attempt: int = 0) -> Column:
    """A stable id for a dimension name: a 64-bit hash of kind, attempt and name."""
    h = F.xxhash64(F.lit(kind), F.lit(attempt), name)
    return h.bitwiseAND(F.lit(_ID_MASK)).bitwiseOR(F.lit(_ID_FLAG))


def _clashing_names(rows: DataFrame, name: str, id_col: str, taken_ids: DataFrame) -> DataFrame:
    """Names whose id is already taken, or shared with a smaller name."""
    ranked = rows.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(id_col).orderBy(name)))
    shared = ranked.where(F.col("_rank") > 1).select(name)
    taken = rows.join(taken_ids.select(F.col(taken_ids.columns[0]).alias(id_col)),
                      id_col, "left_semi").select(name)
    return shared.unionByName(taken).distinct()


def assign_keys(new_rows: DataFrame, name: str, id_col: str, taken_ids: DataFrame,
                kind: str) -> DataFrame:
    """Give each new name a stable surrogate id that no other row holds.

    The id depends only on the name, unless it collides with a known id or
    another new name; colliding names (all but the smallest, for a shared
    id) are rehashed with the next attempt number until none collide.  The
    new rows are checkpointed so the check and the caller read the same rows."""
    rows = checkpointed(new_rows.withColumn(id_col, surrogate_id(F.col(name), kind)))
    for attempt in range(1, MAX_KEY_ATTEMPTS + 1):
        clashes = _clashing_names(rows, name, id_col, taken_ids)
        if clashes.isEmpty():
            return rows
        moved = clashes.withColumn("_moved", F.lit(True))
        rows = (rows.join(moved, name, "left")
                .withColumn(id_col, F.when(F.col("_moved"), surrogate_id(F.col(name), kind, attempt))
                            .otherwise(F.col(id_col)))
                .drop("_moved"))
        rows = checkpointed(rows)
    raise RuntimeError(f"could not give distinct ids to new {kind} names")


def _new_names(docs: DataFrame, name: str, attr: str | None, known: DataFrame,
               known_name: str) -> DataFrame:
    named = docs.where(F.col(name).isNotNull())
    if attr is None:
        cand = named.select(name).distinct()
    else:
        cand = named.groupBy(name).agg(F.min(attr).alias(attr))
    known_names = known.select(F.col(known_name).alias(name))
    return cand.join(known_names, name, "left_anti")


def new_companies(checked: DataFrame, known: DataFrame) -> DataFrame:
    docs = accepted(checked).select(F.col("company_name").alias("name"), "industry")
    return _new_names(docs, "name", "industry", known, "name")


def new_cities(checked: DataFrame, known: DataFrame) -> DataFrame:
    docs = accepted(checked).select("city_name", "region")
    return _new_names(docs, "city_name", "region", known, "city_name")


def new_skills(checked: DataFrame, known: DataFrame) -> DataFrame:
    docs = accepted(checked).select(F.explode("skills").alias("skill_name"))
    return _new_names(docs, "skill_name", None, known, "skill_name")


def company_rows(checked: DataFrame, known: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One keyed row per company name that is not known yet."""
    new = assign_keys(new_companies(checked, known), "name", "company_id", known.select("company_id"), "company")
    return new.select("company_id", "name", "industry", timestamp_lit(as_of).alias("created_at"))


def city_rows(checked: DataFrame, known: DataFrame) -> DataFrame:
    """One keyed row per city name that is not known yet."""
    new = assign_keys(new_cities(checked, known), "city_name", "city_id", known.select("city_id"), "city")
    return new.select("city_id", "city_name", "region")


def skill_rows(checked: DataFrame, known: DataFrame) -> DataFrame:
    """One keyed row per skill name that is not known yet."""
    new = assign_keys(new_skills(checked, known), "skill_name", "skill_id", known.select("skill_id"), "skill")
    return new.select("skill_id", "skill_name")


def grow_companies(checked: DataFrame, known: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Known companies unchanged plus one keyed row per new name."""
    new = company_rows(checked, known, as_of)
    return known.select(*new.columns).unionByName(new)


def grow_cities(checked: DataFrame, known: DataFrame) -> DataFrame:
    new = city_rows(checked, known)
    return known.select(*new.columns).unionByName(new)


def grow_skills(checked: DataFrame, known: DataFrame) -> DataFrame:
    new = skill_rows(checked, known)
    return known.select(*new.columns).unionByName(new)


def id_by_name(dim: DataFrame, name: str, id_col: str) -> DataFrame:
    """One id per name: the smallest, when a name occurs on several rows."""
    return dim.groupBy(name).agg(F.min(id_col).alias(id_col))


def lookup_dimensions(fact: DataFrame, companies: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach company and city ids by exact name; never drops or repeats a row.

    Both lookups are left joins against one row per name; the planner picks
    broadcast or sort-merge from the dimension's measured size."""
    comp = id_by_name(companies, "name", "company_id").withColumnRenamed("name", "_company")
    city = id_by_name(cities, "city_name", "city_id").withColumnRenamed("city_name", "_city")
    joined = (fact.join(comp, fact["company_name"] == comp["_company"], "left")
              .join(city, fact["city_name"] == city["_city"], "left"))
    return joined.select(
        "vacancy_id", "source", "company_id", F.col("_company").alias("company_name"),
        "city_id", F.col("_city").alias("city_name"))
