"""The vacancy-skill bridge and the star join the skill mart reads.

The bridge is keyed by vacancy id alone, without the source, so the same
number staged by two sources pools its skills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.operators.quality import accepted


def pooled_skills(facts: DataFrame) -> DataFrame:
    """Distinct (vacancy_id, skill_name) of fact rows with their documents' ``skills``."""
    return facts.select("vacancy_id", F.explode("skills").alias("skill_name")).distinct()


def skill_links(checked: DataFrame) -> DataFrame:
    """Distinct (vacancy_id, skill_name) of accepted documents with an integer id."""
    docs = accepted(checked).where(F.col("int_id").isNotNull())
    return pooled_skills(docs.select(F.col("int_id").alias("vacancy_id"), "skills"))


def keyed_links(links: DataFrame, skills: DataFrame) -> DataFrame:
    """Links with the skill's id in place of its name."""
    skill_ids = skills.groupBy("skill_name").agg(F.min("skill_id").alias("skill_id"))
    return links.join(skill_ids, "skill_name").select("vacancy_id", "skill_id")


def staged_integer_ids(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("int_id").isNotNull()).select(
        F.col("int_id").alias("vacancy_id")).distinct()


def rebuild_bridge(existing: DataFrame, checked: DataFrame, skills: DataFrame) -> DataFrame:
    """Drop every link of a staged integer id, then link each of its skills once.

    ``existing`` and the result hold (vacancy_id, skill_id)."""
    kept = existing.join(staged_integer_ids(checked), "vacancy_id", "left_anti")
    # Every id's links are distinct, and no id is on both sides.
    return kept.select("vacancy_id", "skill_id").unionByName(keyed_links(skill_links(checked), skills))


def name_links(bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Bridge rows with the skill name in place of its id."""
    return bridge.join(skills.select("skill_id", "skill_name"), "skill_id").select(
        "vacancy_id", "skill_name")


def star_join(fact: DataFrame, links: DataFrame) -> DataFrame:
    """Active fact rows joined to every skill link of their vacancy id.

    A fact row without links drops out; its city stays as it is (NULL when
    unknown).  All fact columns are kept for the marts."""
    return fact.where(F.col("is_active")).join(links, "vacancy_id", "inner")
