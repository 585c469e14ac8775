"""Shared setup of the jobs that read a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestar.operators.joins import checkpointed
from hirestar.operators.quality import checked_documents
from hirestar.plans.warehouse import Warehouse
from hirestar.session import new_run_dir, prepare
from hirestar.sources.tables import read_table, table_path

DIMENSION_TABLES = {
    "companies": "known_companies",
    "cities": "known_cities",
    "skills": "known_skills",
}


def inputs(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def checked(spark: SparkSession, root: str, rules=None) -> DataFrame:
    """Staged documents parsed, read and checked (lazy)."""
    staged = inputs(spark, root, "staged_docs")
    return checked_documents(staged) if rules is None else checked_documents(staged, rules)


def checked_once(spark: SparkSession, root: str) -> DataFrame:
    """``checked``, written once for jobs that read it several times."""
    return checkpointed(checked(spark, root))


def open_warehouse(spark: SparkSession, root: str, name: str, with_known: bool = True,
                   staged: bool = True) -> Warehouse:
    """A fresh warehouse under the shared folder, seeded from the input tables
    in place: staged_docs as staging and the known dimension rows."""
    prepare(spark)
    dims = ({k: table_path(root, v) for k, v in DIMENSION_TABLES.items()} if with_known else {})
    paths = [table_path(root, "staged_docs")] if staged else []
    return Warehouse.create(spark, new_run_dir(spark, name), paths, dims)
