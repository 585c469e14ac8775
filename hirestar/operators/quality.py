"""Row-level data checks that stand in for the warehouse's table constraints.

A document that would break a rule (a non-integer id, a repeated key, a
missing title, text longer than its column, an amount too large for money,
a skills value that is not an array) is kept apart with every reason it has,
instead of aborting the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_RULES, Rules
from hirestar.operators.extract import document_fields, parse_staged

REASONS = (
    "bad_id", "duplicate_key", "no_title", "long_company", "long_industry",
    "long_city", "long_region", "long_skill", "long_currency", "long_experience",
    "long_employment", "salary_overflow", "skills_not_array",
)


def _longer(col: str, limit: int) -> Column:
    return F.coalesce(F.length(col) > limit, F.lit(False))


def row_reasons(rules: Rules) -> Column:
    """The rules a document breaks by itself, sorted by name."""
    int_id = F.col("int_id")
    amounts_over = F.col("amount_overflow")
    checks = [
        ("bad_id", F.col("has_id") & int_id.isNull()),
        ("no_title", int_id.isNotNull() & F.col("title").isNull()),
        ("long_company", _longer("company_name", rules.max_company_len)),
        ("long_industry", _longer("industry", rules.max_industry_len)),
        ("long_city", _longer("city_name", rules.max_city_len)),
        ("long_region", _longer("region", rules.max_region_len)),
        ("long_skill", F.coalesce(
            F.exists("skills", lambda s: F.length(s) > rules.max_skill_len), F.lit(False))),
        ("long_currency", _longer("salary_currency", rules.max_currency_len)),
        ("long_experience", _longer("experience_level", rules.max_level_len)),
        ("long_employment", _longer("employment_type", rules.max_level_len)),
        ("salary_overflow", amounts_over),
        ("skills_not_array", F.col("skills_not_array")),
    ]
    # Built in sorted order, so the array is already sorted and distinct.
    checks.sort(key=lambda item: item[0])
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _or_repeated(repeated: Column) -> Column:
    """``reasons``, with the repeated key among them where there is one."""
    return F.when(repeated, F.array_sort(F.array_append("reasons", F.lit("duplicate_key")))).otherwise(F.col("reasons"))


def with_reasons(fields: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``reasons``: the sorted rule names each document breaks.

    Repeated integer keys are counted with a window on (id, source); documents
    without an integer id are spread by their staging key so they never pile
    into one partition.  All other rules are tested before that shuffle, so
    texts only cross it when the result needs them; for fields already written
    to storage, ``with_reasons_stored`` avoids moving them at all."""
    spread = F.when(F.col("int_id").isNull(), F.xxhash64("vacancy_id", "source"))
    key_count = F.count(F.lit(1)).over(Window.partitionBy("int_id", "source", spread))
    return (fields.withColumn("reasons", row_reasons(rules)).withColumn("_keys", key_count)
            .withColumn("reasons", _or_repeated(F.col("int_id").isNotNull() & (F.col("_keys") > 1))).drop("_keys"))


def repeated_keys(fields: DataFrame) -> DataFrame:
    """(int_id, source) pairs given by two or more documents (partial aggregate
    over the two key columns only)."""
    return (fields.where(F.col("int_id").isNotNull()).groupBy("int_id", "source")
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("int_id", "source"))


def with_reasons_stored(fields: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``with_reasons`` for fields read from storage.

    The repeated keys are found from the key columns alone.  There are usually
    a handful, which adaptive execution sends to the documents where they are
    read."""
    dups = repeated_keys(fields).withColumn("_dup", F.lit(True))
    flagged = fields.withColumn("reasons", row_reasons(rules)).join(dups, ["int_id", "source"], "left")
    return flagged.withColumn("reasons", _or_repeated(F.col("_dup"))).select(*fields.columns, "reasons")


def checked_documents(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse, read every field and check every rule, in one pass over staging."""
    return with_reasons(document_fields(parse_staged(staged), rules), rules)


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0)


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0)


def check_constraints(checked: DataFrame) -> DataFrame:
    """One row per rejected document: vacancy_id, source, reasons."""
    return rejected(checked).select("vacancy_id", "source", "reasons")


def assert_none_rejected(checked: DataFrame) -> None:
    """Strict mode: fail the run on the first rejected document."""
    first = rejected(checked).select("vacancy_id", "source", "reasons").head(1)
    if first:
        row = first[0]
        raise ValueError(
            f"document ({row.vacancy_id!r}, {row.source!r}) is rejected: {list(row.reasons)}")
