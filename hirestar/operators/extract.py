"""Per-document fields of staged postings, for both document shapes.

Shape A (theirstack) and shape B (hh.ru and the spreadsheet) keep the same
facts under different paths.  Every field takes the first of its shape A and
shape B paths that is present and not JSON null, so the code never branches
on the source.  All reads are variant lookups on a document parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_RULES, Rules
from hirestar.functions.json import (
    AMOUNT_TYPE, amount_at, element_text, first_text, flag_at, integer_id,
    parse_document, present, text_at, value_at,
)

# A calendar day, and the time of day with its UTC offset that may follow it.
_DAY = r"\d{4}-\d{2}-\d{2}"
_TIME = r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?"

# The parsed document column; a name, so nothing touches Spark at import time.
DOC = "doc"


def _twelve() -> Column:
    return F.lit(Decimal(12))


def parse_staged(staged: DataFrame) -> DataFrame:
    """Staging rows with the document parsed once into a variant ``doc``."""
    return staged.select("vacancy_id", "source", parse_document(F.col("raw_json")).alias("doc"))


# ---- field expressions -------------------------------------------------

def company_name(doc: Column = DOC) -> Column:
    return first_text(doc, "$.company", "$.employer.name")


def industry(doc: Column = DOC) -> Column:
    return first_text(doc, "$.company_object.industry", "$.employer.industry")


def city_name(doc: Column = DOC) -> Column:
    return first_text(doc, "$.locations[0].city", "$.area.name")


def region(doc: Column = DOC) -> Column:
    return first_text(doc, "$.locations[0].state", "$.area.parent.name")


def title(doc: Column = DOC) -> Column:
    return first_text(doc, "$.job_title", "$.name")


def experience_level(doc: Column = DOC) -> Column:
    return first_text(doc, "$.seniority", "$.experience.id")


def employment_type(doc: Column = DOC) -> Column:
    return first_text(doc, "$.employment_statuses[0]", "$.employment.id")


def salary_currency(doc: Column = DOC) -> Column:
    return first_text(doc, "$.salary_currency", "$.salary.currency")


def skills_value(doc: Column = DOC) -> Column:
    """technology_slugs if present and not JSON null, else key_skills.

    An empty technology_slugs array is chosen and does not fall through."""
    slugs = value_at(doc, "$.technology_slugs")
    key_skills = value_at(doc, "$.key_skills")
    return F.when(present(slugs), slugs).when(present(key_skills), key_skills)


def skill_texts(doc: Column = DOC) -> Column:
    """Texts of the chosen skills array (NULL when it is not an array)."""
    arr = F.try_variant_get(skills_value(doc), "$", "array<variant>")
    return F.transform(arr, element_text)


def skills_not_array(doc: Column = DOC) -> Column:
    chosen = skills_value(doc)
    return chosen.isNotNull() & F.try_variant_get(chosen, "$", "array<variant>").isNull()


def raw_amounts(doc: Column, side: str) -> tuple:
    """(annual, annual in dollars, monthly) amounts of one salary bound."""
    annual = amount_at(doc, f"$.{side}_annual_salary")
    annual_usd = amount_at(doc, f"$.{side}_annual_salary_usd")
    monthly = amount_at(doc, "$.salary." + ("from" if side == "min" else "to"))
    return annual, annual_usd, monthly


def monthly_amount(annual: Column, annual_usd: Column, monthly: Column) -> Column:
    """Exact monthly bound: annual / 12, else dollar annual / 12, else monthly."""
    return F.coalesce(annual / _twelve(), annual_usd / _twelve(), monthly)


def rub_amount(currency: Column, annual: Column, annual_usd: Column, monthly: Column,
               rules: Rules = DEFAULT_RULES) -> Column:
    """Exact rouble monthly bound, multiplied before dividing so it is rounded once.

    Currencies with a listed rate convert the document's own amount; any other
    currency, or none, prefers the dollar amount at the fallback rate."""
    by_rate: dict = {}
    for code, rate in rules.rub_rates.items():
        by_rate.setdefault(rate, []).append(code)
    expr = None
    for rate, codes in by_rate.items():
        r = F.lit(Decimal(rate))
        value = F.coalesce(annual * r / _twelve(), monthly * r)
        cond = currency.isin(*codes)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fb = F.lit(Decimal(rules.fallback_rate))
    other = F.coalesce(annual_usd * fb / _twelve(), annual * fb / _twelve(), monthly * fb)
    return other if expr is None else expr.otherwise(other)


def money(amount: Column) -> Column:
    """Round once to cents, halves away from zero, as decimal(12,2)."""
    return F.round(amount, 2).try_cast("decimal(12,2)")


def over_money_limit(amount: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(F.abs(F.round(amount, 2)) >= F.lit(rules.money_limit), F.lit(False))


def schedule(remote: Column, hybrid: Column) -> Column:
    """remote / hybrid / office from the shape A flags only."""
    return (F.when(remote, F.lit("remote"))
            .when(hybrid, F.lit("hybrid"))
            .otherwise(F.lit("office")))


def remote_possible(remote: Column, schedule_id: Column) -> Column:
    """The remote flag, else whether schedule.id is 'remote', else unknown."""
    return F.coalesce(remote, schedule_id == F.lit("remote"))


def published_at(posted: Column, local: Column) -> Column:
    """date_posted at midnight, else published_at as local wall-clock time."""
    posted_day = F.when(posted.rlike(rf"^{_DAY}\z"), posted.try_cast("date"))
    local_time = F.when(local.rlike(rf"^{_DAY}{_TIME}\z"), local.try_cast("timestamp_ntz"))
    return F.coalesce(posted_day.cast("timestamp_ntz"), local_time)


# ---- operators ---------------------------------------------------------

def extract_company(parsed: DataFrame) -> DataFrame:
    return parsed.select("vacancy_id", "source",
                         company_name().alias("company_name"), industry().alias("industry"))


def extract_city(parsed: DataFrame) -> DataFrame:
    return parsed.select("vacancy_id", "source",
                         city_name().alias("city_name"), region().alias("region"))


def explode_skills(parsed: DataFrame) -> DataFrame:
    """One row per non-empty skill element, with its 0-based position."""
    rows = parsed.select("vacancy_id", "source",
                         F.posexplode(skill_texts()).alias("position", "skill_name"))
    return rows.where(F.col("skill_name").isNotNull() & (F.col("skill_name") != ""))


def raw_fields(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each JSON path the conform logic reads, looked up once per document."""
    (min_a, min_u, min_m), (max_a, max_u, max_m) = raw_amounts(DOC, "min"), raw_amounts(DOC, "max")
    skills = skills_value(DOC)
    return parsed.select(
        "vacancy_id", "source",
        integer_id(text_at(DOC, "$.id")).alias("int_id"),
        present(value_at(DOC, "$.id")).alias("has_id"),
        title().alias("title"),
        company_name().alias("company_name"),
        industry().alias("industry"),
        city_name().alias("city_name"),
        region().alias("region"),
        min_a.alias("_min_a"), min_u.alias("_min_u"), min_m.alias("_min_m"),
        max_a.alias("_max_a"), max_u.alias("_max_u"), max_m.alias("_max_m"),
        salary_currency().alias("salary_currency"),
        experience_level().alias("experience_level"),
        employment_type().alias("employment_type"),
        flag_at(DOC, "$.remote").alias("_remote"),
        flag_at(DOC, "$.hybrid").alias("_hybrid"),
        text_at(DOC, "$.schedule.id").alias("_schedule_id"),
        text_at(DOC, "$.date_posted").alias("_date_posted"),
        text_at(DOC, "$.published_at").alias("_published_at"),
        F.transform(F.try_variant_get(skills, "$", "array<variant>"), element_text).alias("_skills"),
        (skills.isNotNull() & F.try_variant_get(skills, "$", "array<variant>").isNull())
        .alias("skills_not_array"), *keep,
    )


def document_fields(parsed: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """Every field the core needs: raw paths read once, then derived columns.

    ``keep`` names more columns of ``parsed`` to carry along.

    Salaries stay unrounded here (``*_x``) so overflow can be checked before
    they are narrowed to money."""
    raw = raw_fields(parsed, keep)
    c = F.col
    wide = {k: c(k) for k in ("_min_a", "_min_u", "_min_m", "_max_a", "_max_u", "_max_m")}
    wide_amounts = [
        monthly_amount(wide["_min_a"], wide["_min_u"], wide["_min_m"]),
        monthly_amount(wide["_max_a"], wide["_max_u"], wide["_max_m"]),
        rub_amount(c("salary_currency"), wide["_min_a"], wide["_min_u"], wide["_min_m"], rules),
        rub_amount(c("salary_currency"), wide["_max_a"], wide["_max_u"], wide["_max_m"], rules),
    ]
    overflow = None
    for amount in wide_amounts:
        cond = over_money_limit(amount, rules)
        overflow = cond if overflow is None else (overflow | cond)
    raw = raw.withColumn("amount_overflow", overflow)
    for k in wide:
        # A present amount stays present: beyond the narrow type it is still over every limit.
        raw = raw.withColumn(k, F.when(c(k).isNotNull(), F.coalesce(
            c(k).try_cast(AMOUNT_TYPE), F.lit("9" * 20).cast(AMOUNT_TYPE))))
    return raw.select(
        "vacancy_id", "source", "int_id", "has_id", "title", "company_name", "industry",
        "city_name", "region",
        monthly_amount(c("_min_a"), c("_min_u"), c("_min_m")).alias("salary_from_x"),
        monthly_amount(c("_max_a"), c("_max_u"), c("_max_m")).alias("salary_to_x"),
        "salary_currency",
        rub_amount(c("salary_currency"), c("_min_a"), c("_min_u"), c("_min_m"), rules)
        .alias("salary_from_rub_x"),
        rub_amount(c("salary_currency"), c("_max_a"), c("_max_u"), c("_max_m"), rules)
        .alias("salary_to_rub_x"),
        "experience_level", "employment_type",
        schedule(c("_remote"), c("_hybrid")).alias("schedule"),
        remote_possible(c("_remote"), c("_schedule_id")).alias("remote_possible"),
        published_at(c("_date_posted"), c("_published_at")).alias("published_at"),
        F.filter("_skills", lambda s: s.isNotNull() & (s != "")).alias("skills"),
        "skills_not_array", "amount_overflow", *keep,
    )


def _integer_id_rows(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    fields = document_fields(parsed, rules)
    return (fields.where(F.col("int_id").isNotNull())
            .withColumn("vacancy_id", F.col("int_id")))


def conform_attributes(parsed: DataFrame) -> DataFrame:
    return _integer_id_rows(parsed).select(
        "vacancy_id", "source", "title", "experience_level", "employment_type")


def monthly_salary(parsed: DataFrame) -> DataFrame:
    return _integer_id_rows(parsed).select(
        "vacancy_id", "source",
        money(F.col("salary_from_x")).alias("salary_from"),
        money(F.col("salary_to_x")).alias("salary_to"),
        "salary_currency", F.lit(False).alias("salary_gross"))


def salary_to_rub(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _integer_id_rows(parsed, rules).select(
        "vacancy_id", "source",
        money(F.col("salary_from_rub_x")).alias("salary_from_rub"),
        money(F.col("salary_to_rub_x")).alias("salary_to_rub"))


def classify_schedule(parsed: DataFrame) -> DataFrame:
    return _integer_id_rows(parsed).select("vacancy_id", "source", "schedule")


def remote_flag(parsed: DataFrame) -> DataFrame:
    return _integer_id_rows(parsed).select("vacancy_id", "source", "remote_possible")


def parse_published_at(parsed: DataFrame) -> DataFrame:
    return _integer_id_rows(parsed).select("vacancy_id", "source", "published_at")
