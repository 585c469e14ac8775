"""Schemas of the warehouse's stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()

STAGING = T.StructType([
    T.StructField("vacancy_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("loaded_at", TS),
])

COMPANIES = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("created_at", TS),
])
CITIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("region", T.StringType()),
])
SKILLS = T.StructType([
    T.StructField("skill_id", T.LongType()),
    T.StructField("skill_name", T.StringType()),
])
VACANCIES = T.StructType([
    T.StructField("vacancy_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("salary_from", MONEY),
    T.StructField("salary_to", MONEY),
    T.StructField("salary_currency", T.StringType()),
    T.StructField("salary_gross", T.BooleanType()),
    T.StructField("salary_from_rub", MONEY),
    T.StructField("salary_to_rub", MONEY),
    T.StructField("experience_level", T.StringType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("schedule", T.StringType()),
    T.StructField("remote_possible", T.BooleanType()),
    T.StructField("published_at", TS),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
])
VACANCY_SKILLS = T.StructType([
    T.StructField("vacancy_id", T.LongType()),
    T.StructField("skill_id", T.LongType()),
])
REJECTS = T.StructType([
    T.StructField("vacancy_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("int_id", T.LongType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("as_of", TS),
])

CORE = {
    "companies": COMPANIES,
    "cities": CITIES,
    "skills": SKILLS,
    "vacancies": VACANCIES,
    "vacancy_skills": VACANCY_SKILLS,
}

# The tables as stored.  A fact row also keeps its document's staging id and skill
# names, so that links can be redrawn without reading staging again.
STORED = CORE | {
    "vacancies": T.StructType(VACANCIES.fields + [
        T.StructField("staged_id", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
    ]),
    "rejects": REJECTS,
}
# Tables stored in parts by vacancy id.
PARTED = ("vacancies", "vacancy_skills")

SKILLS_STATS = T.StructType([
    T.StructField("stat_date", T.DateType()),
    T.StructField("skill_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("vacancy_count", T.LongType()),
    T.StructField("avg_salary_from", MONEY),
    T.StructField("avg_salary_to", MONEY),
    T.StructField("median_salary", MONEY),
    T.StructField("min_salary", MONEY),
    T.StructField("max_salary", MONEY),
    T.StructField("junior_count", T.LongType()),
    T.StructField("middle_count", T.LongType()),
    T.StructField("senior_count", T.LongType()),
    T.StructField("remote_count", T.LongType()),
    T.StructField("office_count", T.LongType()),
])
COMPANY_STATS = T.StructType([
    T.StructField("stat_date", T.DateType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("active_vacancies", T.LongType()),
    T.StructField("avg_salary", MONEY),
    T.StructField("max_salary", MONEY),
    T.StructField("cities_count", T.LongType()),
])
MARKET_DYNAMICS = T.StructType([
    T.StructField("stat_date", T.DateType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("is_total", T.BooleanType()),
    T.StructField("total_vacancies", T.LongType()),
    T.StructField("active_companies", T.LongType()),
    T.StructField("avg_salary", MONEY),
    T.StructField("median_salary", MONEY),
    T.StructField("remote_vacancies", T.LongType()),
    T.StructField("office_vacancies", T.LongType()),
    T.StructField("junior_vacancies", T.LongType()),
    T.StructField("middle_vacancies", T.LongType()),
    T.StructField("senior_vacancies", T.LongType()),
])
MARTS = {
    "skills_stats": SKILLS_STATS,
    "company_stats": COMPANY_STATS,
    "market_dynamics": MARKET_DYNAMICS,
}
# Sort keys of each serving table after the date: its names.
SERVING_SORT = {
    "skills_stats": ("skill_name", "city_name"),
    "company_stats": ("company_name",),
    "market_dynamics": ("city_name", "is_total"),
}


def serving_schema(mart: str) -> T.StructType:
    """The mart's columns with money as double, plus ``loaded_at``."""
    fields = []
    for f in MARTS[mart].fields:
        dtype = T.DoubleType() if isinstance(f.dataType, T.DecimalType) else f.dataType
        fields.append(T.StructField(f.name, dtype))
    fields.append(T.StructField("loaded_at", TS))
    return T.StructType(fields)
