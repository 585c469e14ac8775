"""Hand-made postings for the tests (invented, not real job data)."""

import datetime as dt

AS_OF = dt.datetime(2026, 6, 1, 12, 0, 0)
LOADED = dt.datetime(2026, 5, 30, 3, 0, 0)

# The worked example: three shape A documents and one spreadsheet document.
WORKED_EXAMPLE = [
    ("1", "theirstack",
     '{"id":1,"job_title":"Data Engineer","company":"Acme","company_object":{"industry":"IT"},'
     '"locations":[{"city":"Berlin"}],"salary_currency":"EUR","min_annual_salary":60000,'
     '"max_annual_salary":84000,"seniority":"mid_level","remote":true,"hybrid":false,'
     '"technology_slugs":["python","spark"],"employment_statuses":["full_time"],'
     '"date_posted":"2026-05-21"}'),
    ("2", "theirstack",
     '{"id":2,"job_title":"ML Engineer","company":"Acme","company_object":{"industry":"IT"},'
     '"locations":[{"city":"Berlin"},{"city":"Warsaw"}],"salary_currency":"PLN",'
     '"min_annual_salary":100000,"min_annual_salary_usd":25000,"seniority":"senior",'
     '"remote":false,"hybrid":true,"technology_slugs":["python"],"date_posted":"2026-05-01"}'),
    ("3", "theirstack",
     '{"id":3,"job_title":"Data Analyst","company":"Beta","locations":[],"salary_currency":"USD",'
     '"min_annual_salary":100000,"max_annual_salary":120000,"seniority":"entry_level",'
     '"technology_slugs":["python","python",""],"date_posted":"2026-01-10"}'),
    ("4", "synthetic_hh",
     '{"id":"4","name":"Data Engineer","employer":{"name":"Gamma","industry":"Retail"},'
     '"area":{"name":"Москва","parent":{"name":"Россия"}},'
     '"salary":{"from":200000,"to":300000,"currency":"RUR","gross":true},'
     '"experience":{"id":"between3And6"},"employment":{"id":"full"},"schedule":{"id":"remote"},'
     '"key_skills":[{"name":"SQL"}],"published_at":"2026-05-15T10:00:00+0300"}'),
]


def staged_frame(spark, docs, loaded_at=LOADED):
    from hirestar.schemas import STAGING
    return spark.createDataFrame([(i, s, j, loaded_at) for i, s, j in docs], STAGING)
