"""hirestar: a Spark warehouse for job postings.

Raw postings arrive as NDJSON feeds of two document shapes and as spreadsheet
rows.  The library stages them without duplicates, conforms both shapes into a
star schema (companies, cities, skills, vacancies, vacancy-skill bridge) with
monthly salaries converted to roubles, and publishes daily snapshots of pay and
demand per skill, company and city.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst can prune, push down and codegen
the whole plan.  I/O and run control live in :mod:`hirestar.plans`.
"""

from hirestar.config import Rules, DEFAULT_RULES, DEFAULT_AS_OF

__all__ = ["Rules", "DEFAULT_RULES", "DEFAULT_AS_OF"]
