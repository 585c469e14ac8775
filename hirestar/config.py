"""Business rules of the warehouse, gathered in one frozen object.

Every value that decides a result (conversion rates, seniority buckets, day
windows, search titles, the keys kept when trimming documents) lives here so a
run can be reproduced from its parameters alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

DEFAULT_AS_OF = dt.datetime(2026, 6, 1, 12, 0, 0)

# The four searches the extraction runs issue every day.
SEARCH_TITLES = ("Data Engineer", "Analytics Engineer", "Data Analyst", "ML Engineer")

# Top-level keys of a shape A (theirstack) document that survive trimming.
SHAPE_A_KEEP_KEYS = (
    "id", "job_title", "date_posted", "seniority", "remote", "hybrid",
    "min_annual_salary", "max_annual_salary",
    "min_annual_salary_usd", "max_annual_salary_usd",
    "salary_currency", "company", "company_object", "locations",
    "technology_slugs", "employment_statuses",
)
# Keys kept inside shape A's company_object and inside each location.
COMPANY_OBJECT_KEEP_KEYS = ("name", "industry")
LOCATION_KEEP_KEYS = ("city", "country_code", "country_name")


def _frozen(mapping: Mapping) -> Mapping:
    return MappingProxyType(dict(mapping))


@dataclass(frozen=True)
class Rules:
    """Parameters of the conform and mart logic.

    ``rub_rates`` maps a currency to its rouble rate; those currencies convert
    the document's own amount.  Any other currency, or none, converts the
    dollar amount first at ``fallback_rate``.
    """

    rub_rates: Mapping[str, int] = field(
        default_factory=lambda: _frozen({"RUR": 1, "RUB": 1, "EUR": 100}))
    fallback_rate: int = 90
    junior_levels: tuple = ("entry_level",)
    middle_levels: tuple = ("mid_level",)
    senior_levels: tuple = ("senior", "manager", "executive")
    recent_days: int = 90
    unknown_city_label: str = "Unknown"
    all_cities_label: str = "All Cities"
    lookback_days: int = 10
    search_titles: tuple = SEARCH_TITLES
    shape_a_keep_keys: tuple = SHAPE_A_KEEP_KEYS
    company_object_keep_keys: tuple = COMPANY_OBJECT_KEEP_KEYS
    location_keep_keys: tuple = LOCATION_KEEP_KEYS
    # Column length limits of the warehouse tables (in code points).
    max_company_len: int = 200
    max_industry_len: int = 200
    max_city_len: int = 40
    max_region_len: int = 100
    max_skill_len: int = 100
    max_currency_len: int = 6
    max_level_len: int = 100
    # Money columns are decimal(12,2): amounts must stay below 10^10.
    money_limit: int = 10 ** 10


DEFAULT_RULES = Rules()
