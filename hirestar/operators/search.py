"""Searches over landed postings: the filters the extraction runs send to the
providers, re-expressed over the landed catalogue.

The catalogue keeps one document per posting id, the copy landed latest.
Top-k per search is taken in two steps (top-k per hash slice, then top-k of
those) so a popular search never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES
from hirestar.functions.json import integer_id, present, text_at, value_at
from hirestar.functions.text import slug
from hirestar.functions.time import date_lit
from hirestar.sources.landing import feed_objects

TOP_K_SLICES = 64


def catalogue(feed: DataFrame, source: str) -> DataFrame:
    """One document per id of a source, the copy first by ds descending, then
    file_path, line_no.  Shape A ids must be integers (``int_id``); shape B ids
    are compared as text."""
    docs = feed_objects(feed).where(F.col("source") == source)
    if source == "theirstack":
        docs = docs.withColumn("_key", integer_id(text_at(F.col("_v"), "$.id")).cast("string"))
    else:
        docs = docs.withColumn("_key", F.when(present(value_at(F.col("_v"), "$.id")), F.col("vacancy_id")))
    docs = docs.where(F.col("_key").isNotNull())
    order = F.struct((-F.unix_date("ds")).alias("d"), "file_path", "line_no")
    picked = docs.groupBy("_key").agg(F.min_by(F.to_json("_v"), order).alias("document"))
    out = picked.select(F.col("_key").alias("vacancy_id"), "document",
                        F.parse_json("document").alias("_v"))
    if source == "theirstack":
        out = out.withColumn("vacancy_id", F.col("vacancy_id").cast("bigint"))
    return out


def date_posted(v: Column) -> Column:
    """The date a shape A posting gives, if it is one and nothing else."""
    text = text_at(v, "$.date_posted")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def posted_date(v: Column) -> Column:
    """The posting's date in either shape: date_posted, else the date part of
    the time in published_at."""
    published = text_at(v, "$.published_at")
    return F.coalesce(date_posted(v), F.when(
        published.rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(published, 1, 10).try_cast("date")))


def _contains_any(text: Column, needles: Iterable[str]) -> Column:
    lowered = F.lower(text)
    cond = None
    for n in needles:
        c = lowered.contains(n.lower())
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)


def search_feed(cat: DataFrame, titles: Sequence[str] = DEFAULT_RULES.search_titles,
                countries: Sequence[str] = ("DE", "PL", "GB"),
                technologies: Sequence[str] = ("python", "apache-spark", "sql"),
                min_salary_usd: float = 1, posted_since: dt.date | None = None,
                max_age_days: int = 30, as_of: dt.datetime = DEFAULT_AS_OF,
                extra: Column | None = None) -> DataFrame:
    """Shape A postings passing every filter; an empty list disables its filter."""
    v = F.col("_v")
    cond = _contains_any(text_at(v, "$.job_title"), titles)
    if countries:
        locs = F.try_variant_get(v, "$.locations", "array<variant>")
        cond = cond & F.coalesce(F.exists(
            locs, lambda loc: F.try_variant_get(loc, "$.country_code", "string").isin(*countries)),
            F.lit(False))
    if technologies:
        slugs = F.try_variant_get(v, "$.technology_slugs", "array<variant>")
        cond = cond & F.coalesce(F.exists(
            slugs, lambda s: F.try_variant_get(s, "$", "string").isin(*technologies)), F.lit(False))
    usd = F.coalesce(F.try_variant_get(v, "$.max_annual_salary_usd", "double"),
                     F.try_variant_get(v, "$.min_annual_salary_usd", "double"))
    cond = cond & F.coalesce(usd >= F.lit(float(min_salary_usd)), F.lit(False))
    since = posted_since if posted_since is not None else as_of.date() - dt.timedelta(days=max_age_days)
    day = date_posted(v)
    cond = cond & F.coalesce(day >= date_lit(since), F.lit(False))
    if extra is not None:
        cond = cond & extra
    return cat.where(cond)


def matching_searches(title_col: Column, titles: Sequence[str]) -> Column:
    """Array of the search titles whose text occurs in ``title_col`` (any case)."""
    lowered = F.lower(title_col)
    return F.filter(F.array(*[F.lit(t) for t in titles]),
                    lambda t: F.coalesce(lowered.contains(F.lower(t)), F.lit(False)))


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    tie_key: str, slices: int = TOP_K_SLICES) -> DataFrame:
    """Rows ranked 1..k per group by ``order``, with a ``rank`` column.

    Each group is first cut to its top k within hash slices of ``tie_key``,
    so no single task ever ranks a whole group."""
    slice_col = F.abs(F.xxhash64(F.col(tie_key))) % slices
    local = Window.partitionBy(F.col(group), slice_col).orderBy(*order)
    pre = df.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def _newest_order():
    v = F.col("_v")
    return [text_at(v, "$.discovered_at").try_cast("timestamp_ntz").desc_nulls_last(),
            date_posted(v).desc_nulls_last(), F.col("vacancy_id").asc()]


def newest_per_search(cat: DataFrame, titles: Sequence[str] = DEFAULT_RULES.search_titles,
                      limit: int = 10) -> DataFrame:
    rows = cat.withColumn("search", F.explode(matching_searches(text_at(F.col("_v"), "$.job_title"), titles)))
    ranked = top_k_per_group(rows, "search", _newest_order(), limit, "vacancy_id")
    return ranked.select("search", F.col("rank").cast("int").alias("rank"), "vacancy_id", "document", "_v")


def theirstack_landing(cat: DataFrame, ds: dt.date, titles: Sequence[str] = DEFAULT_RULES.search_titles,
                       lookback_days: int = DEFAULT_RULES.lookback_days, limit: int = 10,
                       min_salary_usd: float = 1) -> DataFrame:
    """One day's shape A landing: per title the newest matches within the lookback."""
    v = F.col("_v")
    usd = F.coalesce(F.try_variant_get(v, "$.max_annual_salary_usd", "double"),
                     F.try_variant_get(v, "$.min_annual_salary_usd", "double"))
    since = date_lit(ds - dt.timedelta(days=lookback_days))
    fresh = cat.where(F.coalesce(date_posted(v) >= since, F.lit(False))
                      & F.coalesce(usd >= F.lit(float(min_salary_usd)), F.lit(False)))
    ranked = newest_per_search(fresh, titles, limit)
    return ranked.withColumn("slug", slug(F.col("search")))


def search_by_area(cat: DataFrame, texts: Sequence[str] = DEFAULT_RULES.search_titles,
                   area: str = "1") -> DataFrame:
    """Shape B postings of one area whose name contains a text, per text."""
    v = F.col("_v")
    in_area = F.coalesce(text_at(v, "$.area.id") == F.lit(area), F.lit(False))
    rows = cat.where(in_area).withColumn(
        "search", F.explode(matching_searches(text_at(v, "$.name"), texts)))
    return rows


def hh_landing(cat: DataFrame, texts: Sequence[str] = DEFAULT_RULES.search_titles,
               area: str = "1", limit: int = 500) -> DataFrame:
    """One day's hh.ru landing: per title up to ``limit`` matches of one area."""
    rows = search_by_area(cat, texts, area)
    ranked = top_k_per_group(rows, "search", [F.col("vacancy_id").asc()], limit, "vacancy_id")
    return ranked.withColumn("slug", slug(F.col("search")))


def lookback_window(feed: DataFrame, days: int = DEFAULT_RULES.lookback_days) -> DataFrame:
    """Landed lines dated on or after their landing day minus ``days``."""
    docs = feed_objects(feed).withColumn("posted", posted_date(F.col("_v")))
    keep = F.col("posted") >= F.date_sub(F.col("ds"), days)
    return docs.where(keep).select("file_path", "line_no", "ds", "posted")


def lookup_details(ids: DataFrame, cat: DataFrame) -> DataFrame:
    """The landed document of each requested id, NULL when never landed."""
    return ids.join(cat.select("vacancy_id", "document"), "vacancy_id", "left")
