"""Salary and demand aggregates, exact where the marts need exact numbers.

Money is summed as decimals and divided in whole cents with integer
arithmetic, so a mean is rounded exactly once, halves away from zero.  The
exact median never gathers a group's values in one place: it first counts
values per coarse bucket, then counts exact cents only inside the one or two
buckets that hold the middle ranks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_RULES, Rules
from hirestar.operators.joins import checkpointed

# Width of a coarse median bucket, as a power of two in cents.  Amounts stay
# below 10^12 cents, so a group has at most 2^21 coarse buckets and a bucket
# at most 2^20 distinct amounts.
MEDIAN_BUCKET_BITS = 20


def cents(amount: Column) -> Column:
    """A money amount as whole cents (bigint)."""
    return (amount * 100).cast("bigint")


def from_cents(value: Column) -> Column:
    return (value.cast("decimal(20,0)") / 100).cast("decimal(12,2)")


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to a whole number, halves away from
    zero, in exact integer arithmetic; NULL when the denominator is 0."""
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    twice = F.abs(num) * 2 + den
    q = (twice - twice % (den * 2)) / (den * 2)
    return F.when(den > 0, F.signum(num).cast("decimal(1,0)") * q)


def exact_mean(amount: Column) -> Column:
    """Mean of non-null money values, rounded once to cents (aggregate)."""
    return from_cents(rounded_quotient(F.sum(amount) * 100, F.count(amount)))


def midpoint_mean(low: Column, high: Column) -> Column:
    """Mean of (low + high) / 2 over rows with both bounds, rounded once."""
    both = low.isNotNull() & high.isNotNull()
    total = F.sum(F.when(both, low + high)) * 100
    return from_cents(rounded_quotient(total, F.count_if(both) * 2))


def bucket_counts_columns(rules: Rules = DEFAULT_RULES, suffix: str = "") -> list:
    """Seniority and work-mode counts; labels compare exactly."""
    level = F.col("experience_level")
    remote = F.col("remote_possible")
    return [
        F.count_if(level.isin(*rules.junior_levels)).alias("junior" + suffix),
        F.count_if(level.isin(*rules.middle_levels)).alias("middle" + suffix),
        F.count_if(level.isin(*rules.senior_levels)).alias("senior" + suffix),
        F.count_if(remote == F.lit(True)).alias("remote" + suffix),
        F.count_if(remote == F.lit(False)).alias("office" + suffix),
    ]


def base_salary(df: DataFrame) -> Column:
    return F.coalesce(df["salary_from_rub"], df["salary_to_rub"])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join on group keys where NULL is a key value of its own."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    if not keys:
        raise ValueError("a null-safe join needs at least one key")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Rows per group of ``keys`` and amount in cents (``_c``, NULL included),
    written once.  Medians read it twice, so ``df`` itself is read only once."""
    return checkpointed(df.groupBy(*keys, cents(value).alias("_c")).agg(F.count(F.lit(1)).alias("_rows")))


def exact_median(df: DataFrame, keys: Sequence[str], value: Column,
                 bucket_bits: int = MEDIAN_BUCKET_BITS) -> DataFrame:
    """Exact interpolated median of ``value`` per group of ``keys``."""
    return median_of_counts(value_counts(df, keys, value), keys, bucket_bits)


def median_of_counts(counts: DataFrame, keys: Sequence[str],
                     bucket_bits: int = MEDIAN_BUCKET_BITS) -> DataFrame:
    """Exact interpolated median per group from ``_rows`` rows of ``_c`` cents each.

    Returns keys, ``n`` (non-null values) and ``median`` (decimal(12,2),
    the mean of the two middle values rounded once, halves away from zero).
    Groups without values are absent.  Every step is a partial aggregate or
    a window over a bounded number of rows per group."""
    keys = list(keys)
    if not keys:
        raise ValueError("a median needs at least one group key")
    vals = counts.select(*keys, "_c", "_rows").where(F.col("_c").isNotNull())
    vals = vals.withColumn("_b", F.shiftright("_c", bucket_bits))

    by_key = Window.partitionBy(*keys)
    coarse = vals.groupBy(*keys, "_b").agg(F.sum("_rows").alias("_bn"))
    coarse = (coarse
              .withColumn("_hi", F.sum("_bn").over(
                  by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_n", F.sum("_bn").over(by_key))
              .withColumn("_lo", F.col("_hi") - F.col("_bn")))
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1

    def inside(r: Column, lo: str, hi: str) -> Column:
        return (r > F.col(lo)) & (r <= F.col(hi))

    targets = coarse.where(inside(r1, "_lo", "_hi") | inside(r2, "_lo", "_hi")).select(
        *keys, "_b", "_lo", "_n")
    # At most two target buckets per group: adaptive execution broadcasts them
    # when their measured size allows, without an extra pass to count them.
    in_target = null_safe_join(vals, targets, keys + ["_b"], "inner")
    fine = in_target.groupBy(*keys, "_b", "_lo", "_n", "_c").agg(F.sum("_rows").alias("_cn"))
    by_bucket = Window.partitionBy(*(keys + ["_b"])).orderBy("_c").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    fine = (fine.withColumn("_chi", F.col("_lo") + F.sum("_cn").over(by_bucket))
            .withColumn("_clo", F.col("_chi") - F.col("_cn")))
    picked = fine.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        F.max(F.when(inside(r1, "_clo", "_chi"), F.col("_c"))).alias("_v1"),
        F.max(F.when(inside(r2, "_clo", "_chi"), F.col("_c"))).alias("_v2"))
    median_cents = rounded_quotient(F.col("_v1") + F.col("_v2"), F.lit(2))
    return picked.select(*keys, "n", from_cents(median_cents).alias("median"))


def approx_median(df: DataFrame, keys: Sequence[str], value: Column,
                  accuracy: int = 10000) -> DataFrame:
    """Approximate median per group from a mergeable quantile sketch.

    The returned value is one of the group's values whose rank is within
    n / accuracy of the middle; memory per group is bounded by accuracy."""
    c = cents(value)
    return df.groupBy(*keys).agg(
        F.count(c).alias("n"),
        from_cents(F.percentile_approx(c, 0.5, accuracy)).alias("approx_median"))


# ---- per-city and per-company summaries of the fact --------------------

def bucket_counts(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fact.groupBy("city_name").agg(*bucket_counts_columns(rules))


def median_salary(fact: DataFrame) -> DataFrame:
    counts = value_counts(fact, ["city_name"], base_salary(fact))
    cities = counts.select("city_name").distinct()
    med = median_of_counts(counts, ["city_name"])
    out = null_safe_join(cities, med, ["city_name"], "left")
    return out.select("city_name", F.coalesce("n", F.lit(0)).alias("n"),
                      F.col("median").alias("median_salary"))


def average_salary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("city_name").agg(
        exact_mean(F.col("salary_from_rub")).alias("avg_from"),
        exact_mean(F.col("salary_to_rub")).alias("avg_to"),
        midpoint_mean(F.col("salary_from_rub"), F.col("salary_to_rub")).alias("avg_mid"))


def salary_range(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("company_name").isNotNull()).groupBy("company_name")
            .agg(F.min("salary_from_rub").alias("min_salary"),
                 F.max("salary_to_rub").alias("max_salary")))


def distinct_counts(fact: DataFrame) -> DataFrame:
    """Distinct companies per city and distinct cities per company.

    The fact is reduced to its distinct pairs first; each pair then counts
    once for its city and once for its company."""
    pairs = fact.select("city_name", "company_name").distinct()
    sides = F.array(
        F.struct(F.lit("city").alias("kind"), F.col("city_name").alias("name"), F.col("company_name").alias("other")),
        F.struct(F.lit("company").alias("kind"), F.col("company_name").alias("name"), F.col("city_name").alias("other")))
    return (pairs.select(F.inline(sides)).where((F.col("kind") == "city") | F.col("name").isNotNull())
            .groupBy("kind", "name").agg(F.count("other").alias("n")))


def with_total(groups: DataFrame, key: str) -> DataFrame:
    """Let every row of already summed-up ``groups`` feed its own group and a
    total (``is_total``, with a NULL key).

    One more row, NULL in all numbers, keeps the total alive when there are no
    groups at all."""
    kind = groups.schema[key].dataType
    others = [c for c in groups.columns if c != key]
    both = F.array(F.struct(F.col(key).alias(key), F.lit(False).alias("is_total")),
                   F.struct(F.lit(None).cast(kind).alias(key), F.lit(True).alias("is_total")))
    seed = groups.sparkSession.range(1).select(F.lit(True).alias("is_total"))
    return groups.select(F.inline(both), *others).unionByName(seed, allowMissingColumns=True)


def total_of(count: str) -> Column:
    """Sum of a count column, 0 when there is nothing to sum (aggregate)."""
    return F.coalesce(F.sum(count), F.lit(0)).alias(count)


def with_grand_total(fact: DataFrame, key: str = "city_name") -> DataFrame:
    """Per-key counts plus a total row that exists even for empty input."""
    groups = fact.groupBy(key).agg(F.count(F.lit(1)).alias("vacancies"),
                                   F.count("salary_from_rub").alias("with_salary"))
    return with_total(groups, key).groupBy(key, "is_total").agg(total_of("vacancies"), total_of("with_salary"))


# ---- pay profiles: one pass over the fact for counts, means and medians -----

def pay_profile(rows: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows summed up per group of ``keys`` and base salary in cents, written once.

    Every number of a mart but distinct counts can be drawn from this small
    table, the exact median included."""
    low, high = F.col("salary_from_rub"), F.col("salary_to_rub")
    both = low.isNotNull() & high.isNotNull()
    return checkpointed(rows.groupBy(*keys, cents(base_salary(rows)).alias("_c")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(low).alias("low_sum"), F.count(low).alias("low_n"),
        F.sum(high).alias("high_sum"), F.count(high).alias("high_n"),
        F.sum(F.when(both, low + high)).alias("both_sum"), (F.count_if(both) * 2).alias("both_n"),
        F.min(low).alias("lowest"), F.max(high).alias("highest"), *bucket_counts_columns(rules)))


def profile_mean(side: str) -> Column:
    """Mean of one side of a pay profile, rounded once to cents (aggregate)."""
    return from_cents(rounded_quotient(F.sum(f"{side}_sum") * 100, F.sum(f"{side}_n")))
