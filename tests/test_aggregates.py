"""Exact and approximate aggregates against brute force on generated values."""

import random
import statistics
from decimal import ROUND_HALF_UP, Decimal as D

from pyspark.sql import functions as F

from hirestar.operators import aggregates
from hirestar.operators.search import top_k_per_group


def _values(seed=7):
    rnd = random.Random(seed)
    rows = []
    # One hot group holding a third of the rows, many small groups, nulls.
    for i in range(3000):
        rows.append(("hot", D(rnd.choice([rnd.randint(-5, 5) * 100000, rnd.randint(0, 10 ** 8)])) / 100))
    for g in range(200):
        for _ in range(rnd.randint(1, 30)):
            rows.append((f"g{g}", D(rnd.randint(0, 10 ** 9)) / 100))
    rows += [("g0", None), (None, D("5.00")), (None, D("6.01")), ("empty", None)]
    return rows


def _half_up(x: D) -> D:
    return x.quantize(D("0.01"), rounding=ROUND_HALF_UP)


def test_exact_median_matches_brute_force(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    for bits in (4, 20):
        got = {r.g: (r.n, r.median) for r in
               aggregates.exact_median(df, ["g"], F.col("v"), bucket_bits=bits).collect()}
        groups = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault(g, []).append(v)
        expected = {g: (len(vs), _half_up(statistics.median(vs))) for g, vs in groups.items()}
        assert got == expected


def test_exact_mean_matches_brute_force(spark):
    rows = _values(11)
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    got = {r.g: r.m for r in df.groupBy("g").agg(aggregates.exact_mean(F.col("v")).alias("m")).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(v)
    expected = {g: (_half_up(sum(vs) / len(vs)) if vs else None) for g, vs in groups.items()}
    assert got == expected


def test_approx_median_rank_bound(spark):
    rows = [(g, v) for g, v in _values(3) if v is not None]
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    got = {r.g: r.approx_median for r in aggregates.approx_median(df, ["g"], F.col("v")).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        vs.sort()
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == got[g]]
        assert ranks, g
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1, g


def test_top_k_per_group_matches_window(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), i, rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "grp string, id long, score int")
    got = top_k_per_group(df, "grp", [F.col("score").desc(), F.col("id").asc()], 7, "id", slices=8)
    got = sorted((r.grp, r.rank, r.id) for r in got.collect())
    expected = []
    for g in "abc":
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(expected)


def test_grand_total_exists_for_empty_input(spark):
    df = spark.createDataFrame([], "city_name string, salary_from_rub decimal(12,2)")
    rows = aggregates.with_grand_total(df).collect()
    assert [(r.city_name, r.is_total, r.vacancies, r.with_salary) for r in rows] == [(None, True, 0, 0)]
    df = spark.createDataFrame([("a", D("1")), (None, None), ("a", None)], "city_name string, salary_from_rub decimal(12,2)")
    rows = sorted((r.city_name or "", r.is_total, r.vacancies, r.with_salary)
                  for r in aggregates.with_grand_total(df).collect())
    assert rows == [("", False, 1, 0), ("", True, 3, 1), ("a", False, 2, 1)]
