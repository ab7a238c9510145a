"""Sketch and sample estimates stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.plans import estimates
from cinelake.plans import silver as silver_plan
from cinelake.sources import tables


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.fetch_year: r for r in jobs.approx_distinct_films_per_year(spark, sf001).collect()}
    rows = jobs._bronze_lineage(spark, sf001).withColumn(
        "fy", F.regexp_extract("file_name", r"movies_data_([0-9]{4})", 1).cast("int"))
    exact = {r.fy: (r.n, r.d) for r in rows.groupBy("fy").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("d")).collect()}
    assert set(got) == set(exact)
    for year, (n, d) in exact.items():
        assert got[year].rows == n
        assert abs(got[year].approx_films - d) <= 0.05 * d


def test_budget_quantiles_rank_error(spark, sf001):
    silver = jobs.silver_of(spark, sf001)
    got = jobs.approx_budget_quantiles_by_genre(spark, sf001).collect()
    pairs = (silver.filter(F.col("budget") > 0)
             .select("budget", F.explode(F.array_distinct("genres")).alias("g"))
             .filter((F.col("g").isNotNull()) & (F.col("g") != "")).collect())
    by_genre: dict[str, list[int]] = {}
    for r in pairs:
        by_genre.setdefault(r.g, []).append(r.budget)
    assert {r.genre for r in got} == set(by_genre)
    for r in got:
        values = sorted(by_genre[r.genre])
        n = len(values)
        assert r.films == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_frequent_countries_guarantees(spark, sf001):
    silver = jobs.silver_of(spark, sf001)
    names = [c for r in silver.select("production_countries").collect()
             for c in (r.production_countries or []) if c]
    exact = Counter(names)
    m = sum(exact.values())
    got = {r.country: r.approx_count for r in
           jobs.approx_frequent_countries(spark, sf001).collect()}
    for c, n in exact.items():
        if n >= 0.01 * m:
            assert c in got
        if n < 0.005 * m:
            assert c not in got
    for c, a in got.items():
        assert abs(a - exact[c]) <= 0.005 * m



def test_sample_of_everything_is_exact(spark, sf001):
    extracts = tables.film_extracts(spark, sf001)
    full = estimates.sampled_profit_estimate(silver_plan.silver_films(
        estimates.sample_films(extracts, 1.0), jobs.AS_OF), 1.0).first()
    silver = jobs.silver_of(spark, sf001)
    totals = silver.agg(F.count(F.lit(1)), F.sum("budget"), F.sum("revenue")).first()
    assert full.sampled_films == totals[0]
    assert full.est_total_budget == totals[1]
    assert full.est_total_revenue == totals[2]


def test_sampled_estimate_is_close(spark, sf001):
    est = jobs.sampled_profit_estimate(spark, sf001).first()
    films = jobs.silver_of(spark, sf001).count()
    assert 0 < est.sampled_films < films
    assert abs(est.est_films - films) < 0.35 * films
