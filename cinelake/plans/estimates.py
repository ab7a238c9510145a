"""Approximate answers: distinct counts, quantiles, frequent items and samples.

Each estimate replaces an exact computation that is costly at scale (a
distinct count, a sort per group, an exact count of every key, a full scan)
with a mergeable sketch or a sample, computed in one partial-aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.columns import (
    extract_fetch_year,
    file_base_name,
    pooled_return,
    whole_number,
)
from cinelake.operators.lists import explode_elements


def approx_distinct_films_per_year(bronze_lineage: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Read rows and an estimate of distinct film ids per fetch year.

    A theta sketch per year: exact while a year holds fewer than
    ``2 ** lg_entries`` distinct ids, and about ``1 / sqrt(2 ** lg_entries)``
    relative error beyond (under 1% at the default), in bounded memory.
    """
    year = extract_fetch_year(file_base_name("file_name"))
    return (bronze_lineage.groupBy(year.alias("fetch_year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("id", lg_entries))
                 .cast("double").alias("approx_films")))


def approx_budget_quantiles_by_genre(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile budget per genre, rank error at most n / ``accuracy``."""
    rows = explode_elements(silver.filter(F.col("budget") > 0), "genres", "genre",
                            ["budget"], distinct=True)
    q = F.percentile_approx("budget", [0.5, 0.9], accuracy)
    return (rows.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("films"), q.alias("_q"))
            .select("genre", "films", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_frequent_countries(silver: DataFrame, support: float = 0.01) -> DataFrame:
    """Countries holding at least ``support`` of all country mentions, approximately counted.

    One frequent-items sketch of bounded size sees every mention once.  The bar lies at three
    quarters of ``support``, so that the sketch's error drops no country.
    """
    mentions = explode_elements(silver, "production_countries", "country", [])
    top = mentions.agg(F.expr(f"approx_top_k(country, {int(2 / support)}, 10000)").alias("top"),
                       F.count("country").alias("total"))
    return (top.select("total", F.inline("top").alias("country", "approx_count"))
            .filter(F.col("country").isNotNull()
                    & (F.col("approx_count") >= F.lit(0.75 * support) * F.col("total")))
            .select("country", "approx_count"))


def sample_films(extract_rows: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Keep every extract row of a seeded random sample of films (by hashed id).

    Sampling whole films (all their copies) keeps the cleaning rules exact on
    the sample, and the filter runs before any shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), whole_number("id")), F.lit(1_000_000))
    return extract_rows.filter(bucket < F.lit(int(round(fraction * 1_000_000))))


def sampled_profit_estimate(sample_silver: DataFrame, fraction: float) -> DataFrame:
    """Scale sample totals up to catalogue estimates (Horvitz-Thompson), one row.

    ``est_profit_percentage`` is a ratio of sample sums, which needs no
    scaling.  Standard errors treat the film sample as Bernoulli with
    probability ``fraction``.
    """
    f = F.lit(fraction)
    b = F.coalesce(F.col("budget"), F.lit(0)).cast("double")
    r = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    agg = sample_silver.agg(
        F.count(F.lit(1)).alias("sampled_films"),
        F.sum(b).alias("_b"), F.sum(r).alias("_r"),
        F.sum(b * b).alias("_bb"), F.sum(r * r).alias("_rr"))

    def se(sum_of_squares: str) -> F.Column:
        return F.sqrt((1 - f) / (f * f) * F.col(sum_of_squares))

    return agg.select(
        F.lit(fraction).alias("fraction"), "sampled_films",
        (F.col("sampled_films") / f).alias("est_films"),
        (F.col("_b") / f).alias("est_total_budget"),
        (F.col("_r") / f).alias("est_total_revenue"),
        pooled_return("_r", "_b").alias("est_profit_percentage"),
        se("_bb").alias("se_total_budget"), se("_rr").alias("se_total_revenue"))
