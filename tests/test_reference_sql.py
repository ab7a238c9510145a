"""Every job with a SQL statement of its result agrees with DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from cinelake import jobs
from cinelake.plans import profiling_sql, reports_sql, silver_sql
from tests.compare import assert_same

CASES = {
    "bronze_load_extracts": (jobs.bronze_load_extracts, silver_sql.BRONZE_LOAD_EXTRACTS_SQL),
    "silver_clean_films": (jobs.silver_clean_films, silver_sql.SILVER_CLEAN_FILMS_SQL),
    "layer_table_shape": (jobs.layer_table_shape, profiling_sql.LAYER_TABLE_SHAPE_SQL),
    "bronze_non_null_counts": (jobs.bronze_non_null_counts,
                               profiling_sql.BRONZE_NON_NULL_COUNTS_SQL),
    "bronze_null_counts": (jobs.bronze_null_counts, profiling_sql.BRONZE_NULL_COUNTS_SQL),
    "silver_min_max_profile": (jobs.silver_min_max_profile,
                               profiling_sql.SILVER_MIN_MAX_PROFILE_SQL),
}
for _name in [
    "top_countries_by_count", "top_films_by_budget", "top_films_by_revenue",
    "releases_by_month", "top_genre_share", "genre_count_by_year", "country_profitability",
    "country_films_by_year", "genre_profitability", "yearly_financial_totals",
    "releases_by_year_month", "top_films_per_genre_by_revenue",
    "coproduction_country_pairs", "genre_pair_counts", "top_spoken_languages",
    "runtime_distribution", "genre_rating_summary", "top_country_share",
    "country_profitability_with_codes", "budget_coverage_by_year", "genre_by_decade_matrix",
    "country_year_budget_rollup", "genre_count_yoy_change", "genre_rolling_three_year",
    "top_films_by_votes", "top_films_by_profit_percentage", "films_by_status",
    "overview_top_words",
]:
    CASES[_name] = (getattr(jobs, _name), getattr(reports_sql, f"{_name.upper()}_SQL"))

ORDERED = {"top_countries_by_count", "top_films_by_budget", "top_films_by_revenue",
           "releases_by_month", "top_genre_share", "genre_count_by_year",
           "country_profitability", "yearly_financial_totals", "releases_by_year_month",
           "top_spoken_languages", "runtime_distribution", "top_country_share",
           "budget_coverage_by_year", "genre_count_yoy_change", "top_films_by_votes",
           "top_films_by_profit_percentage", "films_by_status", "overview_top_words"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql, ordered=name in ORDERED)


def test_components_and_refresh_match_reference_sql(spark, sf001):
    from cinelake.plans import refresh_sql

    assert_same(jobs.coproduction_components(spark, sf001), sf001,
                reports_sql.COPRODUCTION_COMPONENTS_SQL)
    assert_same(jobs.catalog_refresh_run(spark, sf001), sf001,
                refresh_sql.CATALOG_REFRESH_RUN_SQL)
