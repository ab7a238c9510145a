"""Physical plan checks: built-in expressions only, ordered limits, pruned scans."""

from __future__ import annotations

import pytest

from cinelake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["top_countries_by_count", "top_films_by_budget", "top_films_by_revenue",
           "releases_by_month", "top_genre_share", "genre_count_by_year",
           "country_profitability", "coproduction_country_pairs", "overview_top_words",
           "flatten_listing_pages", "crawl_loss_report", "film_copy_conflicts"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["top_films_by_budget", "top_films_by_revenue",
                                  "top_films_by_votes", "top_countries_by_count"])
def test_top_k_is_an_ordered_limit(spark, sf001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, sf001))


def test_country_report_reads_only_needed_columns(spark, sf001):
    plan = getattr(jobs, "top_countries_by_count")(spark, sf001)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "overview" not in text and "spoken_languages" not in text


def test_per_genre_top_k_limits_before_the_shuffle(spark, sf001):
    df = jobs.top_films_per_genre_by_revenue(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", REPORTS[:7])
def test_silver_reports_scan_the_extracts_once(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001)).split("== Initial Plan ==")[-1]
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_listing_walk_carries_no_page_contents(spark, sf001):
    from cinelake.plans.landing import walked_pages
    from cinelake.sources import tables

    plan = _plan(walked_pages(tables.listing_pages(spark, sf001)))
    above_scan = plan[:plan.index("Exchange")]
    assert "results" not in plan and "body" not in above_scan
