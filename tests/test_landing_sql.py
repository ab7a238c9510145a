"""Landing replays agree with their DuckDB statements, on sf0.01 and the odd rows."""

from __future__ import annotations

import pytest

from cinelake import jobs
from cinelake.plans import landing_sql
from tests.compare import assert_same

NAMES = ["flatten_listing_pages", "parse_detail_responses", "film_latest_detail",
         "detail_status_summary", "late_landed_responses", "listing_repeated_ids",
         "crawl_loss_report", "crawl_extract_from_landing", "extract_rows_per_year",
         "listing_detail_mismatch", "detail_retry_outcomes", "backfill_lost_films",
         "detail_field_types", "reload_crawl_extracts"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    sql = getattr(landing_sql, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, path), path, sql)


def test_retry_outcomes_by_brute_force(spark, sf001):
    from cinelake.sources import tables

    rows = {r.request_id: r for r in tables.detail_responses(spark, sf001).collect()}
    import json

    def usable(r):
        if r.http_status != 200:
            return False
        try:
            return isinstance(json.loads(r.body), dict)
        except ValueError:
            return False

    films = {}
    for r in rows.values():
        films.setdefault((r.crawl_id, r.film_id), []).append(r)
    want = {}
    for (crawl, _), reqs in films.items():
        reqs.sort(key=lambda r: (r.fetched_at, r.request_id))
        ok = [usable(r) for r in reqs]
        k = (crawl, reqs[0].http_status)
        w = want.setdefault(k, [0, 0, 0, 0])
        w[0] += 1
        w[1] += len(reqs) > 1
        w[2] += (not ok[0]) and any(ok)
        w[3] += not any(ok)
    got = {(r.crawl_id, r.first_status): [r.films, r.retried, r.recovered, r.unresolved]
           for r in jobs.detail_retry_outcomes(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("cap", [1, 100, 777])
def test_small_caps_cut_inside_a_year(spark, sf001, cap):
    from cinelake.plans import crawl, landing
    from cinelake.sources import tables

    listing = tables.listing_pages(spark, sf001)
    parsed = landing.parse_detail_bodies(tables.detail_responses(spark, sf001))
    got = crawl.crawl_extract(listing, parsed, cap=cap)
    sql = landing_sql.CRAWL_EXTRACT_FROM_LANDING_SQL.replace("106632", str(cap))
    assert_same(got, sf001, sql)
    records = crawl.with_usable_detail(crawl.listed_films(landing.listing_entries(listing)), parsed)
    per_year = crawl.extract_rows_per_year(listing, records, cap=cap)
    sql_years = landing_sql.EXTRACT_ROWS_PER_YEAR_SQL.replace("106632", str(cap))
    assert_same(per_year, sf001, sql_years)


def test_resumed_write_carries_the_cap(spark, sf001):
    import tempfile

    from cinelake.plans import crawl, landing
    from cinelake.sources import tables

    listing = tables.listing_pages(spark, sf001)
    parsed = landing.parse_detail_bodies(tables.detail_responses(spark, sf001))
    out = tempfile.mkdtemp(prefix="extract-")
    first = crawl.write_crawl_extract(spark, listing, parsed, out, cap=300,
                                      years_per_batch=4, stop_after_batches=2)
    assert len(first.years_written) == 8
    rest = crawl.write_crawl_extract(spark, listing, parsed, out, cap=300, years_per_batch=4)
    again = crawl.write_crawl_extract(spark, listing, parsed, out, cap=300, years_per_batch=4)
    assert again.rows_written == 0 and first.rows_written + rest.rows_written == 600
    sql = landing_sql.CRAWL_EXTRACT_FROM_LANDING_SQL.replace("106632", "300")
    assert_same(crawl.read_crawl_extract(spark, out), sf001, sql)
