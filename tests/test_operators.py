"""Report operators and the listing walk on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cinelake.operators.dedup import latest_per_key
from cinelake.operators.lists import element_pairs, explode_elements
from cinelake.plans import crawl, landing, reports


def test_latest_per_key_orders_by_all_columns(spark):
    df = spark.createDataFrame(
        [(1, 5, "a", 1, "x"), (1, 5, "b", 1, "y"), (1, 4, "z", 9, "old"), (2, 1, "a", 1, "only")],
        "id int, t int, f string, line int, v string")
    got = {r.id: r.v for r in latest_per_key(df, ["id"], ["t", "f", "line"]).collect()}
    assert got == {1: "y", 2: "only"}


def test_explode_with_and_without_label(spark):
    df = spark.createDataFrame([(1, ["A", "A", "", None]), (2, []), (3, None)],
                               "id int, c array<string>")
    plain = sorted((r.id, r.x) for r in explode_elements(df, "c", "x", ["id"]).collect())
    assert plain == [(1, "A"), (1, "A")]
    labelled = sorted((r.id, r.x) for r in
                      explode_elements(df, "c", "x", ["id"], empty_label="Other").collect())
    assert labelled == [(1, "A"), (1, "A"), (2, "Other"), (3, "Other")]


def test_pairs_within_a_row(spark):
    df = spark.createDataFrame([(["b", "a", "c", "a", ""],), (["x"],), (None,)], "c array<string>")
    got = sorted((r.l, r.r) for r in element_pairs(df, "c", [], "l", "r").collect())
    assert got == [("a", "b"), ("a", "c"), ("b", "c")]


def _silver(spark, rows):
    return spark.createDataFrame(rows, "id bigint, production_countries array<string>, "
                                       "budget bigint, revenue bigint, genres array<string>, "
                                       "year int")


def test_country_reports_ties_and_labels(spark):
    # Made-up films: co-productions, an empty list, a repeated name, zero budgets.
    silver = _silver(spark, [
        (1, ["B", "A"], 100, 300, ["Drama"], 2000),
        (2, ["A"], 0, 50, ["Drama", "Drama"], 2001),
        (3, [], 10, 10, [], 2001),
        (4, ["C", "C"], 20, 10, None, 2002),
        (5, None, 5, 5, ["Comedy"], 2003),
    ])
    top = [(r.country, r["count"]) for r in reports.top_countries_by_count(silver).collect()]
    assert top == [("A", 2), ("C", 2), ("B", 1)]
    labelled = [(r.country, r["count"]) for r in
                reports.top_countries_by_count(silver, empty_label="Other").collect()]
    assert labelled == [("A", 2), ("C", 2), ("Other", 2), ("B", 1)]
    prof = {r.country: r for r in reports.country_profitability(silver).collect()}
    assert prof["A"].total_budget == 100 and prof["A"].total_revenue == 350
    assert prof["A"].profit_percentage == 250.0 and prof["A"].total_movies == 2
    assert prof["C"].profit == -20 and prof["C"].total_movies == 2
    order = [r.country for r in reports.country_profitability(silver).collect()]
    assert order == ["A", "B", "C"]


def test_genre_share_and_drama_counts(spark):
    silver = _silver(spark, [
        (1, [], 1, 1, ["Drama", "Action"], 2000), (2, [], 1, 1, ["Drama", "Drama"], 2002),
        (3, [], 1, 1, ["drama"], 2002), (4, [], 1, 1, ["Comedy"], 2001),
    ])
    share = [(r.genre, r["count"], r.share_pct) for r in reports.top_genre_share(silver, 2).collect()]
    assert share == [("Drama", 3, 75.0), ("Action", 1, 25.0)]
    years = [(r.year, r["count"]) for r in reports.genre_count_by_year(silver).collect()]
    assert years == [(2000, 1), (2002, 2)]
    yoy = [(r.year, r["count"], r.change, r.change_pct)
           for r in reports.genre_count_yoy_change(silver).collect()]
    assert yoy == [(2000, 1, None, None), (2001, 0, -1, -100.0), (2002, 2, 2, None)]


def _page(crawl_id, year, page, status, body, fetched_min, request_id):
    t = dt.datetime(2024, 12, 1, 0, fetched_min)
    return (request_id, crawl_id, year, page, status, body, t, t)


def _body(page, ids, total=None):
    d = {"page": page, "results": [{"id": i, "title": f"t{i}"} for i in ids]}
    if total is not None:
        d["total_pages"] = total
    return json.dumps(d)


def test_listing_walk_rules(spark):
    # Made-up listing pages for three crawl-years.
    rows = [
        # year 2020: page 2 fails, page 3 is good but must be ignored
        _page(1, 2020, 1, 200, _body(1, [10, 11], 3), 1, 1),
        _page(1, 2020, 2, 500, '{"status_code": 25}', 2, 2),
        _page(1, 2020, 3, 200, _body(3, [12], 3), 3, 3),
        # year 2019: page 1 fetched twice (earliest wins), a page past the last one
        _page(1, 2019, 1, 200, _body(1, [20, 20], 2), 5, 5),
        _page(1, 2019, 1, 200, _body(1, [99], 2), 4, 4),
        _page(1, 2019, 2, 200, _body(2, [21], 2), 6, 6),
        _page(1, 2019, 3, 200, _body(3, [22], 2), 7, 7),
        # year 2018: total_pages absent ends the walk after page 1; truncated body later
        _page(1, 2018, 1, 200, _body(1, [30]), 8, 8),
        _page(1, 2018, 2, 200, '{"page": 2, "resu', 9, 9),
        # year 2017: gap (page 2 missing)
        _page(1, 2017, 1, 200, _body(1, [40], 5), 10, 10),
        _page(1, 2017, 3, 200, _body(3, [41], 5), 11, 11),
    ]
    listing = spark.createDataFrame(
        rows, "request_id bigint, crawl_id bigint, fetch_year int, page int, http_status int, "
              "body string, fetched_at timestamp, landed_at timestamp")
    got = sorted((r.fetch_year, r.page, r.pos, r.id)
                 for r in landing.flatten_listing_pages(listing).collect())
    assert got == [(2017, 1, 0, 40), (2018, 1, 0, 30), (2019, 1, 0, 99), (2019, 2, 0, 21),
                   (2020, 1, 0, 10), (2020, 1, 1, 11)]


def test_cap_cuts_inside_the_boundary_year(spark):
    rows = [(1, y, p, pos, 100 * y + 10 * p + pos) for y, p, pos in
            [(2024, 1, 0), (2024, 1, 1), (2023, 1, 0), (2023, 1, 1), (2023, 2, 0), (2022, 1, 0)]]
    records = spark.createDataFrame(rows, "crawl_id bigint, fetch_year int, page int, pos int, id bigint")
    records = records.select(*crawl.EXTRACT_KEY, *[
        (F.col("id") if c == "id" else F.lit(None)).alias(c) for c in crawl.DETAIL_RECORD_COLUMNS])
    kept = sorted((r.fetch_year, r.page, r.pos) for r in crawl.apply_cap(records, crawl.year_allowance(records, 3)).collect())
    assert kept == [(2023, 1, 0), (2024, 1, 0), (2024, 1, 1)]


def test_share_of_literal_genre_counts(spark):
    # Five literal genre counts, as a genre-share chart would receive them.
    from cinelake.operators.ranking import with_share

    df = spark.createDataFrame([("Action", 100), ("Comedy", 80), ("Drama", 60),
                                ("Horror", 40), ("Sci-Fi", 20)], "genre string, count bigint")
    got = [(r.genre, r.share_pct) for r in with_share(df, "count").orderBy("genre").collect()]
    assert got == [("Action", 33.33), ("Comedy", 26.67), ("Drama", 20.0), ("Horror", 13.33),
                   ("Sci-Fi", 6.67)]


def _extract_rows(spark, rows):
    from cinelake.schemas import EXTRACT_COLUMNS, EXTRACT_ROW_SCHEMA

    base = {c: None for c in EXTRACT_COLUMNS}
    out = []
    for file_name, line, minute, cells in rows:
        r = dict(base, **cells)
        out.append((file_name, line, dt.datetime(2024, 9, 5, 2, minute),
                    *[r[c] for c in EXTRACT_COLUMNS]))
    return spark.createDataFrame(out, EXTRACT_ROW_SCHEMA)


def test_silver_validates_before_keeping_the_newest_copy(spark):
    from cinelake.plans.silver import silver_films

    # Made-up extract lines: film 1's newest copy has no title, film 2 only has bad dates.
    rows = [
        ("run=a/movies_data_2020.csv", 2, 1, {"id": "1", "title": "  Old Title ",
                                              "release_date": "2020-01-02", "budget": "100.0",
                                              "revenue": "150", "status": " Released "}),
        ("run=b/movies_data_2020.csv", 2, 9, {"id": "1", "title": None,
                                              "release_date": "2020-01-02"}),
        ("run=a/movies_data_2019.csv", 3, 1, {"id": "2", "title": "x",
                                              "release_date": "2019-02-30"}),
        ("run=a/movies_data_2019.csv.tmp", 4, 1, {"id": "3", "title": "skipped",
                                                  "release_date": "2019-01-01"}),
        ("run=a/movies_data_2018.csv", 5, 1, {"id": "4", "title": "None",
                                              "release_date": "2018-07-01", "video": "nan",
                                              "genres": "[]"}),
    ]
    got = {r.id: r for r in silver_films(_extract_rows(spark, rows), "2024-12-31").collect()}
    assert set(got) == {1, 4}
    assert got[1].title == "old title" and got[1].status == "released"
    assert got[1].budget == 100 and got[1].profit_percentage == 50.0
    assert got[1].month_name == "January" and got[1].year == 2020
    assert got[4].title == "none" and got[4].video is None and got[4].genres == []
    assert got[4].profit_percentage == 0.0 and got[4].sample_date == "2024-12-31"
