"""One catalogue from several sources: the newest valid copy of a film wins.

All films here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cinelake import jobs
from cinelake.plans import landing
from cinelake.plans.catalogue import catalogue
from cinelake.schemas import DETAIL_RESPONSE_SCHEMA, EXTRACT_COLUMNS, EXTRACT_ROW_SCHEMA


def _day(n):
    return dt.datetime(2024, 1, n)


def _rows(spark, rows):
    """Extract rows from file name, line, day, id and title."""
    def cells(i, title):
        known = {"id": str(i), "title": title, "release_date": "2020-02-03", "budget": "10", "revenue": "15"}
        return [known.get(c) for c in EXTRACT_COLUMNS]
    return spark.createDataFrame([(f, line, _day(d), *cells(i, t)) for f, line, d, i, t in rows], EXTRACT_ROW_SCHEMA)


def test_newest_copy_of_any_source(spark):
    name = "x/movies_data_2020.csv"
    landed = _rows(spark, [(name, 2, 1, 1, "landed"), (name, 3, 5, 2, "landed"), (name, 4, 3, 3, "landed"),
                           (name, 5, 3, 3, "later line"), (name, 6, 9, 4, None), ("x/other.csv", 2, 9, 1, "skipped")])
    edited = _rows(spark, [(name, 2, 2, 1, " Edited "), (name, 3, 5, 2, "edited"), (name, 4, 1, 4, "valid")])
    bodies = ['{"id": 1, "title": "crawl", "release_date": "2020-01-01", "genres": [{"name": "Drama"}]}',
              '{"id": 2, "title": "crawl", "release_date": "2020-01-01"}',
              '{"id": 5, "title": "", "release_date": "2020-01-01"}',
              '{"id": 6, "title": "first", "status": "", "release_date": "2020-01-01"}',
              '{"id": 6, "title": "second", "status": "", "release_date": "2020-01-01"}']
    details = landing.parse_detail_bodies(spark.createDataFrame(
        [(i, 1, i, 200, b, _day(5 if i > 1 else 3), _day(9)) for i, b in enumerate(bodies, 1)], DETAIL_RESPONSE_SCHEMA))
    got = {r.id: r for r in catalogue({"landed": landed, "edited": edited}, details, "2024-12-31").collect()}
    assert {i: (r.title, r.source) for i, r in got.items()} == {
        1: ("crawl", "crawl"), 2: ("landed", "landed"), 3: ("later line", "landed"), 4: ("valid", "edited"),
        6: ("second", "crawl")}
    assert got[1].genres == ["Drama"] and got[6].status is None and got[3].profit_percentage == 50.0
    assert {r.sample_date for r in got.values()} == {"2024-12-31"}


def test_deleted_films_go_once(spark, sf0001):
    first = jobs.remove_deleted_films(spark, sf0001).collect()
    assert first and sorted(jobs.remove_deleted_films(spark, sf0001).collect()) == sorted(first)


def test_reports_read_stored_silver(spark, sf0001):
    stored = jobs.silver_clean_films(spark, sf0001)
    assert jobs.silver_of(spark, sf0001).inputFiles() == stored.inputFiles()
