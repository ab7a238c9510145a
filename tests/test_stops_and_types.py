"""Half-written outputs are passed over, and values keep their exact type and text.

All responses and extract rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.plans import crawl, landing, merge, refresh
from cinelake.schemas import DETAIL_RESPONSE_SCHEMA, EXTRACT_COLUMNS, EXTRACT_ROW_SCHEMA
from cinelake.sources import extract_files, tables
from cinelake.streaming import details as detail_stream
from cinelake.streaming import extracts as extract_stream

NOW = dt.datetime(2024, 1, 2)


def _half_written(path: str) -> None:
    os.makedirs(os.path.join(path, "_temporary"))


def _responses(spark, bodies):
    return spark.createDataFrame([(i, 1, i, 200, b, NOW, NOW) for i, b in enumerate(bodies, 1)],
                                 DETAIL_RESPONSE_SCHEMA)


def test_fields_of_another_json_type_are_null(spark):
    rows = _responses(spark, [
        '{"id": 1, "title": 123, "status": true, "overview": {"a": 1}, "popularity": "NaN"}',
        r'{"id": 2, "title": "Ä \"x\"\n", "status": "", "overview": null, "popularity": 1.5}',
        '{"id": "3", "title": "12", "release_date": ["2001-01-01"]}'])
    got = {r.request_id: r for r in landing.parse_detail_responses(rows).collect()}
    assert (got[1].title, got[1].status, got[1].overview, got[1].popularity) == (None,) * 4
    assert (got[2].title, got[2].status, got[2].overview, got[2].popularity) == ('Ä "x"\n', "", None, 1.5)
    assert (got[3].id, got[3].title, got[3].release_date) == (None, "12", None)


def test_bodies_and_numbers_are_read_strictly(spark):
    bodies = ['{"id": 3}] junk', '{"id": 3}, {"id": 4}', '{"id": 3},0] x', '[{"id": 3}]', '{"id": 3', "", "null",
              ' {"id": 5.0, "budget": 1.85E+8, "revenue": 2.5, "runtime": "90", "vote_count": 1e30}\n']
    got = landing.parse_detail_responses(_responses(spark, bodies)).collect()
    assert [(r.id, r.budget, r.revenue, r.runtime, r.vote_count) for r in got] == [(5, 185000000, None, None, None)]


def test_crawl_extract_keeps_text_exactly(spark):
    titles = ["\\N", "", None, 'a "b", c\nd ']
    details = landing.typed_records(_responses(spark, ["{}"] * 4)).drop("title").join(
        spark.createDataFrame(list(enumerate(titles, 1)), "film_id bigint, title string"), "film_id")
    listing = spark.createDataFrame(
        [(1, 1, 2020, 1, 200, '{"total_pages": 1, "results": [{"id":1},{"id":2},{"id":3},{"id":4}]}',
          NOW, NOW)],
        "request_id bigint, crawl_id bigint, fetch_year int, page int, http_status int, body string, "
        "fetched_at timestamp, landed_at timestamp")
    out = tempfile.mkdtemp(prefix="extract-")
    crawl.write_crawl_extract(spark, listing, details, out)
    assert [r.title for r in crawl.read_crawl_extract(spark, out).orderBy("pos").collect()] == titles
    # The files themselves load again, with every row.
    report = extract_files.extract_file_report(spark, f"{out}/files").collect()
    assert [(r.file_name, r.reason, r.row_count) for r in report] == [("crawl=1/movies_data_2020.csv", None, 4)]
    loaded = crawl.reloaded_records(extract_files.read_extract_files(spark, f"{out}/files")).collect()
    assert [r.title for r in loaded] == [t or None for t in titles]
    snapshot = jobs.load_extract_folder(spark, f"{out}/files", f"{out}/loaded")
    assert sorted(r.title or "" for r in snapshot.collect()) == sorted(t or "" for t in titles)


def test_merge_passes_over_a_half_written_version(spark, sf0001):
    table = tempfile.mkdtemp(prefix="silver-")
    base = jobs.silver_of(spark, sf0001).withColumn("valid_at", F.lit(NOW))
    first = merge.write_base(spark, table, base)
    _half_written(f"{table}/v=000002")
    assert merge.current_version(spark, table) == first
    merged = merge.merge_into_silver(spark, table, base.limit(0))
    assert spark.read.parquet(merged).count() == base.count()


def test_film_state_passes_over_a_half_written_snapshot(spark):
    root = tempfile.mkdtemp(prefix="state-")
    _responses(spark, ['{"id": 1}', '{"id": 2}']).write.parquet(f"{root}/landing")
    detail_stream.run_latest_film_state(spark, f"{root}/landing", f"{root}/out")
    _half_written(f"{root}/out/snapshots/upto=000000000")
    state = detail_stream.read_latest_film_state(spark, f"{root}/out")
    assert {r.id for r in state.collect()} == {1, 2}


def test_bronze_stream_keeps_all_parts_of_a_file(spark):
    root = tempfile.mkdtemp(prefix="bronze-")

    def land(line: int, time: dt.datetime) -> None:
        cells = [str(line) if c == "id" else None for c in EXTRACT_COLUMNS]
        spark.createDataFrame([("movies_data_2020.csv", line, time, *cells)], EXTRACT_ROW_SCHEMA) \
            .write.mode("append").parquet(f"{root}/landing")
        extract_stream.run_bronze_ingest(spark, f"{root}/landing", f"{root}/out")

    def ids() -> set[int]:
        return {r.id for r in extract_stream.read_streamed_bronze(spark, f"{root}/out").collect()}

    land(2, NOW)
    land(3, NOW)
    assert ids() == {2, 3}
    land(4, NOW + dt.timedelta(days=1))
    assert ids() == {4}


def test_refresh_rebuilds_an_output_whose_write_stopped(spark, sf0001, monkeypatch):
    out = tempfile.mkdtemp(prefix="refresh-")
    rows = tables.film_extracts(spark, sf0001)
    refresh.refresh_catalog(spark, rows, jobs.AS_OF, out, stop_after=2)

    def stop(*args, **kwargs):
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.silver_plan, "silver_films", stop)
        try:
            refresh.refresh_catalog(spark, rows, jobs.AS_OF, out, stop_after=2)
        except InterruptedError:
            pass
    assert [r.output for r in refresh.stored_outputs(spark, out).collect()] == ["bronze_load_extracts"]
    done = refresh.refresh_catalog(spark, rows, jobs.AS_OF, out, stop_after=2, rebuild=False)
    assert done.count() == 2


def test_loss_totals_account_for_every_extract_row(spark, sf001, odd):
    for folder in (sf001, odd):
        lost = {(r.stage, r.reason): r.lost for r in jobs.refresh_loss_totals(spark, folder).collect()}
        assert len(lost) == 10
        rejected = jobs.silver_rejected_rows(spark, folder).groupBy("reason").count().collect()
        assert {r.reason: r["count"] for r in rejected} == {
            reason: n for (stage, reason), n in lost.items()
            if stage == "silver" and n and reason != "other_copy"}
        rows = sum(n for (stage, _), n in lost.items() if stage in ("bronze", "silver"))
        assert rows + jobs.silver_of(spark, folder).count() == tables.film_extracts(spark, folder).count()
