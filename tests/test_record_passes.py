"""Crawl extracts and word reports move long rows as seldom as they can."""

from __future__ import annotations

import re
import tempfile
from pathlib import Path

from pyspark.sql import DataFrameWriter

from cinelake.plans import crawl, landing, reports
from cinelake.plans.bronze import bronze_with_lineage
from cinelake.plans.similarity import near_duplicate_pairs
from cinelake.sources import tables
from cinelake.streaming import extracts


def _shuffles_of(df, column: str, capsys) -> int:
    df.explain("formatted")
    return len(re.findall(rf"\) Exchange\n[^\n]*\b{column}#", capsys.readouterr().out))


def _crawled(spark, folder):
    return (tables.listing_pages(spark, folder),
            landing.parse_detail_bodies(tables.detail_responses(spark, folder)))


def test_streamed_bronze_is_read_without_a_shuffle_of_its_rows(spark, sf0001, capsys):
    root, rows = tempfile.mkdtemp(prefix="bronze-"), tables.film_extracts(spark, sf0001)
    rows.write.parquet(f"{root}/landing")
    extracts.run_bronze_ingest(spark, f"{root}/landing", f"{root}/out")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        bronze = extracts.read_streamed_bronze(spark, f"{root}/out")
        assert _shuffles_of(bronze, "overview", capsys) == 0
        assert bronze.count() == bronze_with_lineage(rows, "2024-01-01").count() > 0
    finally:
        spark.conf.set(setting, before)


def test_extract_shuffles_records_once(spark, sf0001, capsys):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        assert _shuffles_of(crawl.crawl_extract(*_crawled(spark, sf0001)), "overview", capsys) == 1
    finally:
        spark.conf.set(setting, before)


def test_batches_share_one_pass_over_the_records(spark, sf0001, monkeypatch):
    passes, join = [], crawl.with_details
    monkeypatch.setattr(crawl, "with_details", lambda *a: passes.append(1) or join(*a))
    out = tempfile.mkdtemp(prefix="extract-")
    run = crawl.write_crawl_extract(spark, *_crawled(spark, sf0001), out, years_per_batch=40)
    assert len(run.years_written) > 40 and len(passes) == 1
    assert crawl.read_crawl_extract(spark, out).count() == run.rows_written


def test_files_of_all_batches_are_written_together(spark, sf0001, monkeypatch):
    writes, csv = [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda *a, **k: writes.append(1) or csv(*a, **k))
    out = tempfile.mkdtemp(prefix="extract-")
    run = crawl.write_crawl_extract(spark, *_crawled(spark, sf0001), out, years_per_batch=40)
    files = {str(f.relative_to(f"{out}/files")) for f in Path(out, "files").rglob("*.csv")}
    assert len(writes) == 1 and len(run.years_written) > 40
    assert files == {f"crawl={c}/movies_data_{y}.csv" for c, y in run.years_written}


def test_words_are_counted_without_a_row_for_each_film(spark, capsys):
    films = spark.createDataFrame([(1, "Sea, sea and sand"), (2, "The SEA"), (3, None)], "id long, overview string")
    top = reports.overview_top_words(films)
    assert _shuffles_of(top, "id", capsys) == 0
    assert [tuple(r) for r in top.collect()] == [("sea", 3, 2), ("and", 1, 1), ("sand", 1, 1), ("the", 1, 1)]


def test_near_duplicates_of_equal_shingles_in_other_order(spark):
    # Both texts have the runs "sun sea sky", "sea sky sun" and "sky sun sea".
    films = spark.createDataFrame([(1, "sun sea sky sun sea"), (2, "sea sky sun sea sky"),
                                   (3, "Sun sea, sky sun sea!")], "id long, overview string")
    got = {tuple(r) for r in near_duplicate_pairs(films).collect()}
    assert got == {(1, 2, 1.0), (1, 3, 1.0), (2, 3, 1.0)}
