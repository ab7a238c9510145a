"""The refresh run stores every output once, reruns and resumes cleanly."""

from __future__ import annotations

import os
import tempfile

from cinelake import jobs
from cinelake.plans import refresh, reports
from cinelake.sources import tables


def _counts(df):
    return {r.output: r.row_count for r in df.collect()}


def test_refresh_rerun_and_resume(spark, sf0001):
    out = tempfile.mkdtemp(prefix="refresh-")
    extracts = tables.film_extracts(spark, sf0001)
    first = _counts(refresh.refresh_catalog(spark, extracts, jobs.AS_OF, out))
    assert set(first) == set(refresh.OUTPUTS)
    silver = jobs.silver_of(spark, sf0001)
    assert first["silver_clean_films"] == silver.count()
    assert first["bronze_load_extracts"] == jobs.bronze_of(spark, sf0001).count()
    for name, fn in refresh.REPORTS.items():
        assert first[name] == fn(silver).count()
    # A rerun replaces every output and reports the same rows.
    assert _counts(refresh.refresh_catalog(spark, extracts, jobs.AS_OF, out)) == first
    # A run stopped after three outputs, then resumed, ends with the same outputs.
    out2 = tempfile.mkdtemp(prefix="refresh-")
    partial = _counts(refresh.refresh_catalog(spark, extracts, jobs.AS_OF, out2, stop_after=3))
    assert len(partial) == 3
    resumed = _counts(refresh.refresh_catalog(spark, extracts, jobs.AS_OF, out2, rebuild=False))
    assert resumed == first
    stored = spark.read.parquet(os.path.join(out2, "country_profitability"))
    assert stored.count() == reports.country_profitability(silver).count()


def test_bronze_export_round_trips(spark, sf0001):
    from cinelake.plans.bronze import load_bronze
    from cinelake.schemas import BRONZE_SCHEMA
    from cinelake.sources.files import read_csv_files

    out = tempfile.mkdtemp(prefix="bronze-")
    load = load_bronze(tables.film_extracts(spark, sf0001), jobs.AS_OF, out)
    snap = spark.read.parquet(load.snapshot_path)
    back = read_csv_files(spark, load.export_path, BRONZE_SCHEMA)
    assert back.count() == snap.count()
    assert back.exceptAll(snap).count() == 0 and snap.exceptAll(back).count() == 0
    files = spark.read.parquet(load.files_path)
    skipped = {r.file_name for r in files.filter("not read").collect()}
    assert all(not n.endswith(".csv") or "combined" in n for n in skipped)
