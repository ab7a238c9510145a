"""Runnable jobs: each takes a SparkSession and a catalogue folder and returns a DataFrame.

A catalogue folder holds the landed tables (see :mod:`cinelake.sources.tables`).
Jobs that store layers write under :func:`cinelake.session.work_dir`, inside
the cluster's shared ``spark.checkpoint.dir``.  The default load date of the
extract jobs is :data:`AS_OF`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.dedup import newest_rows
from cinelake.plans import (
    audits,
    backfill,
    catalogue,
    crawl,
    estimates,
    graph,
    landing,
    losses,
    merge,
    models,
    profiling,
    refresh,
    removals,
    reports,
    reports_run,
    similarity,
)
from cinelake.plans import bronze as bronze_plan
from cinelake.plans import silver as silver_plan
from cinelake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from cinelake.session import ensure_checkpointing, work_dir
from cinelake.sources import extract_files, tables
from cinelake.sources.paths import make_dir, path_exists

AS_OF = "2024-12-31"


def bronze_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The Bronze snapshot of a catalogue folder, as a lazy plan (nothing stored)."""
    return bronze_plan.bronze_snapshot(tables.film_extracts(spark, data_dir), as_of)


def _silver_path(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> str:
    """Where Silver is stored for exactly the extract files that the folder holds now."""
    files = refresh.input_fingerprint(tables.film_extracts(spark, data_dir), as_of)
    return f"{work_dir(spark, data_dir, 'silver')}/rules={silver_plan.RULES}/{files}"


def silver_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The Silver table of a catalogue folder.

    Reads the stored table if the extract files have not changed since it was written, and
    else cleans the extracts in a lazy plan that reports prune.
    """
    path = _silver_path(spark, data_dir, as_of)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return silver_plan.silver_films(tables.film_extracts(spark, data_dir), as_of)


def stored_silver(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The stored Silver table of a catalogue folder, written first if the extracts have changed."""
    path = _silver_path(spark, data_dir, as_of)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        silver_plan.silver_films(tables.film_extracts(spark, data_dir), as_of, whole_rows=True) \
            .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- layers ------------------------------------------------------------------

def bronze_load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed extract files into a stored Bronze snapshot and return it."""
    out = work_dir(spark, data_dir, "bronze_load_extracts")
    load = bronze_plan.load_bronze(tables.film_extracts(spark, data_dir), AS_OF, out)
    return spark.read.parquet(load.snapshot_path).select(*BRONZE_COLUMNS)


def load_extract_folder(spark: SparkSession, folder: str, out: str, as_of: str = AS_OF) -> DataFrame:
    """Load a folder of extract CSV files into the Bronze snapshot ``out``/bronze.

    ``out``/files tells which files were skipped and why.
    """
    loaded = extract_files.load_files(spark, folder).persist(StorageLevel.DISK_ONLY)
    try:
        extract_files.extract_file_report(spark, folder, loaded).write.mode("overwrite").parquet(f"{out}/files")
        bronze_plan.bronze_snapshot(extract_files.extract_rows(loaded), as_of) \
            .write.mode("overwrite").parquet(f"{out}/bronze")
    finally:
        loaded.unpersist()
    return spark.read.parquet(f"{out}/bronze")


def catalogue_from_all_files(spark: SparkSession, data_dir: str, folders: dict[str, str], out: str,
                             as_of: str = AS_OF) -> DataFrame:
    """Build one Silver table at ``out``/silver from every source, each film's newest copy winning.

    Sources are the landed extracts, the crawls' own records with their backfill, and
    ``folders`` of extract files by name.  ``out``/files tells which files were skipped and why.
    """
    loaded = {name: extract_files.load_files(spark, folder).persist(StorageLevel.DISK_ONLY)
              for name, folder in folders.items()}
    details = catalogue.crawled_details(tables.listing_pages(spark, data_dir), _parsed_details(spark, data_dir),
                                        tables.detail_backfill(spark, data_dir))
    files = {name: extract_files.extract_rows(rows) for name, rows in loaded.items()}
    try:
        for name, rows in loaded.items():
            extract_files.extract_file_report(spark, folders[name], rows) \
                .write.mode("overwrite").parquet(f"{out}/files/source={name}")
        catalogue.catalogue({"landed": tables.film_extracts(spark, data_dir)} | files, details, as_of) \
            .write.mode("overwrite").parquet(f"{out}/silver")
    finally:
        for rows in loaded.values():
            rows.unpersist()
    return spark.read.parquet(f"{out}/silver")


def silver_clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Bronze into the stored one-row-per-film Silver table and return it.

    Reports then read it for as long as the extract files stay the same.
    """
    return stored_silver(spark, data_dir).select(*SILVER_COLUMNS)


# --- the seven catalogue reports ---------------------------------------------

def top_countries_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries_by_count(silver_of(spark, data_dir))


def top_films_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_films_by_budget(silver_of(spark, data_dir))


def top_films_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_films_by_revenue(silver_of(spark, data_dir))


def releases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.releases_by_month(silver_of(spark, data_dir))


def top_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_genre_share(silver_of(spark, data_dir))


def genre_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_count_by_year(silver_of(spark, data_dir))


def country_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_profitability(silver_of(spark, data_dir))


# --- further reports ---------------------------------------------------------

def country_films_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_films_by_year(silver_of(spark, data_dir))


def genre_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_profitability(silver_of(spark, data_dir))


def yearly_financial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_financial_totals(silver_of(spark, data_dir))


def releases_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.releases_by_year_month(silver_of(spark, data_dir))


def top_films_per_genre_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_films_per_genre_by_revenue(silver_of(spark, data_dir))


def coproduction_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coproduction_country_pairs(silver_of(spark, data_dir))


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_pair_counts(silver_of(spark, data_dir))


def top_spoken_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_spoken_languages(silver_of(spark, data_dir))


def runtime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.runtime_distribution(silver_of(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_rating_summary(silver_of(spark, data_dir))


def top_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_country_share(silver_of(spark, data_dir))


def country_profitability_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_profitability_with_codes(
        silver_of(spark, data_dir), tables.country_list(spark, data_dir))


def country_report_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_report(silver_of(spark, data_dir))


def budget_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.budget_coverage_by_year(silver_of(spark, data_dir))


def genre_by_decade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_by_decade_matrix(silver_of(spark, data_dir))


def country_year_budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_year_budget_rollup(silver_of(spark, data_dir))


def genre_count_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_count_yoy_change(silver_of(spark, data_dir))


def genre_rolling_three_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_rolling_three_year(silver_of(spark, data_dir))


def overview_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview_top_words(silver_of(spark, data_dir))


def top_films_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_films_by_votes(silver_of(spark, data_dir))


def top_films_by_profit_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_films_by_profit_percentage(silver_of(spark, data_dir))


def films_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.films_by_status(silver_of(spark, data_dir))


# --- profiles ----------------------------------------------------------------

def layer_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shapes({"bronze": bronze_of(spark, data_dir),
                                   "silver": silver_of(spark, data_dir)})


def bronze_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.non_null_counts(bronze_of(spark, data_dir))


def bronze_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(bronze_of(spark, data_dir))


def silver_min_max_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.min_max_profile(silver_of(spark, data_dir),
                                     profiling.SILVER_RANGE_COLUMNS)


# --- landing -------------------------------------------------------------------

def _parsed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful detail records for newest-per-key selections (repeats kept)."""
    return landing.parse_detail_bodies(tables.detail_responses(spark, data_dir))


def flatten_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.flatten_listing_pages(tables.listing_pages(spark, data_dir))


def parse_detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed successful detail records; rows left out are counted on an observation."""
    seen = Observation()
    return landing.parse_detail_responses(tables.detail_responses(spark, data_dir), seen)


def film_latest_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the current state of every film from the newest detail records."""
    out = work_dir(spark, data_dir, "film_latest_detail")
    landing.latest_detail_per_film(_parsed_details(spark, data_dir)) \
        .write.mode("overwrite").parquet(f"{out}/film_state")
    return spark.read.parquet(f"{out}/film_state")


def detail_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.detail_status_summary(tables.detail_responses(spark, data_dir))


def late_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_landed_responses(tables.listing_pages(spark, data_dir),
                                         tables.detail_responses(spark, data_dir))


def listing_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.listing_repeated_ids(
        landing.flatten_listing_pages(tables.listing_pages(spark, data_dir)))


def listing_detail_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    details = newest_rows(_parsed_details(spark, data_dir), ["crawl_id", "film_id"],
                          ["fetched_at", "request_id"], ["request_id"])
    return landing.listing_detail_mismatch(
        landing.listing_entries(tables.listing_pages(spark, data_dir)), details)


def _landed(rows: DataFrame) -> str:
    """A mark of the requests that have landed: it changes when more arrive."""
    n, mark = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("request_id", "landed_at"))).first()
    return f"{n}_{(mark or 0) & 0xFFFFFFFFFFFFFFFF:x}"


def _crawl_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """The job's folder for the requests that have landed so far."""
    return (f"{work_dir(spark, data_dir, job)}/{_landed(tables.listing_pages(spark, data_dir))}-"
            f"{_landed(tables.detail_responses(spark, data_dir))}")


def crawl_extract_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each crawl's per-year extract files and return the records written.

    A rerun over the same landed requests resumes or reuses the files; once more requests
    have landed, a new set of files is written.
    """
    return crawl.read_crawl_extract(spark, _stored_extract(spark, data_dir))


def _stored_extract(spark: SparkSession, data_dir: str) -> str:
    """The folder of the crawls' extract, completed if it is not yet whole."""
    out = _crawl_dir(spark, data_dir, "crawl_extract_from_landing")
    if not path_exists(spark, f"{out}/_complete"):
        crawl.write_crawl_extract(spark, tables.listing_pages(spark, data_dir),
                                  _parsed_details(spark, data_dir), out)
        make_dir(spark, f"{out}/_complete")
    return out


def backfill_lost_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add backfilled details to the crawls' extracts for films whose lookup failed."""
    lost = backfill.lost_occurrences(tables.listing_pages(spark, data_dir),
                                     _parsed_details(spark, data_dir))
    return backfill.write_backfill(spark, lost, tables.detail_backfill(spark, data_dir),
                                   _stored_extract(spark, data_dir))


def reload_crawl_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the crawls' extract files with backfilled films, and load all of them again."""
    backfill_lost_films(spark, data_dir)
    files = f"{_stored_extract(spark, data_dir)}/files"
    return crawl.reloaded_records(extract_files.read_extract_files(spark, files))


def detail_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.detail_field_types({"crawl": tables.detail_responses(spark, data_dir),
                                       "backfill": tables.detail_backfill(spark, data_dir)})


def extract_rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = tables.listing_pages(spark, data_dir)
    records = crawl.with_usable_detail(crawl.listed_films(landing.listing_entries(listing)),
                                       _parsed_details(spark, data_dir))
    return crawl.extract_rows_per_year(listing, records)


def crawl_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.crawl_loss_report(tables.listing_pages(spark, data_dir),
                                   _parsed_details(spark, data_dir))


def refresh_loss_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages, lookups, bodies and rows every stage up to Silver loses, and why."""
    return losses.refresh_loss_totals(tables.listing_pages(spark, data_dir),
                                      tables.detail_responses(spark, data_dir),
                                      tables.film_extracts(spark, data_dir))


# --- audits ----------------------------------------------------------------------

def _bronze_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_plan.bronze_with_lineage(tables.film_extracts(spark, data_dir), AS_OF)


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_plan.film_copies(_bronze_lineage(spark, data_dir))


def _detail_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.detail_as_silver(
        landing.latest_detail_per_film(_parsed_details(spark, data_dir)))


def extract_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.extract_file_inventory(tables.film_extracts(spark, data_dir))


def bronze_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.bronze_cast_failures(tables.film_extracts(spark, data_dir))


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows cleaning drops in a quarantine table beside Silver and return them."""
    out = work_dir(spark, data_dir, "silver_rejected_rows")
    audits.silver_rejected_rows(_bronze_lineage(spark, data_dir)) \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def film_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.film_copy_conflicts(_copies(spark, data_dir))


def unknown_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unknown_category_values(
        silver_of(spark, data_dir), tables.genre_list(spark, data_dir),
        tables.country_list(spark, data_dir), tables.language_list(spark, data_dir))


def same_title_different_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.same_title_different_ids(silver_of(spark, data_dir))


def film_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the dated version history of each film."""
    out = work_dir(spark, data_dir, "film_value_history")
    audits.film_value_history(_copies(spark, data_dir)) \
        .write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def extract_detail_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.extract_detail_drift(silver_of(spark, data_dir),
                                       _detail_silver(spark, data_dir))


def catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = landing.latest_detail_per_film(_parsed_details(spark, data_dir))
    return audits.catalog_churn(silver_of(spark, data_dir), latest,
                                audits.detail_as_silver(latest))


def silver_upsert_from_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Silver, merge the newest valid detail records into it, return the result."""
    table = f"{work_dir(spark, data_dir, 'silver_upsert_from_details')}/silver"
    base = silver_plan.silver_films_with_time(tables.film_extracts(spark, data_dir), AS_OF)
    merge.write_base(spark, table, base)
    path = merge.merge_into_silver(spark, table, _detail_silver(spark, data_dir))
    return spark.read.parquet(path).select(*SILVER_COLUMNS)


def remove_deleted_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete films that the API no longer knows from stored Silver, and return all deleted so far.

    The table is built once for a set of extract files.  Later runs delete from it what has
    gone since, and nothing twice.
    """
    extracts = tables.film_extracts(spark, data_dir)
    out = f"{work_dir(spark, data_dir, 'remove_deleted_films')}/{refresh.input_fingerprint(extracts, AS_OF)}"
    if merge.current_version(spark, f"{out}/silver") is None:
        merge.write_base(spark, f"{out}/silver", silver_plan.silver_films_with_time(extracts, AS_OF))
    return removals.remove_deleted(spark, f"{out}/silver", f"{out}/deleted", tables.detail_responses(spark, data_dir))


# --- estimates and graphs -----------------------------------------------------------

SAMPLE_FRACTION = 0.1


def approx_distinct_films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_films_per_year(_bronze_lineage(spark, data_dir))


def approx_budget_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_budget_quantiles_by_genre(silver_of(spark, data_dir))


def approx_frequent_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_frequent_countries(silver_of(spark, data_dir))


def sampled_profit_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue budget, revenue and return estimated from a 10% sample of films."""
    sample = estimates.sample_films(tables.film_extracts(spark, data_dir), SAMPLE_FRACTION)
    return estimates.sampled_profit_estimate(silver_plan.silver_films(sample, AS_OF),
                                             SAMPLE_FRACTION)


def _country_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's country list, checkpointed once for the iterative graph jobs."""
    ensure_checkpointing(spark)
    return silver_of(spark, data_dir).select("production_countries").checkpoint()


def coproduction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.coproduction_components(_country_lists(spark, data_dir))


def coproduction_country_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.coproduction_country_rank(_country_lists(spark, data_dir))


# --- models and similarity --------------------------------------------------------------

def revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.revenue_regression(stored_silver(spark, data_dir))


def genre_tagger_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested genres, from overview words, for films whose genre list is empty."""
    return models.genre_tags_for_untagged(stored_silver(spark, data_dir))


def film_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_clusters(stored_silver(spark, data_dir))


def overview_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_pairs(silver_of(spark, data_dir))


# --- the refresh run ----------------------------------------------------------------------

def catalog_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Bronze, Silver and the seven reports; return rows stored per output."""
    out = work_dir(spark, data_dir, "catalog_refresh_run")
    stored = refresh.refresh_catalog(spark, tables.film_extracts(spark, data_dir), AS_OF, out)
    return stored


def detail_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How detail lookups whose first request failed turned out, per crawl."""
    return landing.detail_retry_outcomes(tables.detail_responses(spark, data_dir))


def crawl_to_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """From landed API responses to the contents of the seven reports, in one run."""
    return reports_run.run_to_reports(spark, tables.listing_pages(spark, data_dir),
                                      _parsed_details(spark, data_dir), AS_OF,
                                      _crawl_dir(spark, data_dir, "crawl_to_reports_run"))
