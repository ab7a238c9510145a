"""The crawl extract: landed responses to the capped per-year records a crawl writes.

For each crawl, the films its listing walk returned are paired with the
crawl's detail record for them (films without one are dropped), ordered
newest fetch year first, then by page and place on the page, and cut at a
record cap.  The cap is applied without funnelling a crawl through one task:
records are counted per crawl and year (a tiny table), whole years are kept
while the running total stays under the cap, and only the one boundary year
is ranked row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import extract_fetch_year, parse_flag, parse_list_text
from cinelake.plans.bronze import typed_cells
from cinelake.plans.landing import listing_entries, walked_pages
from cinelake.schemas import DETAIL_RECORD_COLUMNS, EXTRACT_COLUMNS, FLAG_COLUMNS, LIST_COLUMNS
from cinelake.session import ensure_checkpointing
from cinelake.sources.files import staged_csv_by, write_csv_by
from cinelake.sources.paths import complete_dirs, path_exists

FIRST_YEAR, LAST_YEAR = 1970, 2024
RECORD_CAP = 106_632

EXTRACT_KEY = ["crawl_id", "fetch_year", "page", "pos"]
FILM_YEAR = ["crawl_id", "film_id", "fetch_year"]
RESPONSE = ["crawl_id", "film_id", "request_id"]


def listed_films(entries: DataFrame, first_year: int = FIRST_YEAR,
                 last_year: int = LAST_YEAR) -> DataFrame:
    """Every listed occurrence in the year range: its place and its film."""
    return entries.filter(F.col("fetch_year").between(first_year, last_year)) \
        .select(*EXTRACT_KEY, F.col("id").alias("film_id"))


def with_usable_detail(listed: DataFrame, parsed_details: DataFrame,
                       how: str = "left_semi") -> DataFrame:
    """Listed occurrences whose crawl has a detail for the film (``left_anti``: has none).

    A film pinned to every page fills a large share of the listing.  It is looked up once
    for each crawl and year, and its occurrences are then matched year by year.
    """
    have = parsed_details.select("crawl_id", "film_id")
    found = listed.select(*FILM_YEAR).distinct().join(have, ["crawl_id", "film_id"], how)
    return listed.join(found, FILM_YEAR, "left_semi")


def used_responses(parsed_details: DataFrame) -> DataFrame:
    """The response each crawl uses for a film, its newest, by number alone."""
    return (parsed_details.groupBy("crawl_id", "film_id")
            .agg(F.max(F.struct("fetched_at", "request_id")).alias("_newest"))
            .select(*RESPONSE[:2], "_newest.request_id"))


def with_details(listed: DataFrame, parsed_details: DataFrame, used: DataFrame) -> DataFrame:
    """Each listed occurrence with the detail record its crawl uses for the film.

    ``used`` is the result of :func:`used_responses`.  The places of a film in one year travel
    to its record as one row, so that records are shuffled once and a pinned film is a row for
    each year.
    """
    places = (listed.groupBy(FILM_YEAR).agg(F.collect_list(F.struct("page", "pos")).alias("_places"))
              .join(used, ["crawl_id", "film_id"]))
    # Joins and de-duplication share their keys; repeated deliveries are equal.
    records = (parsed_details.select(*RESPONSE, *DETAIL_RECORD_COLUMNS)
               .join(used, RESPONSE, "left_semi").dropDuplicates(RESPONSE))
    return (records.join(places, RESPONSE)
            .select("crawl_id", "fetch_year", F.explode("_places").alias("_at"), *DETAIL_RECORD_COLUMNS)
            .select("crawl_id", "fetch_year", "_at.page", "_at.pos", *DETAIL_RECORD_COLUMNS))


def year_allowance(records: DataFrame, cap: int,
                   already_written: DataFrame | None = None) -> DataFrame:
    """Per crawl and fetch year: rows before it (newer years) and how many it may keep.

    ``already_written`` (crawl_id, rows) counts records stored by an earlier,
    interrupted run; they are charged against the cap first.
    """
    per_year = records.groupBy("crawl_id", "fetch_year").agg(F.count(F.lit(1)).alias("n"))
    newest_first = (Window.partitionBy("crawl_id").orderBy(F.col("fetch_year").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("n").over(newest_first), F.lit(0))
    out = per_year.withColumn("before", before)
    if already_written is not None:
        out = (out.join(already_written.withColumnRenamed("rows", "_done"), "crawl_id", "left")
               .withColumn("before", F.col("before") + F.coalesce("_done", F.lit(0)))
               .drop("_done"))
    return out.withColumn("allowed", F.greatest(F.lit(0), F.least("n", F.lit(cap) - F.col("before"))))


def apply_cap(records: DataFrame, allowance: DataFrame) -> DataFrame:
    """Keep as many records of each crawl and year as :func:`year_allowance` grants, by page and pos.

    ``records`` are places in the listing; their details are joined after the cut.  Years
    wholly inside the cap pass through as they are, with no further shuffle; only the rows of
    the one boundary year of a crawl are ranked, inside their own crawl-year partition.
    """
    tagged = records.join(allowance.select("crawl_id", "fetch_year", "n", "allowed"), ["crawl_id", "fetch_year"], "inner")
    cols = records.columns
    whole = tagged.filter(F.col("allowed") == F.col("n")).select(*cols)
    boundary = tagged.filter((F.col("allowed") > 0) & (F.col("allowed") < F.col("n")))
    in_year = Window.partitionBy("crawl_id", "fetch_year").orderBy("page", "pos")
    cut = (boundary.withColumn("_rank", F.row_number().over(in_year))
           .filter(F.col("_rank") <= F.col("allowed")).select(*cols))
    return whole.unionByName(cut)


def extracted_places(listing: DataFrame, parsed_details: DataFrame, cap: int = RECORD_CAP,
                     first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The places in the listing whose records the capped extract of each crawl holds."""
    listed = listed_films(listing_entries(listing), first_year, last_year)
    records = with_usable_detail(listed, parsed_details)
    return apply_cap(records, year_allowance(records, cap))


def crawl_extract(listing: DataFrame, parsed_details: DataFrame, cap: int = RECORD_CAP,
                  first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The capped extract records of every crawl."""
    kept = extracted_places(listing, parsed_details, cap, first_year, last_year)
    return with_details(kept, parsed_details, used_responses(parsed_details))


def extract_rows_per_year(listing: DataFrame, records: DataFrame, cap: int = RECORD_CAP,
                          first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Records written per crawl and fetch year, for every year the crawl walks.

    ``records`` are the places in the listing that have a detail, before the cap
    (:func:`with_usable_detail`).
    The rows the cap keeps in a year are its allowance, so the report comes
    from the per-year counts alone and the capped rows are never built.
    Years are walked newest first, and the walk ends with the year in which
    the cap is reached; a walked year with no records reports 0.
    """
    crawls = listing.select("crawl_id").distinct()
    years = crawls.select("crawl_id", F.explode(F.sequence(F.lit(last_year),
                                                           F.lit(first_year), F.lit(-1)))
                          .alias("fetch_year"))
    counts = year_allowance(records, cap).select("crawl_id", "fetch_year",
                                                 F.col("allowed").alias("records"))
    walked = years.join(counts, ["crawl_id", "fetch_year"], "left") \
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    newest_first = Window.partitionBy("crawl_id").orderBy(F.col("fetch_year").desc())
    before = F.coalesce(F.sum("records").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (walked.withColumn("_before", before)
            .filter(F.col("_before") < cap)
            .select("crawl_id", "fetch_year", "records"))


def crawl_loss_report(listing: DataFrame, parsed_details: DataFrame) -> DataFrame:
    """Per crawl and fetch year: pages taken and lost, listed films and failed lookups."""
    ensure_checkpointing(listing.sparkSession)
    # A few numbers for each page, needed twice.
    walk = walked_pages(listing).checkpoint()
    return loss_counts(walk, listing_entries(listing, walk).withColumnRenamed("id", "film_id"), parsed_details)


def loss_counts(walk: DataFrame, listed: DataFrame, parsed_details: DataFrame) -> DataFrame:
    """The loss report of a listing walk, the films it listed, and the usable details."""
    page_counts = walk.groupBy("crawl_id", "fetch_year").agg(
        F.count_if("taken").alias("pages_taken"),
        F.count_if(~F.col("taken")).alias("pages_lost"))
    # Occurrences are counted first, so a pinned film is one row for each crawl and year.
    films = listed.groupBy(FILM_YEAR).agg(F.count(F.lit(1)).alias("n"))
    # Only whether a usable detail exists matters here, not which one.
    have = parsed_details.select("crawl_id", "film_id").distinct() \
        .withColumn("_found", F.lit(True))
    listed = (films.join(have, ["crawl_id", "film_id"], "left")
              .groupBy("crawl_id", "fetch_year")
              .agg(F.sum("n").alias("listed"),
                   F.sum(F.when(F.col("_found").isNull(), F.col("n"))).alias("details_missing")))
    return (page_counts.join(listed, ["crawl_id", "fetch_year"], "left")
            .select("crawl_id", "fetch_year", "pages_taken", "pages_lost",
                    F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
                    F.coalesce("details_missing", F.lit(0)).cast("bigint")
                    .alias("details_missing"))
            .withColumn("extracted", F.col("listed") - F.col("details_missing")))


# --- writing the extract files, with restart ----------------------------------

@dataclass
class ExtractRun:
    """What one (possibly resumed) extract run wrote, and what the crawl lost."""

    years_written: list[tuple[int, int]]
    rows_written: int
    pages_lost: int = 0
    details_missing: int = 0


MANIFEST_SCHEMA = "crawl_id bigint, fetch_year int, rows bigint"


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The crawl-years an extract folder holds fully written, with their rows."""
    path = f"{out_dir}/_manifest"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path) \
        .dropDuplicates(["crawl_id", "fetch_year"])


def write_extract_files(records: DataFrame, folder: str, subfolder: str = "") -> None:
    """Write extract records as the files a crawl leaves, one for each crawl and fetch year.

    They are named ``crawl=<crawl_id>/<subfolder>movies_data_<fetch_year>.csv`` and hold the
    sixteen columns of an extract, so that the extract loader reads them back whole.
    """
    write_csv_by(*_extract_files(records, folder, subfolder))


def _extract_files(records: DataFrame, folder: str, subfolder: str = "") -> tuple[DataFrame, str, Column, list[str]]:
    name = F.format_string(f"crawl=%d/{subfolder}movies_data_%d.csv", "crawl_id", "fetch_year")
    return records.select(*EXTRACT_KEY, *EXTRACT_COLUMNS), folder, name, EXTRACT_KEY


def write_crawl_extract(spark: SparkSession, listing: DataFrame, parsed_details: DataFrame,
                        out_dir: str, cap: int = RECORD_CAP, first_year: int = FIRST_YEAR,
                        last_year: int = LAST_YEAR, years_per_batch: int = 0,
                        stop_after_batches: int | None = None) -> ExtractRun:
    """Write one headered CSV per crawl and fetch year, resuming an interrupted run.

    ``files`` below ``out_dir`` holds the extract files (:func:`write_extract_files`),
    ``records`` the same records with their places in the listing, and ``losses`` what the
    crawl lost in each year.  The manifest (``_manifest``) lists the crawl-years already fully
    written and their row counts.  A run skips those, charges their rows against the cap, and
    writes the remaining years newest first in batches of ``years_per_batch`` years (0: all at
    once).  Each batch replaces exactly the crawl-years it writes, so a year left half-written
    by a stop is rewritten whole; the batch enters the manifest only after its files are in
    place.  ``stop_after_batches`` ends the run early, as an interruption would.
    """
    done = read_manifest(spark, out_dir)
    # A few numbers for each response and page decide what is written; they are needed several times.
    used = used_responses(parsed_details).persist(StorageLevel.DISK_ONLY)
    walk = walked_pages(listing).persist(StorageLevel.DISK_ONLY)
    listed = listed_films(listing_entries(listing, walk), first_year, last_year).persist(StorageLevel.DISK_ONLY)
    try:
        loss_counts(walk.filter(F.col("fetch_year").between(first_year, last_year)), listed, used) \
            .write.mode("overwrite").parquet(f"{out_dir}/losses")
        lost = read_losses(spark, out_dir).agg(F.sum("pages_lost"), F.sum("details_missing")).first()
        pending = with_usable_detail(listed, used).join(
            done.select("crawl_id", "fetch_year"), ["crawl_id", "fetch_year"], "left_anti")
        already = done.groupBy("crawl_id").agg(F.sum("rows").alias("rows"))
        # One row per pending crawl-year: bounded by crawls x years.
        plan = (year_allowance(pending, cap, already).filter("allowed > 0")
                .select("crawl_id", "fetch_year", "allowed", "n")
                .orderBy(F.col("fetch_year").desc(), "crawl_id").collect())
        step = years_per_batch or len(plan) or 1
        batches = [plan[at:at + step] for at in range(0, len(plan), step)][:stop_after_batches]
        tags = [f"{batch[0].crawl_id}_{batch[0].fetch_year}_{len(batch)}" for batch in batches]
        schema = "crawl_id bigint, fetch_year int, allowed bigint, n bigint"
        if batches:
            # The records of all batches are joined in one pass over the responses.
            years = spark.createDataFrame([(*y, tag) for tag, batch in zip(tags, batches) for y in batch],
                                          f"{schema}, batch string")
            (with_details(apply_cap(pending, years), parsed_details, used)
             .join(F.broadcast(years.select("crawl_id", "fetch_year", "batch")), ["crawl_id", "fetch_year"])
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(f"{out_dir}/records"))
            # So are their files written; a batch is done when its own are in place.
            records = spark.read.parquet(*(f"{out_dir}/records/batch={tag}" for tag in tags))
            with staged_csv_by(*_extract_files(records, f"{out_dir}/files")) as (_, place):
                for batch, tag in zip(batches, tags):
                    place(f"crawl={y.crawl_id}/movies_data_{y.fetch_year}.csv" for y in batch)
                    spark.createDataFrame(batch, schema) \
                        .select("crawl_id", "fetch_year", F.col("allowed").alias("rows")).coalesce(1) \
                        .write.mode("overwrite").parquet(f"{out_dir}/_manifest/batch={tag}")
        wrote = [y for batch in batches for y in batch]
        return ExtractRun([(y.crawl_id, y.fetch_year) for y in wrote], sum(y.allowed for y in wrote),
                          int(lost[0] or 0), int(lost[1] or 0))
    finally:
        for held in (listed, walk, used):
            held.unpersist()


def read_losses(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the crawls of an extract folder lost: :func:`crawl_loss_report` as stored."""
    return spark.read.parquet(f"{out_dir}/losses")


EXTRACT_SCHEMA = (
    "page int, pos int, adult boolean, budget bigint, genres array<string>, id bigint, "
    "overview string, popularity float, production_countries array<string>, "
    "release_date string, revenue bigint, runtime bigint, spoken_languages array<string>, "
    "status string, title string, video boolean, vote_average float, vote_count bigint, "
    "crawl_id bigint, fetch_year int"
)


def read_crawl_extract(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records of a folder's per-year extract files, with their places in the listing.

    Batches that the manifest does not hold were not finished, and are passed over.
    """
    batches = complete_dirs(spark, f"{out_dir}/_manifest", "batch=")
    rows = (spark.read.schema(EXTRACT_SCHEMA).parquet(*(f"{out_dir}/records/{b}" for b in batches))
            if batches else spark.createDataFrame([], EXTRACT_SCHEMA))
    return rows.select(*EXTRACT_KEY, *DETAIL_RECORD_COLUMNS)


def reloaded_records(rows: DataFrame) -> DataFrame:
    """Loaded rows of :func:`write_extract_files`, typed as they were before writing.

    An empty cell is NULL, so empty text comes back as NULL; all else is unchanged.
    """
    typed = {c: F.col(c) for c in EXTRACT_COLUMNS}
    typed |= {c: parse_list_text(c) for c in LIST_COLUMNS} | {c: parse_flag(c) for c in FLAG_COLUMNS}
    crawl = F.regexp_extract("file_name", r"crawl=([0-9]+)/", 1).cast("bigint")
    return (rows.select("file_name", *typed_cells(rows))
            .select(crawl.alias("crawl_id"), extract_fetch_year("file_name").alias("fetch_year"),
                    *(c.alias(n) for n, c in typed.items())))
