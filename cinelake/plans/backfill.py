"""Films that crawls lost to failed lookups, completed from a later backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.dedup import latest_per_key
from cinelake.plans.crawl import (
    EXTRACT_KEY,
    FILM_YEAR,
    listed_films,
    with_usable_detail,
    write_extract_files,
)
from cinelake.plans.landing import listing_entries, parse_detail_bodies
from cinelake.schemas import DETAIL_RECORD_COLUMNS


def lost_occurrences(listing: DataFrame, parsed_details: DataFrame) -> DataFrame:
    """Listed occurrences of films for which their own crawl got no usable detail."""
    return with_usable_detail(listed_films(listing_entries(listing)), parsed_details, "left_anti")


def newest_backfill(backfill: DataFrame) -> DataFrame:
    """The newest usable backfill record of each film asked for, with its request."""
    # A backfill belongs to no crawl.
    parsed = parse_detail_bodies(backfill.withColumn("crawl_id", F.lit(None).cast("bigint")))
    return latest_per_key(parsed, ["film_id"], ["fetched_at", "request_id"])


def backfilled_occurrences(lost: DataFrame, backfill: DataFrame) -> DataFrame:
    """Lost occurrences with their film's backfill record; those without one are left out."""
    films = lost.select(*FILM_YEAR).distinct().join(
        newest_backfill(backfill).select("film_id", *DETAIL_RECORD_COLUMNS), "film_id")
    return lost.join(films, FILM_YEAR).select(*EXTRACT_KEY, *DETAIL_RECORD_COLUMNS)


def write_backfill(spark: SparkSession, lost: DataFrame, backfill: DataFrame,
                   extract_dir: str) -> DataFrame:
    """Add the backfilled rows to a stored crawl extract and return them.

    They form files of their own beside the crawl's, ``backfill/movies_data_<year>.csv`` in
    the folder of each crawl, so a rerun replaces them and leaves the crawl's files alone.
    ``still_lost`` lists the films that remain without details.
    """
    backfilled_occurrences(lost, backfill).write.mode("overwrite") \
        .parquet(f"{extract_dir}/backfill_records")
    rows = spark.read.parquet(f"{extract_dir}/backfill_records")
    write_extract_files(rows, f"{extract_dir}/files", "backfill/")
    (lost.join(rows.select(EXTRACT_KEY), EXTRACT_KEY, "left_anti")
     .select("crawl_id", "film_id").distinct()
     .write.mode("overwrite").parquet(f"{extract_dir}/still_lost"))
    return rows
