"""One film catalogue from every source: extract files of all kinds, and the crawls' own records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.dedup import latest_per_key
from cinelake.plans.audits import detail_as_silver
from cinelake.plans.backfill import lost_occurrences, newest_backfill
from cinelake.plans.bronze import bronze_with_lineage
from cinelake.plans.crawl import extracted_places
from cinelake.plans.landing import TEXT_FIELDS, crawl_details
from cinelake.plans.silver import film_copies, with_derived
from cinelake.schemas import SILVER_COLUMNS

#: What decides between the copies of a film: when it was current, then where it comes from.
NEWEST = ["valid_at", "source", "file_name", "record"]


def crawled_details(listing: DataFrame, parsed_details: DataFrame, backfill: DataFrame) -> DataFrame:
    """The detail records behind the crawls' extracts, and the backfilled ones of lost films.

    A film listed many times has one row for each crawl that has a record of it.
    """
    kept = extracted_places(listing, parsed_details).select("crawl_id", "film_id").distinct()
    used = crawl_details(parsed_details).join(kept, ["crawl_id", "film_id"], "left_semi")
    lost = lost_occurrences(listing, parsed_details).select("film_id").distinct()
    return used.unionByName(newest_backfill(backfill).join(lost, "film_id", "left_semi"))


def catalogue(files: dict[str, DataFrame], details: DataFrame, as_of: str) -> DataFrame:
    """One valid, cleaned row per film: its newest copy in any source, with the source's name.

    ``files`` maps a source's name to extract rows, dated by the time of their file.
    ``details`` are detail records, dated by their fetch; they form the source ``crawl``, and
    their empty texts count as NULL, as in files.
    """
    shared = [c for c in SILVER_COLUMNS if c not in ("month_name", "year", "profit_percentage", "sample_date")]
    copies = [film_copies(bronze_with_lineage(rows, as_of)).select(
        *shared, F.col("file_time").alias("valid_at"), F.lit(source).alias("source"), "file_name",
        F.col("line_no").cast("bigint").alias("record")) for source, rows in files.items()]
    known = details.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in TEXT_FIELDS})
    copies.append(detail_as_silver(known, "request_id").select(
        *shared, "valid_at", F.lit("crawl").alias("source"), F.lit("").alias("file_name"),
        F.col("request_id").alias("record")))
    newest = latest_per_key(reduce(DataFrame.unionByName, copies), ["id"], NEWEST)
    return with_derived(newest.withColumn("sample_date", F.lit(as_of))).select(*SILVER_COLUMNS, "source")
