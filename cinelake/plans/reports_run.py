"""The project's whole run: landed API responses to the contents of the seven reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import strict_date
from cinelake.operators.dedup import latest_per_key
from cinelake.plans.audits import detail_as_silver
from cinelake.plans.crawl import extracted_places, read_crawl_extract, write_crawl_extract
from cinelake.plans.landing import crawl_details
from cinelake.plans.refresh import REPORTS
from cinelake.schemas import SILVER_COLUMNS

#: The label and value columns of each report.
CONTENTS = {
    "top_countries_by_count": ("country", "count"),
    "top_films_by_budget": ("title", "budget"),
    "top_films_by_revenue": ("title", "revenue"),
    "releases_by_month": ("month_name", "count"),
    "top_genre_share": ("genre", "share_pct"),
    "genre_count_by_year": ("year", "count"),
    "country_profitability": ("country", "profit_percentage"),
}


def crawled_silver(places: DataFrame, parsed_details: DataFrame, as_of: str) -> DataFrame:
    """Silver rows of the films a crawl extract holds, each from its newest valid detail.

    ``places`` are the extract's places in the listing, with ``crawl_id`` and ``film_id``.
    """
    films = places.select("crawl_id", "film_id").distinct()
    used = crawl_details(parsed_details).join(films, ["crawl_id", "film_id"], "left_semi")
    valid = used.filter(F.col("id").isNotNull() & F.col("title").isNotNull()
                        & strict_date("release_date").isNotNull())
    newest = latest_per_key(valid, ["id"], ["fetched_at", "request_id"])
    return detail_as_silver(newest).withColumn("sample_date", F.lit(as_of)).select(SILVER_COLUMNS)


def report_contents(name: str, report: DataFrame) -> DataFrame:
    """A report's rows as label and value, numbered in the report's order."""
    label, value = CONTENTS[name]
    rows = report.select(F.col(label).cast("string").alias("label"),
                         F.col(value).cast("double").alias("value"),
                         F.monotonically_increasing_id().alias("_at"))
    # A report has a few rows: ten films, twelve months, one for each year.
    position = F.row_number().over(Window.orderBy("_at"))
    return rows.select(F.lit(name).alias("report"), position.alias("position"), "label", "value")


def run_to_reports(spark: SparkSession, listing: DataFrame, parsed_details: DataFrame,
                   as_of: str, out_dir: str) -> DataFrame:
    """Write the per-year extracts, Bronze, Silver and the reports; return the reports' rows.

    A rerun replaces every output; extract files already written from the same responses stay,
    so ``out_dir`` must change with the responses.
    """
    write_crawl_extract(spark, listing, parsed_details, f"{out_dir}/extract")
    read_crawl_extract(spark, f"{out_dir}/extract").withColumn("sample_date", F.lit(as_of)) \
        .write.mode("overwrite").parquet(f"{out_dir}/bronze")
    crawled_silver(extracted_places(listing, parsed_details), parsed_details, as_of) \
        .write.mode("overwrite").parquet(f"{out_dir}/silver")
    silver = spark.read.parquet(f"{out_dir}/silver")
    for name, report in REPORTS.items():
        report_contents(name, report(silver)).write.mode("overwrite") \
            .parquet(f"{out_dir}/reports/{name}")
    stored = [spark.read.parquet(f"{out_dir}/reports/{name}") for name in REPORTS]
    return reduce(DataFrame.unionByName, stored)
