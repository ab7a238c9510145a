"""What each stage from crawl to Silver loses, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.columns import is_json_object
from cinelake.plans.audits import REJECTION_REASONS, rejection_reason
from cinelake.plans.bronze import bronze_with_lineage, is_extract_file
from cinelake.plans.crawl import crawl_loss_report
from cinelake.plans.landing import parse_detail_bodies


def _totals(rows: DataFrame, stage: str, lost: dict[str, Column]) -> DataFrame:
    """One row per reason: its aggregate over ``rows``, 0 when there are none."""
    one = rows.agg(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(r) for r, c in lost.items()))
    return one.select(F.lit(stage).alias("stage"), F.explode(F.array(*(
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("lost")) for r in lost))).alias("e")) \
        .select("stage", "e.*")


def refresh_loss_totals(listing: DataFrame, details: DataFrame, extracts: DataFrame) -> DataFrame:
    """Pages, lookups, response bodies and rows lost, by stage and reason.

    Requests delivered twice count once.  The rows that Bronze and Silver lose and the
    rows of Silver add up to the landed extract rows.
    """
    crawl = crawl_loss_report(listing, parse_detail_bodies(details)).agg(
        F.sum("pages_lost").alias("pages"), F.sum("details_missing").alias("lookups"))
    ok = F.col("http_status") == 200
    requests = details.select("request_id", "http_status", (ok & ~is_json_object("body")).alias("bad")) \
        .dropDuplicates(["request_id"])
    reason = F.col("reason")
    # The load date changes no count.
    checked = bronze_with_lineage(extracts, "").select("id", rejection_reason().alias("reason"))
    silver = {r: F.count_if(reason == r) for r in REJECTION_REASONS}
    silver["other_copy"] = (F.count_if(reason.isNull())
                            - F.count_distinct(F.when(reason.isNull(), F.col("id"))))
    parts = crawl.select(F.explode(F.array(
        F.struct(F.lit("listing").alias("stage"), F.lit("page_lost").alias("reason"),
                 F.coalesce("pages", F.lit(0)).cast("bigint").alias("lost")),
        F.struct(F.lit("detail").alias("stage"), F.lit("lookup_missing").alias("reason"),
                 F.coalesce("lookups", F.lit(0)).cast("bigint").alias("lost")))).alias("e")).select("e.*")
    return (parts
            .unionByName(_totals(requests, "detail", {
                "bad_status": F.count_if(~ok), "bad_body": F.count_if(F.col("bad"))}))
            .unionByName(_totals(extracts, "bronze", {
                "file_skipped": F.count_if(~is_extract_file("file_name"))}))
            .unionByName(_totals(checked, "silver", silver)))
