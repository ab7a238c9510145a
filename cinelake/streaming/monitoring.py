"""Streaming monitors: request status per fetch hour, and listing progress.

* :func:`run_status_windows` counts distinct detail requests per tumbling
  UTC hour of fetch time and response status.  Rows that land more than
  ``late_after`` after their fetch are late: they are not counted in the
  window's requests but stored in a late table and reported per window, so
  nothing is dropped silently.  The on-time count is a watermarked
  append-mode aggregation: each window is emitted once, when no on-time row
  can still arrive.  Windows still open when the stream stops are read back
  from its state store, so the report covers the whole stream.
* :func:`run_listing_progress` keeps one fact row per landed listing page
  (without its body); the progress report is derived from those facts with
  the same walk rules as the batch listing flattener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import is_json_object
from cinelake.operators.dedup import first_per_key
from cinelake.schemas import DETAIL_RESPONSE_SCHEMA, LISTING_BODY_SCHEMA, LISTING_PAGE_SCHEMA
from cinelake.sources.paths import path_exists
from cinelake.streaming.common import file_stream, read_batches, run_available, write_batch

WINDOW_SCHEMA = "window_start timestamp, http_status int, requests bigint"
LATE_SCHEMA = "request_id bigint, http_status int, fetched_at timestamp, landed_at timestamp"


def _lag_seconds() -> F.Column:
    return (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1_000_000


def run_status_windows(spark: SparkSession, landing: str, out_dir: str,
                       late_after_hours: int = 24, window: str = "1 hour",
                       max_files_per_trigger: int | None = None) -> None:
    """Count on-time detail requests per fetch hour and status; store late rows apart.

    The on-time count is an append-mode aggregation watermarked
    ``late_after_hours`` on fetch time: a window is emitted exactly once, when
    no on-time row can still reach it, and its state is then dropped.  Late
    rows go to their own table, so nothing is dropped silently.
    """
    raw = file_stream(spark, landing, DETAIL_RESPONSE_SCHEMA, max_files_per_trigger) \
        .select("request_id", "http_status", "fetched_at", "landed_at")
    late_limit = late_after_hours * 3600
    on_time = (raw.filter(_lag_seconds() <= late_limit)
               .withWatermark("fetched_at", f"{late_after_hours} hours")
               .dropDuplicates(["request_id", "fetched_at"])
               .groupBy(F.window("fetched_at", window).alias("w"), "http_status")
               .agg(F.count(F.lit(1)).alias("requests"))
               .select(F.col("w.start").alias("window_start"), "http_status", "requests"))

    def handle_closed(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/windows", batch_id)

    run_available(on_time, f"{out_dir}/_checkpoint_windows", handle_closed)

    late = (raw.filter(_lag_seconds() > late_limit)
            .withWatermark("landed_at", "1 hour")
            .dropDuplicates(["request_id", "landed_at"]))

    def handle_late(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/late", batch_id)

    run_available(late, f"{out_dir}/_checkpoint_late", handle_late)


def open_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Windows still open in the stopped stream's state (not yet emitted)."""
    checkpoint = f"{out_dir}/_checkpoint_windows"
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], WINDOW_SCHEMA)
    ops = (spark.read.format("state-metadata").load(checkpoint)
           .filter(F.col("operatorName") == "stateStoreSave").select("operatorId").collect())
    if not ops:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    state = (spark.read.format("statestore").option("operatorId", ops[0][0])
             .load(checkpoint))
    # Grouping keys are stored in order (the window struct, then the status);
    # the value holds the running count as the aggregate's buffer.
    window_field, status_field = state.schema["key"].dataType.fieldNames()[:2]
    count_field = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key").getField(window_field)["start"].alias("window_start"),
                        F.col("key").getField(status_field).alias("http_status"),
                        F.col("value").getField(count_field).cast("bigint").alias("requests"))


def read_status_windows(spark: SparkSession, out_dir: str, window: str = "1 hour") -> DataFrame:
    """Per window and status: on-time requests (emitted or still open) and late rows."""
    counts = (read_batches(spark, f"{out_dir}/windows", WINDOW_SCHEMA)
              .unionByName(open_windows(spark, out_dir)))
    late = (read_batches(spark, f"{out_dir}/late", LATE_SCHEMA)
            .dropDuplicates(["request_id"])
            .groupBy(F.window("fetched_at", window).start.alias("window_start"), "http_status")
            .agg(F.count(F.lit(1)).alias("late")))
    return (counts.join(late, ["window_start", "http_status"], "full_outer")
            .select("window_start", "http_status",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late")))


FACT_SCHEMA = ("crawl_id bigint, fetch_year int, page int, request_id bigint, "
               "fetched_at timestamp, http_status int, good boolean, total_pages bigint")


def run_listing_progress(spark: SparkSession, landing: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Record one fact per landed listing page request; resumable."""
    raw = file_stream(spark, landing, LISTING_PAGE_SCHEMA, max_files_per_trigger)
    good = (F.col("http_status") == 200) & is_json_object("body")
    facts = raw.select("crawl_id", "fetch_year", "page", "request_id", "fetched_at",
                       "http_status", good.alias("good"),
                       F.when(good, F.from_json("body", LISTING_BODY_SCHEMA)["total_pages"])
                       .alias("total_pages"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/facts", batch_id)

    run_available(facts, f"{out_dir}/_checkpoint", handle)


def listing_progress(facts: DataFrame) -> DataFrame:
    """Per crawl and year: pages landed and ok, total pages, pages taken, completeness."""
    facts = facts.dropDuplicates(["request_id"])
    per_year = facts.groupBy("crawl_id", "fetch_year").agg(
        F.countDistinct("page").alias("pages_landed"),
        F.countDistinct(F.when(F.col("http_status") == 200, F.col("page"))).alias("pages_ok"),
        F.max(F.when(F.col("http_status") == 200, F.col("total_pages")))
        .cast("int").alias("total_pages"))
    chosen = first_per_key(facts.select("crawl_id", "fetch_year", "page", "fetched_at",
                                        "request_id", "good", "total_pages"),
                           ["crawl_id", "fetch_year", "page"], ["fetched_at", "request_id"])
    year = Window.partitionBy("crawl_id", "fetch_year")
    gap = F.col("page") != F.row_number().over(year.orderBy("page"))
    walked = chosen.withColumn("_fail", ~F.col("good") | gap) \
        .withColumn("_end", F.col("good")
                    & (F.col("page") >= F.coalesce(F.col("total_pages"), F.lit(0))))
    walked = walked.withColumn("_first_fail", F.min(F.when(F.col("_fail"), F.col("page"))).over(year)) \
        .withColumn("_first_end", F.min(F.when(F.col("_end"), F.col("page"))).over(year))
    taken = walked.filter((F.col("_first_fail").isNull() | (F.col("page") < F.col("_first_fail")))
                          & (F.col("_first_end").isNull()
                             | (F.col("page") <= F.col("_first_end"))))
    last = (taken.groupBy("crawl_id", "fetch_year")
            .agg(F.count(F.lit(1)).alias("pages_taken"),
                 F.max_by(F.struct("page", "total_pages"), "page").alias("_last")))
    complete = (F.col("_last.total_pages").isNotNull()
                & (F.col("_last.page") >= F.col("_last.total_pages")))
    return (per_year.join(last, ["crawl_id", "fetch_year"], "left")
            .select("crawl_id", "fetch_year", "pages_landed", "pages_ok", "total_pages",
                    F.coalesce("pages_taken", F.lit(0)).cast("bigint").alias("pages_taken"),
                    F.coalesce(complete, F.lit(False)).alias("complete")))


def read_listing_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    return listing_progress(read_batches(spark, f"{out_dir}/facts", FACT_SCHEMA))
