"""Films that the API no longer knows, removed from the stored Silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.merge import current_version, remove_from_silver


def deleted_films(silver: DataFrame, details: DataFrame) -> DataFrame:
    """Silver films whose last answer was a 404: when last found, and gone since when.

    Only the statuses 200 and 404 say whether a film exists.  Answers are ordered by fetch
    time, then request id.
    """
    at = F.struct("fetched_at", "request_id")
    answers = details.filter(F.col("http_status").isin(200, 404)) \
        .select("film_id", "http_status", at.alias("at"))
    gone = (answers.groupBy("film_id")
            .agg(F.max_by("http_status", "at").alias("last_status"),
                 F.max(F.when(F.col("http_status") == 200, F.col("at"))).alias("found"))
            .filter(F.col("last_status") == 404).select("film_id", "found"))
    since = (answers.filter(F.col("http_status") == 404).join(gone, "film_id")
             .filter(F.col("found").isNull() | (F.col("at") > F.col("found")))
             .groupBy("film_id")
             .agg(F.first("found.fetched_at").alias("last_found"),
                  F.min("at.fetched_at").alias("gone_since")))
    return (silver.select("id", "title").join(since, F.col("id") == F.col("film_id"))
            .select("id", "title", "last_found", "gone_since"))


def remove_deleted(spark: SparkSession, table_dir: str, log_dir: str, details: DataFrame) -> DataFrame:
    """Delete such films from the stored Silver table; return the log of all deletions.

    The log has one part for each version that films were deleted from.  It is written before
    the next version, so a run that stopped in between is made up for by the next one.
    """
    current = current_version(spark, table_dir)
    part = f"{log_dir}/{current.rsplit('/', 1)[1].replace('v=', 'version=')}"
    deleted_films(spark.read.parquet(current), details).write.mode("overwrite").parquet(part)
    deleted = spark.read.parquet(part)
    if not deleted.isEmpty():
        remove_from_silver(spark, table_dir, deleted)
    return spark.read.parquet(log_dir).drop("version")
