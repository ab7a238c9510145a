"""Merging newer records into a stored, versioned Silver table.

Each merge writes a new version folder (``v=000001``, ``v=000002``, ...)
next to the previous one rather than overwriting the table it reads, so a
failed merge leaves the current version intact and a rerun simply writes the
next version.  Every version stores ``valid_at``, the time its row's values
were observed, which makes repeated merges of the same updates a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.dedup import latest_per_key
from cinelake.schemas import SILVER_COLUMNS
from cinelake.sources.paths import child_dirs, complete_dirs


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest version whose write was finished."""
    versions = complete_dirs(spark, table_dir, "v=")
    return f"{table_dir}/{versions[-1]}" if versions else None


def _next_version(spark: SparkSession, table_dir: str) -> str:
    versions = [d for d in child_dirs(spark, table_dir) if d.startswith("v=")]
    n = int(versions[-1][2:]) + 1 if versions else 1
    return f"{table_dir}/v={n:06d}"


def newest_per_film(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per id: the later ``valid_at``; an update wins a tie."""
    rows = (base.select(*SILVER_COLUMNS, "valid_at", F.lit(0).alias("_src"))
            .unionByName(updates.select(*SILVER_COLUMNS, "valid_at", F.lit(1).alias("_src"))))
    return latest_per_key(rows, ["id"], ["valid_at", "_src"]) \
        .select(*SILVER_COLUMNS, "valid_at")


def write_base(spark: SparkSession, table_dir: str, silver_with_time: DataFrame) -> str:
    """Store a freshly built Silver table as the next version."""
    path = _next_version(spark, table_dir)
    silver_with_time.select(*SILVER_COLUMNS, "valid_at").write.mode("overwrite").parquet(path)
    return path


def merge_into_silver(spark: SparkSession, table_dir: str, updates: DataFrame) -> str:
    """Merge Silver-form updates (with ``valid_at``) into the stored table by id."""
    current = current_version(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"no stored Silver table under {table_dir}")
    merged = newest_per_film(spark.read.parquet(current), updates)
    path = _next_version(spark, table_dir)
    merged.write.mode("overwrite").parquet(path)
    return path


def remove_from_silver(spark: SparkSession, table_dir: str, films: DataFrame) -> str:
    """Delete the films with the ids in ``films`` from the stored table; other rows stay as they are."""
    current = current_version(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"no stored Silver table under {table_dir}")
    path = _next_version(spark, table_dir)
    spark.read.parquet(current).join(films.select("id"), "id", "left_anti") \
        .select(*SILVER_COLUMNS, "valid_at").write.mode("overwrite").parquet(path)
    return path
