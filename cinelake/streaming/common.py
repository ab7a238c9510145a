"""Shared pieces of the streaming jobs: sources, runs and per-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.sources.paths import path_exists


def file_stream(spark: SparkSession, folder: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(stream: DataFrame, checkpoint: str,
                  handle_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> StreamingQuery:
    """Process everything that has landed, in micro-batches, then stop."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id:09d}")


def read_batches(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All rows stored by :func:`write_batch`, without the batch column."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(table)
    return stored.select(*[c for c in stored.columns if c != "batch"])
