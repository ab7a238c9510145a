"""Bronze ingest of extract files as they land.

Each micro-batch types the rows it took exactly as the batch Bronze load does,
stamps them with the batch's load date and stores them under its batch number, so a
replayed batch rewrites its own rows.  The rows of one extract file may land in
several parts and batches; they share the file's time.  Readers keep the rows of
the latest time of each file name, so a file that lands again replaces its earlier
rows.  Files outside the extract name pattern are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.plans.bronze import bronze_with_lineage
from cinelake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, EXTRACT_ROW_SCHEMA
from cinelake.streaming.common import file_stream, read_batches, run_available, write_batch

STORED_SCHEMA = StructType([*EXTRACT_ROW_SCHEMA.fields[:3], *BRONZE_SCHEMA.fields])


def run_bronze_ingest(spark: SparkSession, landing: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Append newly landed extract files to the streaming Bronze table; resumable."""
    stream = file_stream(spark, landing, EXTRACT_ROW_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
        write_batch(bronze_with_lineage(batch, load_date), f"{out_dir}/bronze", batch_id)

    run_available(stream, f"{out_dir}/_checkpoint", handle)


def read_streamed_bronze(spark: SparkSession, out_dir: str) -> DataFrame:
    """The Bronze rows of the latest landing of every extract file.

    Only the names of files that landed more than once are sent to all tasks, so the
    rows themselves are read where they are stored and never shuffled.
    """
    stored = read_batches(spark, f"{out_dir}/bronze", STORED_SCHEMA)
    landed_again = (stored.groupBy(F.col("file_name").alias("_name"))
                    .agg(F.min("file_time").alias("_first"), F.max("file_time").alias("_latest"))
                    .filter(F.col("_first") < F.col("_latest")))
    replaced = (F.col("file_name") == F.col("_name")) & (F.col("file_time") < F.col("_latest"))
    return stored.join(F.broadcast(landed_again), replaced, "left_anti").select(*BRONZE_COLUMNS)
