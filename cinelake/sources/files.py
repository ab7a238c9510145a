"""File sinks and sources: Parquet layers and headered CSV extracts.

In the CSV files an empty cell is NULL and ``""`` is the empty text, so no text can be taken
for a missing one.  All other text is quoted where needed and reads back unchanged with
:func:`read_csv_files`, save the character U+0000, which Spark's CSV reader drops.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cinelake.sources.paths import child_dirs, move_file, remove_dir

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}


def lists_as_text(df: DataFrame) -> DataFrame:
    """Turn every array column into JSON list text, which CSV can hold."""
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export as a folder of headered CSV parts (one per task, no single-task funnel)."""
    lists_as_text(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_csv_by(df: DataFrame, folder: str, file_name: Column, order: list[str]) -> None:
    """One headered CSV file for each value of ``file_name``, a path below ``folder``.

    Rows lie in a file by the columns ``order``, which are not written themselves.  Files are
    written aside and moved into place once all are complete: each replaces the one of its
    name, and other files in ``folder`` stay.  One task writes a file, so its rows must be
    bounded; the moves are one call of the file system for each file.
    """
    with staged_csv_by(df, folder, file_name, order) as (names, place):
        place(names)


@contextmanager
def staged_csv_by(df: DataFrame, folder: str, file_name: Column,
                  order: list[str]) -> Iterator[tuple[list[str], Callable[[Iterable[str]], None]]]:
    """The files of :func:`write_csv_by`, written aside: their names, and a function that moves
    those of given names into place.  Files that were not moved are dropped at the end."""
    spark, staged = df.sparkSession, f"{folder}/_staged_{uuid.uuid4().hex}"
    (lists_as_text(df).withColumn("_file", file_name)
     .repartition("_file").sortWithinPartitions("_file", *order).drop(*order)
     .write.partitionBy("_file").options(**CSV_WRITE_OPTIONS).csv(staged))
    parts = {unquote(part.removeprefix("_file=")): part for part in child_dirs(spark, staged)}

    def place(names: Iterable[str]) -> None:
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda name: move_file(spark, f"{staged}/{parts[name]}", ".csv", f"{folder}/{name}"), names))

    yield list(parts), place
    remove_dir(spark, staged)


def read_csv_files(spark: SparkSession, path: str, schema: StructType | str,
                   pattern: str | None = None) -> DataFrame:
    """Read headered CSV files written by :func:`write_csv` or :func:`write_csv_by`.

    ``pattern`` restricts the files by name (a glob such as ``part-*.csv``);
    files that cannot be read are skipped rather than failing the load.
    """
    # Spark reads an empty cell as the NULL mark.  One made up now stands in no file.
    reader = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
              .option("nullValue", uuid.uuid4().hex).option("ignoreCorruptFiles", "true"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.csv(path)
