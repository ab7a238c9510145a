"""CSV extract files on disk, read into extract rows.

A crawl writes one headered CSV file per release year (``movies_data_<year>.csv``).
This source reads a folder tree of such files into the shape of the landed
``film_extracts`` table: the source file, the record number (the header is record 1), the
file's modification time, and the sixteen cells as text (an empty cell is NULL).

Fields in double quotes may hold commas, line breaks and doubled quotes, so only a file
read from its start shows where records end.  Each file goes to one task whole; the
crawl's record cap bounds its size.  Columns are found by header name: a missing column is
NULL, an unknown one is left out.  A damaged file is skipped whole, and
:func:`extract_file_report` says why.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cinelake.plans.bronze import is_extract_file
from cinelake.schemas import EXTRACT_COLUMNS, EXTRACT_ROW_SCHEMA

FILE_PATTERN = "movies_data_*.csv"
LOADED_SCHEMA = StructType([
    *EXTRACT_ROW_SCHEMA.fields, StructField("reason", StringType()), StructField("row_count", LongType()),
    StructField("header", ArrayType(StringType()))])
ROWS_PER_BATCH = 5_000

# A field: an optional quoted part and its closing quote, plain text, and what ends the field.
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)("?))?([^,\n]*)(,|\n|\Z)')


class DamagedFile(Exception):
    """A file that cannot be loaded; its text is the reason."""


def csv_records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text.  Empty lines are none; an unclosed quote ends in an error."""
    at, record = 0, []
    while at < len(text) or record:
        field = _FIELD.match(text, at)
        quoted, closing, plain, end = field.groups()
        if quoted is not None and not closing:
            raise DamagedFile("unclosed_quote")
        if end == "\n":
            plain = plain.removesuffix("\r")
        record.append((quoted or "").replace('""', '"') + plain)
        at = field.end()
        if end != ",":
            if len(record) > 1 or record[0] or quoted is not None:
                yield record
            record = []


def read_records(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Header and records of an extract file, once all of it has proved sound.

    A byte order mark at the very start, as spreadsheets write it, is no part of the text.
    """
    records = list(csv_records(content.decode("utf-8", "replace").removeprefix("\ufeff")))
    if not records:
        raise DamagedFile("empty")
    header, rows = records[0], records[1:]
    if "adult" not in header:
        raise DamagedFile("no_adult")
    if any(len(r) > len(header) for r in rows):
        raise DamagedFile("long_record")
    return header, rows


def _load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each file, one row without a line number that tells how it loaded, then its rows."""
    for batch in batches:
        when = batch.schema.field("file_time").type
        for name, time, content in zip(*(batch.column(c) for c in ("file_name", "file_time", "content"))):
            try:
                (header, rows), reason = read_records(content.as_py()), None
            except DamagedFile as damage:
                header, rows, reason = None, [], str(damage)

            def lines(line_no: list, cells: list, told: tuple) -> pa.RecordBatch:
                n = len(line_no)
                return pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * n, pa.string()), pa.array(line_no, pa.int32()),
                     pa.array([time.as_py()] * n, when), *cells,
                     *(pa.array([x] * n, t) for x, t in
                       zip(told, (pa.string(), pa.int64(), pa.list_(pa.string()))))], LOADED_SCHEMA.names)

            yield lines([None], [pa.nulls(1, pa.string())] * len(EXTRACT_COLUMNS), (reason, len(rows), header))
            places = [header.index(c) if c in header else len(header) for c in EXTRACT_COLUMNS] if rows else []
            for start in range(0, len(rows), ROWS_PER_BATCH):
                part = rows[start:start + ROWS_PER_BATCH]
                cells = [pa.array([r[p] or None if p < len(r) else None for r in part], pa.string())
                         for p in places]
                yield lines(list(range(start + 2, start + 2 + len(part))), cells, (None, None, None))


def _root(spark: SparkSession, folder: str):
    """The folder's file system and its full path."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(root)


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the files without content, which Spark's sources pass over.

    A crawl writes one file a year, so the list is short.
    """
    fs, root = _root(spark, folder)
    files, names = fs.listFiles(root, True), []
    while files.hasNext():
        file = files.next()
        if file.getLen() == 0:
            names.append((file.getPath().toString()[len(root.toString()) + 1:],))
    return spark.createDataFrame(names, "file_name string")


def _files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The files below ``folder`` that have content, each named by its path from there."""
    above = len(_root(spark, folder)[1].toString()) + 1
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(folder)
            .select(F.expr(f"substring(path, {above + 1})").alias("file_name"),
                    F.col("modificationTime").alias("file_time"), "content"))


def load_files(spark: SparkSession, folder: str) -> DataFrame:
    """What :func:`extract_rows` and :func:`extract_file_report` tell apart: one reading of all
    extract files below ``folder``.  Persist it to use both."""
    return _files(spark, folder, FILE_PATTERN).mapInArrow(_load, LOADED_SCHEMA)


def extract_rows(loaded: DataFrame) -> DataFrame:
    """The rows of the sound files among :func:`load_files`."""
    return loaded.filter("line_no IS NOT NULL").select(EXTRACT_ROW_SCHEMA.names)


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all sound extract files below ``folder``."""
    return extract_rows(load_files(spark, folder))


def extract_file_report(spark: SparkSession, folder: str, loaded: DataFrame | None = None) -> DataFrame:
    """One row per file below ``folder``: whether it loads, why not, and how its columns differ.

    ``reason`` is the first that applies: ``name`` (not an extract file), ``empty`` (no
    header), ``unclosed_quote``, ``no_adult`` (no such column) or ``long_record`` (more
    fields than the header).  ``missing_columns`` and ``extra_columns`` are sorted, and NULL
    for a file that does not load.  ``loaded`` is what :func:`load_files` has read already.
    """
    read = (load_files(spark, folder) if loaded is None else loaded).filter("line_no IS NULL") \
        .select("file_name", "reason", "row_count", "header")
    empty = _empty_files(spark, folder)
    others = _files(spark, folder).filter(~is_extract_file("file_name")).select("file_name") \
        .unionByName(empty).select(
        "file_name", F.when(is_extract_file("file_name"), "empty").otherwise("name").alias("reason"),
        F.lit(0).cast("bigint").alias("row_count"),
        F.lit(None).cast("array<string>").alias("header"))
    expected = F.array(*(F.lit(c) for c in EXTRACT_COLUMNS))
    return read.unionByName(others).select(
        "file_name", F.col("reason").isNull().alias("loaded"), "reason", "row_count",
        F.array_sort(F.array_except(expected, "header")).alias("missing_columns"),
        F.array_sort(F.array_except("header", expected)).alias("extra_columns"))
