"""Bronze: every landed per-year extract row, typed and stamped with its load date.

The landed extract rows hold each CSV cell as text.  Bronze keeps the files
whose name matches ``movies_data_*.csv`` (copies such as ``movies_data_1999
(1).csv`` included; partial ``.csv.tmp`` files and the combined export are
skipped), types the number columns, keeps every text cell exactly, and adds
``sample_date``.  Nothing is trimmed, deduplicated or dropped, so the layer is
a pure projection of its input: no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.columns import (
    EXTRACT_FILE_PATTERN,
    decimal_float,
    file_base_name,
    whole_number,
)
from cinelake.schemas import (
    BRONZE_COLUMNS,
    DECIMAL_COLUMNS,
    EXTRACT_COLUMNS,
    LINEAGE_COLUMNS,
    WHOLE_NUMBER_COLUMNS,
)
from cinelake.sources.files import write_csv, write_parquet


def is_extract_file(file_name: F.Column | str) -> F.Column:
    """True for names the Bronze load reads (``movies_data_*.csv``)."""
    return file_base_name(file_name).rlike(EXTRACT_FILE_PATTERN)


def read_extract_rows(extracts: DataFrame) -> DataFrame:
    """The landed rows of the files the Bronze load reads."""
    return extracts.filter(is_extract_file("file_name"))


def typed_cells(rows: DataFrame) -> list[F.Column]:
    """The 16 record cells with Bronze types, in header order."""
    out = []
    for c in EXTRACT_COLUMNS:
        if c in WHOLE_NUMBER_COLUMNS:
            out.append(whole_number(c).alias(c))
        elif c in DECIMAL_COLUMNS:
            out.append(decimal_float(c).alias(c))
        else:
            out.append(F.col(c))
    return out


def bronze_with_lineage(extracts: DataFrame, as_of: str) -> DataFrame:
    """Bronze rows plus ``file_name``, ``line_no`` and ``file_time`` of their source line."""
    rows = read_extract_rows(extracts)
    return rows.select(*LINEAGE_COLUMNS, *typed_cells(rows),
                       F.lit(as_of).alias("sample_date"))


def bronze_snapshot(extracts: DataFrame, as_of: str) -> DataFrame:
    """The 17-column Bronze snapshot of one load."""
    return bronze_with_lineage(extracts, as_of).select(*BRONZE_COLUMNS)


def file_report(extracts: DataFrame) -> DataFrame:
    """Each landed file with its rows and whether the Bronze load reads it."""
    return (extracts.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("file_time").alias("file_time"))
            .withColumn("read", is_extract_file("file_name")))


@dataclass
class BronzeLoad:
    """Where one Bronze load stored its outputs."""

    snapshot_path: str
    export_path: str
    files_path: str


def load_bronze(extracts: DataFrame, as_of: str, out_dir: str) -> BronzeLoad:
    """Store the Bronze snapshot (Parquet, replacing the last one), a CSV export of
    the same rows, and the report of files read and skipped."""
    out = BronzeLoad(f"{out_dir}/bronze", f"{out_dir}/bronze_export_csv",
                     f"{out_dir}/bronze_files")
    snapshot = bronze_snapshot(extracts, as_of)
    write_parquet(snapshot, out.snapshot_path)
    stored = snapshot.sparkSession.read.parquet(out.snapshot_path)
    write_csv(stored, out.export_path)
    write_parquet(file_report(extracts), out.files_path)
    return out
