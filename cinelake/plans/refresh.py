"""The whole catalogue refresh as one restartable run.

Landed extract rows → Bronze snapshot (with its CSV export and file report)
→ Silver → the seven catalogue reports.  Every output is written with
overwrite, so a rerun replaces instead of appending.  After an output is
stored, a small marker records the input fingerprint and ``as_of`` it
was built from; a run started again after a stop skips the outputs whose
marker matches and rebuilds the rest, so no output is ever stored twice.  The
marker is reset before its output is replaced, so a half-written output is rebuilt.
Reports read the stored Silver table, so Silver is computed once per run.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.plans import bronze as bronze_plan
from cinelake.plans import reports
from cinelake.plans import silver as silver_plan
from cinelake.sources.paths import path_exists

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_countries_by_count": reports.top_countries_by_count,
    "top_films_by_budget": reports.top_films_by_budget,
    "top_films_by_revenue": reports.top_films_by_revenue,
    "releases_by_month": reports.releases_by_month,
    "top_genre_share": reports.top_genre_share,
    "genre_count_by_year": reports.genre_count_by_year,
    "country_profitability": reports.country_profitability,
}
OUTPUTS = ["bronze_load_extracts", "silver_clean_films", *REPORTS]


def input_fingerprint(extracts: DataFrame, as_of: str) -> str:
    """Identify the files that a Parquet scan reads (name, size, modification time) and ``as_of``.

    Spark sums up the files of each task; only one number reaches its driver.
    """
    files = extracts.select("_metadata.file_path", "_metadata.file_size",
                            "_metadata.file_modification_time").distinct()
    n, mark = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{as_of}-{n}-{(mark or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def _marker(out_dir: str, name: str) -> str:
    return f"{out_dir}/_done/{name}.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _read_marker(spark: SparkSession, out_dir: str, name: str) -> dict | None:
    path = _marker(out_dir, name)
    if not path_exists(spark, path):
        return None
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()


def _is_done(spark: SparkSession, out_dir: str, name: str, fingerprint: str) -> bool:
    marker = _read_marker(spark, out_dir, name)
    return marker is not None and marker.get("fingerprint") == fingerprint


def _mark(spark: SparkSession, out_dir: str, name: str, fingerprint: str | None,
          rows: int = 0) -> None:
    """Record a stored output with one small file, written through Hadoop's FileSystem.

    Without a fingerprint, the output counts as unfinished.
    """
    hpath, fs = _fs(spark, _marker(out_dir, name))
    stream = fs.create(hpath, True)
    try:
        text = json.dumps({"output": name, "fingerprint": fingerprint, "row_count": rows})
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def refresh_catalog(spark: SparkSession, extracts: DataFrame, as_of: str, out_dir: str,
                    stop_after: int | None = None, rebuild: bool = True) -> DataFrame:
    """Run (or resume) the refresh; return one row per stored output with its row count.

    ``rebuild=True`` replaces every output; ``rebuild=False`` resumes a
    stopped run, skipping outputs already built from the same input and
    ``as_of``.  ``stop_after`` ends the run after that many outputs, as an
    interruption would.
    """
    fingerprint = input_fingerprint(extracts, as_of)
    steps: list[tuple[str, Callable[[], int]]] = []

    def counted_write(df: DataFrame, path: str) -> int:
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return int(seen.get["rows"])

    def bronze() -> int:
        load = bronze_plan.load_bronze(extracts, as_of, f"{out_dir}/bronze_load_extracts")
        return spark.read.parquet(load.snapshot_path).count()

    def silver() -> int:
        return counted_write(silver_plan.silver_films(extracts, as_of, whole_rows=True),
                             f"{out_dir}/silver_clean_films")

    def report(name: str, fn: Callable[[DataFrame], DataFrame]) -> Callable[[], int]:
        def run() -> int:
            stored = spark.read.parquet(f"{out_dir}/silver_clean_films")
            return counted_write(fn(stored), f"{out_dir}/{name}")
        return run

    steps += [("bronze_load_extracts", bronze), ("silver_clean_films", silver)]
    steps += [(name, report(name, fn)) for name, fn in REPORTS.items()]
    for n, (name, step) in enumerate(steps):
        if stop_after is not None and n >= stop_after:
            break
        if not rebuild and _is_done(spark, out_dir, name, fingerprint):
            continue
        _mark(spark, out_dir, name, None)
        _mark(spark, out_dir, name, fingerprint, step())
    return stored_outputs(spark, out_dir)


def stored_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The done-markers of a refresh folder: output name and rows stored."""
    rows = []
    for name in OUTPUTS:
        marker = _read_marker(spark, out_dir, name)
        if marker is not None and marker["fingerprint"]:
            rows.append((marker["output"], int(marker["row_count"])))
    return spark.createDataFrame(rows, "output string, row_count bigint")
