"""Detail responses as they land: a typed table and a current-state table.

* :func:`run_detail_landing` appends every distinct successful request as a
  typed row and sends status-200 rows whose body is not a JSON object to a
  dead-letter table.  Repeated deliveries are dropped by a stateful
  de-duplication on ``request_id``, so a copy arriving in a later batch is
  still recognised.
* :func:`run_latest_film_state` keeps the newest record of every film: a
  streaming ``max_by`` aggregation keyed by film id holds the newest row in
  the state store; each batch stores the films it changed, and changes are
  merged by film id into periodic snapshots (and on read).  A row with an
  older fetch never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import is_json_object
from cinelake.plans.landing import typed_records
from cinelake.schemas import DETAIL_RESPONSE_SCHEMA
from cinelake.sources.paths import complete_dirs
from cinelake.streaming.common import file_stream, read_batches, run_available, write_batch

PARSED_SCHEMA = (
    "request_id bigint, crawl_id bigint, film_id bigint, fetched_at timestamp, "
    "adult boolean, budget bigint, genres array<string>, id bigint, overview string, "
    "popularity float, production_countries array<string>, release_date string, "
    "revenue bigint, runtime bigint, spoken_languages array<string>, status string, "
    "title string, video boolean, vote_average float, vote_count bigint"
)
DEAD_LETTER_SCHEMA = ("request_id bigint, crawl_id bigint, film_id bigint, http_status int, "
                      "body string, fetched_at timestamp, landed_at timestamp")


def run_detail_landing(spark: SparkSession, landing: str, out_dir: str,
                       max_files_per_trigger: int | None = None,
                       dedup_horizon: str | None = None) -> None:
    """Parse the detail responses landed so far into ``out_dir``; resumable.

    By default every request id ever seen is remembered, which drops a
    repeated delivery however late it comes.  With ``dedup_horizon`` (such as
    ``"7 days"``) only deliveries landing within that span of each other are
    recognised, which bounds the state store.
    """
    stream = (file_stream(spark, landing, DETAIL_RESPONSE_SCHEMA, max_files_per_trigger)
              .filter(F.col("http_status") == 200))
    if dedup_horizon:
        stream = (stream.withWatermark("landed_at", dedup_horizon)
                  .dropDuplicatesWithinWatermark(["request_id"]))
    else:
        stream = stream.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_ok", is_json_object("body")).persist()
        write_batch(typed_records(batch.filter("_ok")), f"{out_dir}/details", batch_id)
        write_batch(batch.filter(~F.col("_ok")).drop("_ok"), f"{out_dir}/dead_letter", batch_id)
        batch.unpersist()

    run_available(stream, f"{out_dir}/_checkpoint", handle)


def read_detail_landing(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/details", PARSED_SCHEMA)


def read_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/dead_letter", DEAD_LETTER_SCHEMA)


STATE_COLUMNS = ["id", "request_id", "crawl_id", "film_id", "fetched_at", "adult", "budget",
                 "genres", "overview", "popularity", "production_countries", "release_date",
                 "revenue", "runtime", "spoken_languages", "status", "title", "video",
                 "vote_average", "vote_count"]


def _state_schema() -> str:
    return ", ".join(f"{c} {t}" for c, t in _STATE_TYPES)


def _batches(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(int(d[len(prefix):]) for d in complete_dirs(spark, folder, prefix))


def _newest_per_film(rows: DataFrame) -> DataFrame:
    payload = [c for c in STATE_COLUMNS if c != "id"]
    return (rows.groupBy("id")
            .agg(F.max_by(F.struct(*payload), F.struct("fetched_at", "request_id"))
                 .alias("r"))
            .select("id", "r.*"))


def _state_as_of(spark: SparkSession, out_dir: str, upto: int) -> DataFrame:
    """The film state after batch ``upto``: newest snapshot plus later changes."""
    snaps = [b for b in _batches(spark, f"{out_dir}/snapshots", "upto=") if b <= upto]
    changes = [b for b in _batches(spark, f"{out_dir}/changes", "batch=")
               if b <= upto and (not snaps or b > snaps[-1])]
    parts = [spark.read.parquet(f"{out_dir}/snapshots/upto={snaps[-1]:09d}")] if snaps else []
    parts += [spark.read.parquet(f"{out_dir}/changes/batch={b:09d}") for b in changes]
    if not parts:
        return spark.createDataFrame([], _state_schema())
    rows = parts[0].select(*STATE_COLUMNS)
    for p in parts[1:]:
        rows = rows.unionByName(p.select(*STATE_COLUMNS))
    return _newest_per_film(rows)


def run_latest_film_state(spark: SparkSession, landing: str, out_dir: str,
                          max_files_per_trigger: int | None = None,
                          compact_every: int = 20) -> None:
    """Maintain the newest successful detail record per film id; resumable.

    A streaming ``max_by`` aggregation keyed by film id holds the newest
    record in the state store; each micro-batch writes only the films it
    changed (merge on read, so a batch costs what it changed, not the table),
    and every ``compact_every`` batches the changes are merged by film id into
    a new snapshot.  Writes are keyed by batch id, so a replayed batch
    rewrites its own output.
    """
    raw = file_stream(spark, landing, DETAIL_RESPONSE_SCHEMA, max_files_per_trigger)
    parsed = typed_records(raw.filter((F.col("http_status") == 200) & is_json_object("body"))) \
        .filter(F.col("id").isNotNull())
    newest = _newest_per_film(parsed.select(*STATE_COLUMNS))

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.select(*STATE_COLUMNS), f"{out_dir}/changes", batch_id)
        if (batch_id + 1) % compact_every == 0:
            _state_as_of(spark, out_dir, batch_id).write.mode("overwrite") \
                .parquet(f"{out_dir}/snapshots/upto={batch_id:09d}")

    run_available(newest, f"{out_dir}/_checkpoint", handle, output_mode="update")


def read_latest_film_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current film state: the newest snapshot merged with later changes."""
    return _state_as_of(spark, out_dir, 1 << 62).select(*STATE_COLUMNS)


_STATE_TYPES = [("id", "bigint"), ("request_id", "bigint"), ("crawl_id", "bigint"),
                ("film_id", "bigint"), ("fetched_at", "timestamp"), ("adult", "boolean"),
                ("budget", "bigint"), ("genres", "array<string>"), ("overview", "string"),
                ("popularity", "float"), ("production_countries", "array<string>"),
                ("release_date", "string"), ("revenue", "bigint"), ("runtime", "bigint"),
                ("spoken_languages", "array<string>"), ("status", "string"),
                ("title", "string"), ("video", "boolean"), ("vote_average", "float"),
                ("vote_count", "bigint")]
