"""Landed API responses: listing walks, detail records and landing diagnostics.

``listing_pages`` holds one row per listing request and ``detail_responses``
one row per detail request, each with the raw JSON body.  These plans replay
what the crawler saw: which listing pages it took for each year, which film
ids they listed, and which detail record each film got.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from cinelake.functions.columns import is_json_object, list_names, round_half_up
from cinelake.operators.dedup import first_per_key, latest_per_key
from cinelake.schemas import (
    DETAIL_BODY_SCHEMA,
    DETAIL_RECORD_COLUMNS,
    LISTING_BODY_SCHEMA,
    WHOLE_NUMBER_COLUMNS,
)

LIST_FIELDS = ("genres", "production_countries", "spoken_languages")
TEXT_FIELDS = ("overview", "release_date", "status", "title")


# --- listing pages ------------------------------------------------------------

def walked_pages(listing: DataFrame) -> DataFrame:
    """Every landed page number of each crawl and year, marked ``taken`` or not.

    A page number landed several times uses its earliest fetch (then smaller
    request id).  The walk goes up from page 1 and ends before a missing page
    number, a non-200 page or a body that is not a JSON object; it ends after
    a taken page whose number reaches ``total_pages`` (absent counts as 0).

    The walk runs in one window partition per crawl-year, over a few numbers for
    each page; what a page lists stays behind (see :func:`listing_entries`).
    """
    good = (F.col("http_status") == 200) & is_json_object("body")
    light = listing.select(
        "crawl_id", "fetch_year", "page", "fetched_at", "request_id", good.alias("good"),
        F.when(good, F.from_json("body", "total_pages bigint").total_pages).alias("total_pages"))
    year = Window.partitionBy("crawl_id", "fetch_year")
    fetches = year.orderBy("page", "fetched_at", "request_id")
    prev_page = F.lag("page").over(fetches)
    first_fetch = prev_page.isNull() | (prev_page != F.col("page"))
    pages = (light.withColumn("_first", first_fetch)
             .withColumn("_nth", F.dense_rank().over(year.orderBy("page")))
             .filter("_first"))
    failed = ~F.col("good") | (F.col("page") != F.col("_nth"))
    ends = F.col("good") & (F.col("page") >= F.coalesce("total_pages", F.lit(0)))
    first_fail = F.min(F.when(failed, F.col("page"))).over(year)
    first_end = F.min(F.when(ends, F.col("page"))).over(year)
    taken = ((first_fail.isNull() | (F.col("page") < first_fail))
             & (first_end.isNull() | (F.col("page") <= first_end)))
    return pages.select("crawl_id", "fetch_year", "page", "request_id", taken.alias("taken"))


def listing_entries(listing: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    """Every entry on a taken listing page: id, title and release date, in page order.

    The pages are joined to the walk by request, which spreads a long year over many tasks.
    ``walk`` is the result of :func:`walked_pages`, if it is at hand.
    """
    taken = (walked_pages(listing) if walk is None else walk).filter("taken").select("request_id")
    entries = F.from_json("body", LISTING_BODY_SCHEMA).results
    return (listing.join(taken, "request_id", "left_semi")
            .select("crawl_id", "fetch_year", "page", F.posexplode(entries).alias("pos", "e"))
            .select("crawl_id", "fetch_year", "page", F.col("pos").cast("int").alias("pos"),
                    F.col("e.id").alias("id"), F.col("e.title").alias("title"),
                    F.col("e.release_date").alias("release_date")))


def flatten_listing_pages(listing: DataFrame) -> DataFrame:
    """The film ids the crawler's listing walk returned, in order; repeats kept."""
    return listing_entries(listing).select("crawl_id", "fetch_year", "page", "pos", "id")


# --- detail responses -----------------------------------------------------------

def detail_record_columns(j: F.Column) -> list[F.Column]:
    """The typed detail record fields of a parsed body, list fields as name arrays.

    A field of another JSON type than its column is NULL.
    """
    out = []
    for c in DETAIL_RECORD_COLUMNS:
        field = j.getField(c)
        if c in LIST_FIELDS:
            field = list_names(field)
        elif c in TEXT_FIELDS:
            field = F.when(F.schema_of_variant(field) == "STRING",
                           F.try_variant_get(field, "$", "string"))
        elif c in WHOLE_NUMBER_COLUMNS:
            kind, whole = F.schema_of_variant(field), F.try_variant_get(field, "$", "bigint")
            # ``5.0`` arrives as a decimal or a double; one with a fraction is no whole number.
            field = (F.when(kind == "BIGINT", whole)
                     .when(kind.startswith("D") & (whole == F.try_variant_get(field, "$", "decimal(38,9)")), whole))
        out.append(field.alias(c))
    return out


def typed_records(details: DataFrame) -> DataFrame:
    """The typed record in the body of each response, with its request, crawl and film."""
    j = F.from_json("body", DETAIL_BODY_SCHEMA, {"allowNonNumericNumbers": "false"})
    return (details.select("request_id", "crawl_id", "film_id", "fetched_at", j.alias("j"))
            .select("request_id", "crawl_id", "film_id", "fetched_at",
                    *detail_record_columns(F.col("j"))))


def parse_detail_responses(details: DataFrame,
                           observation: Observation | None = None) -> DataFrame:
    """One typed row per distinct successful request whose body is a JSON object.

    Repeated deliveries of a request count once.  With ``observation``, the
    rows left out are counted while the plan runs: ``non_200`` and
    ``unparseable``.
    """
    ok = F.col("http_status") == 200
    parseable = is_json_object("body")
    rows = details
    if observation is not None:
        rows = rows.observe(observation,
                            F.count_if(~ok).alias("non_200"),
                            F.count_if(ok & ~parseable).alias("unparseable"))
    return typed_records(rows.filter(ok & parseable).dropDuplicates(["request_id"]))


def parse_detail_bodies(details: DataFrame) -> DataFrame:
    """Typed rows of every successful, parseable response, repeated deliveries kept.

    For picking the newest record per key this is enough: a repeated delivery
    is an identical row, so it cannot change which record wins, and skipping
    the de-duplication saves a shuffle of whole bodies.
    """
    ok = (F.col("http_status") == 200) & is_json_object("body")
    return typed_records(details.filter(ok))


# The JSON type in which each detail field should arrive; the others are numbers.
EXPECTED_TYPES = {
    "string": list(TEXT_FIELDS),
    "array": list(LIST_FIELDS),
    "boolean": ["adult", "video"],
}


def detail_field_types(responses: dict[str, DataFrame]) -> DataFrame:
    """How many detail records of each source hold each field in which JSON type.

    ``responses`` maps a source's name to its detail responses.  A record without the
    field counts as ``absent``.  Requests delivered twice count once.
    """
    fields = StructType([StructField(c, VariantType()) for c in DETAIL_RECORD_COLUMNS])
    parts = [df.filter((F.col("http_status") == 200) & is_json_object("body"))
             .select(F.lit(source).alias("source"), "request_id", "body")
             .dropDuplicates(["request_id"]) for source, df in responses.items()]
    rows = reduce(DataFrame.unionByName, parts)

    def json_type(field: str) -> F.Column:
        kind = F.regexp_extract(F.schema_of_variant(F.col("j").getField(field)), r"^[A-Z]+", 0)
        return (F.when(~F.array_contains("keys", field), "absent")
                .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                .when(kind == "ARRAY", "array").when(kind == "OBJECT", "object")
                .when(F.coalesce(kind, F.lit("VOID")) == "VOID", "null").otherwise("number"))

    expected = F.lit("number")
    for kind, names in EXPECTED_TYPES.items():
        expected = F.when(F.col("field").isin(names), kind).otherwise(expected)
    return (rows.select("source", F.json_object_keys("body").alias("keys"),
                        F.from_json("body", fields).alias("j"))
            .select("source", F.explode(F.array(*(
                F.struct(F.lit(c).alias("field"), json_type(c).alias("json_type"))
                for c in DETAIL_RECORD_COLUMNS))).alias("e"))
            .groupBy("source", "e.field", "e.json_type").agg(F.count(F.lit(1)).alias("records"))
            .withColumn("expected", F.col("json_type") == expected))


def latest_detail_per_film(parsed: DataFrame) -> DataFrame:
    """Newest detail record of every film (by body id) across all crawls."""
    rows = parsed.filter(F.col("id").isNotNull())
    latest = latest_per_key(rows, ["id"], ["fetched_at", "request_id"])
    rest = [c for c in parsed.columns if c != "id"]
    return latest.select("id", *rest)


def crawl_details(parsed: DataFrame) -> DataFrame:
    """The detail each crawl uses for a requested film id: its newest successful response."""
    return latest_per_key(parsed, ["crawl_id", "film_id"], ["fetched_at", "request_id"])


def detail_status_summary(details: DataFrame) -> DataFrame:
    """Distinct requests per crawl and status, with films, unparseable bodies and share."""
    distinct = (details.select("request_id", "crawl_id", "film_id", "http_status",
                               ((F.col("http_status") == 200) & ~is_json_object("body"))
                               .alias("bad"))
                .dropDuplicates(["request_id"]))
    per_status = (distinct.groupBy("crawl_id", "http_status")
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.countDistinct("film_id").alias("films"),
                       F.count_if("bad").alias("unparseable")))
    crawl_total = F.sum("requests").over(Window.partitionBy("crawl_id"))
    return per_status.withColumn(
        "share_pct", round_half_up(F.col("requests") / crawl_total * 100, 2))


def late_landed_responses(listing: DataFrame, details: DataFrame,
                          lag_seconds: int = 3600) -> DataFrame:
    """Responses whose landing lagged their fetch by more than ``lag_seconds``."""
    def late(df: DataFrame, source: str) -> DataFrame:
        lag_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
        return (df.filter(lag_us > lag_seconds * 1_000_000)
                .select(F.lit(source).alias("source"), "request_id", "crawl_id",
                        "fetched_at", "landed_at",
                        F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds")))
    return late(listing, "listing").unionByName(
        late(details, "detail").dropDuplicates(["request_id"]))


def listing_repeated_ids(occurrences: DataFrame) -> DataFrame:
    """Film ids listed more than once within a crawl, with where they were listed."""
    return (occurrences.groupBy("crawl_id", "id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct("fetch_year", "page").alias("pages"),
                 F.countDistinct("fetch_year").alias("years"))
            .filter(F.col("occurrences") > 1)
            .orderBy(F.col("occurrences").desc(), "crawl_id", "id"))


def listing_detail_mismatch(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Listing entries whose title or release date differs from the crawl's detail."""
    joined = entries.join(
        details.select("crawl_id", F.col("film_id").alias("id"),
                       F.col("title").alias("detail_title"),
                       F.col("release_date").alias("detail_release_date")),
        ["crawl_id", "id"], "inner")
    differs = (~F.col("title").eqNullSafe(F.col("detail_title"))
               | ~F.col("release_date").eqNullSafe(F.col("detail_release_date")))
    mism = joined.filter(differs).select(
        "crawl_id", "id", (-F.col("fetch_year")).alias("_y"), "page", "pos",
        F.col("title").alias("listing_title"), "detail_title",
        F.col("release_date").alias("listing_release_date"), "detail_release_date")
    first = first_per_key(mism, ["crawl_id", "id"], ["_y", "page", "pos"])
    return first.select("crawl_id", "id", "listing_title", "detail_title",
                        "listing_release_date", "detail_release_date")


def detail_retry_outcomes(details: DataFrame) -> DataFrame:
    """Per crawl and first response status: how lookups that failed first turned out.

    Each film a crawl requested is classed by its first distinct request
    (earliest fetch, then smaller request id).  ``retried``: films requested
    more than once; ``recovered``: films whose first request gave no usable
    record (non-200 or unparseable) but a later one did; ``unresolved``:
    films with no usable record at all.  This shows whether retrying
    rate-limited and failed lookups pays off.
    """
    usable = (F.col("http_status") == 200) & is_json_object("body")
    requests = (details.select("request_id", "crawl_id", "film_id", "http_status",
                               "fetched_at", usable.alias("usable"))
                .dropDuplicates(["request_id"]))
    first = F.struct("fetched_at", "request_id")
    per_film = (requests.groupBy("crawl_id", "film_id")
                .agg(F.min_by("http_status", first).alias("first_status"),
                     F.min_by("usable", first).alias("first_usable"),
                     F.count(F.lit(1)).alias("requests"),
                     F.max(F.col("usable").cast("int")).alias("any_usable")))
    return (per_film.groupBy("crawl_id", "first_status")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.count_if(F.col("requests") > 1).alias("retried"),
                 F.count_if(~F.col("first_usable") & (F.col("any_usable") == 1))
                 .alias("recovered"),
                 F.count_if(F.col("any_usable") == 0).alias("unresolved")))
