"""Column layouts of every layer, and the JSON schemas of the API responses."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# The sixteen record fields in the header order of a per-year extract file.
EXTRACT_COLUMNS = [
    "adult", "budget", "genres", "id", "overview", "popularity",
    "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "title", "video", "vote_average", "vote_count",
]

# Where each landed extract row came from.
LINEAGE_COLUMNS = ["file_name", "line_no", "file_time"]

WHOLE_NUMBER_COLUMNS = ["budget", "id", "revenue", "runtime", "vote_count"]
DECIMAL_COLUMNS = ["popularity", "vote_average"]
LIST_COLUMNS = ["genres", "production_countries", "spoken_languages"]
FLAG_COLUMNS = ["adult", "video"]

BRONZE_SCHEMA = StructType([
    StructField("adult", StringType()),
    StructField("budget", LongType()),
    StructField("genres", StringType()),
    StructField("id", LongType()),
    StructField("overview", StringType()),
    StructField("popularity", FloatType()),
    StructField("production_countries", StringType()),
    StructField("release_date", StringType()),
    StructField("revenue", LongType()),
    StructField("runtime", LongType()),
    StructField("spoken_languages", StringType()),
    StructField("status", StringType()),
    StructField("title", StringType()),
    StructField("video", StringType()),
    StructField("vote_average", FloatType()),
    StructField("vote_count", LongType()),
    StructField("sample_date", StringType()),
])
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

_STRINGS = ArrayType(StringType())
SILVER_SCHEMA = StructType([
    StructField("adult", BooleanType()),
    StructField("budget", LongType()),
    StructField("genres", _STRINGS),
    StructField("id", LongType()),
    StructField("overview", StringType()),
    StructField("popularity", FloatType()),
    StructField("production_countries", _STRINGS),
    StructField("release_date", DateType()),
    StructField("revenue", LongType()),
    StructField("runtime", IntegerType()),
    StructField("spoken_languages", _STRINGS),
    StructField("status", StringType()),
    StructField("title", StringType()),
    StructField("video", BooleanType()),
    StructField("average_vote", FloatType()),
    StructField("total_votes", IntegerType()),
    StructField("sample_date", StringType()),
    StructField("month_name", StringType()),
    StructField("year", IntegerType()),
    StructField("profit_percentage", DoubleType()),
])
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

# Columns a film's copies are compared on when auditing deduplication.
COMPARED_COLUMNS = [
    "adult", "budget", "genres", "overview", "popularity",
    "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "title", "video", "average_vote",
    "total_votes",
]

_NAMED = ArrayType(StructType([StructField("name", StringType())]))

# The fields of a detail response body that the catalogue keeps.  Text and whole numbers are
# variants, which remember the JSON type they came in (``5.0`` is a number, ``"5"`` is not).
DETAIL_BODY_SCHEMA = StructType([
    StructField("adult", BooleanType()),
    StructField("budget", VariantType()),
    StructField("genres", _NAMED),
    StructField("id", VariantType()),
    StructField("overview", VariantType()),
    StructField("popularity", FloatType()),
    StructField("production_countries", _NAMED),
    StructField("release_date", VariantType()),
    StructField("revenue", VariantType()),
    StructField("runtime", VariantType()),
    StructField("spoken_languages", _NAMED),
    StructField("status", VariantType()),
    StructField("title", VariantType()),
    StructField("video", BooleanType()),
    StructField("vote_average", FloatType()),
    StructField("vote_count", VariantType()),
])

# Typed detail record columns, in the order the landing reports return them.
DETAIL_RECORD_COLUMNS = [
    "adult", "budget", "genres", "id", "overview", "popularity",
    "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "title", "video", "vote_average",
    "vote_count",
]

LISTING_BODY_SCHEMA = StructType([
    StructField("page", LongType()),
    StructField("total_pages", LongType()),
    StructField("results", ArrayType(StructType([
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("release_date", StringType()),
    ]))),
])

LISTING_PAGE_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("crawl_id", LongType()),
    StructField("fetch_year", IntegerType()),
    StructField("page", IntegerType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
])

DETAIL_RESPONSE_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("crawl_id", LongType()),
    StructField("film_id", LongType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
])

EXTRACT_ROW_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", IntegerType()),
     StructField("file_time", TimestampType())]
    + [StructField(c, StringType()) for c in EXTRACT_COLUMNS]
)
