"""Silver: one valid, typed, normalised row per film.

Steps, in order: type every cell, keep rows whose id, title and release date
are all present (validation comes before deduplication, so an invalid copy
can never push out a valid one), normalise title and status, then keep the
newest copy of each film (latest file time, then file name, then line).
Finally add release month, year and the row return on budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.columns import (
    clean_text,
    month_name,
    parse_flag,
    parse_list_text,
    profit_percentage,
    strict_date,
)
from cinelake.operators.dedup import latest_per_key
from cinelake.plans.bronze import bronze_with_lineage
from cinelake.schemas import LINEAGE_COLUMNS, SILVER_COLUMNS

#: To be raised when a cleaning rule changes: tables stored under other rules are not read.
RULES = 2
# Order that decides which copy of a film is the newest.
COPY_ORDER = ["file_time", "file_name", "line_no"]


def typed_film_rows(bronze: DataFrame) -> DataFrame:
    """Cast Bronze cells to Silver types, before any row is dropped.

    Lineage columns, when present, are carried along.
    """
    lineage = [c for c in LINEAGE_COLUMNS if c in bronze.columns]
    return bronze.select(
        *lineage,
        parse_flag("adult").alias("adult"),
        F.col("budget"),
        parse_list_text("genres").alias("genres"),
        F.col("id"),
        F.col("overview"),
        F.col("popularity"),
        parse_list_text("production_countries").alias("production_countries"),
        strict_date("release_date").alias("release_date"),
        F.col("revenue"),
        F.col("runtime").try_cast("int").alias("runtime"),
        parse_list_text("spoken_languages").alias("spoken_languages"),
        F.col("status"),
        F.col("title"),
        parse_flag("video").alias("video"),
        F.col("vote_average").alias("average_vote"),
        F.col("vote_count").try_cast("int").alias("total_votes"),
        F.col("sample_date"),
    )


def is_valid_film() -> F.Column:
    """The Silver row rule: id, title and release date are all present."""
    return (F.col("id").isNotNull() & F.col("title").isNotNull()
            & F.col("release_date").isNotNull())


def normalise(df: DataFrame) -> DataFrame:
    """Trim and lower-case title and status."""
    return df.withColumns({"title": clean_text("title"), "status": clean_text("status")})


def with_derived(df: DataFrame) -> DataFrame:
    """Add release month name, release year and row profit percentage."""
    return df.withColumns({
        "month_name": month_name("release_date"),
        "year": F.year("release_date"),
        "profit_percentage": profit_percentage("revenue", "budget"),
    })


def film_copies(bronze_lineage: DataFrame) -> DataFrame:
    """Every valid, typed, normalised copy of a film, with its source line."""
    return normalise(typed_film_rows(bronze_lineage).filter(is_valid_film()))


def newest_copies(copies: DataFrame) -> DataFrame:
    """One copy per film id: the newest by file time, file name, line number.

    Every column is picked by an aggregate of its own.  Spark drops the aggregates a
    consumer does not read, so a report over a few Silver columns scans the extracts once
    and never reads overviews.  A film with very many copies is reduced before the shuffle.
    """
    order = F.struct(*COPY_ORDER)
    return (copies.groupBy("id")
            .agg(*(F.max_by(c, order).alias(c) for c in copies.columns if c != "id"))
            .select(copies.columns))


def newest_whole_copies(copies: DataFrame) -> DataFrame:
    """The same choice as :func:`newest_copies` with one aggregate of whole rows.

    Cheaper when every column is kept (storing Silver); it cannot prune
    columns, because the whole row travels inside the aggregate.
    """
    return latest_per_key(copies, ["id"], COPY_ORDER)


def silver_from_copies(copies: DataFrame, whole_rows: bool = False) -> DataFrame:
    pick = newest_whole_copies if whole_rows else newest_copies
    return with_derived(pick(copies)).select(*SILVER_COLUMNS)


def silver_films(extracts: DataFrame, as_of: str, whole_rows: bool = False) -> DataFrame:
    """The Silver table of a load of the landed extract rows.

    ``whole_rows=True`` suits storing the full table; the default suits
    queries that read a few columns, which Spark then prunes down to the scan.
    """
    return silver_from_copies(film_copies(bronze_with_lineage(extracts, as_of)), whole_rows)


def silver_films_with_time(extracts: DataFrame, as_of: str) -> DataFrame:
    """Silver rows plus ``valid_at``, the file time of the copy each row came from."""
    kept = newest_whole_copies(film_copies(bronze_with_lineage(extracts, as_of)))
    return with_derived(kept).select(*SILVER_COLUMNS, F.col("file_time").alias("valid_at"))
