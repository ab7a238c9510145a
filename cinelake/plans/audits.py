"""Audits of the extract load: what was read, what failed to convert, what
cleaning dropped, where copies disagree, and how films drifted over time.

All audits are single aggregation passes or key joins; none collects a
film's copies in one place.  Where an order of copies matters (the value
history), change points are found first within bounded slices of each file
and only the surviving change candidates are ordered per film.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import (
    clean_text,
    decimal_float,
    extract_fetch_year,
    file_base_name,
    parse_flag,
    parse_list_text,
    strict_date,
    whole_number,
)
from cinelake.operators.lists import usable_elements
from cinelake.plans.bronze import is_extract_file, read_extract_rows
from cinelake.schemas import (
    COMPARED_COLUMNS,
    DECIMAL_COLUMNS,
    FLAG_COLUMNS,
    LIST_COLUMNS,
    WHOLE_NUMBER_COLUMNS,
)


def extract_file_inventory(extracts: DataFrame) -> DataFrame:
    """Every landed extract file: rows, time, fetch year, whether Bronze reads it."""
    copy_suffix = r" \([0-9]+\)\.csv$"
    read = is_extract_file("file_name")
    return (extracts.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("file_time").alias("file_time"))
            .select("file_name", "rows", "file_time",
                    extract_fetch_year(file_base_name("file_name")).alias("fetch_year"),
                    read.alias("read"),
                    F.when(read & F.col("file_name").rlike(copy_suffix),
                           F.regexp_replace("file_name", copy_suffix, ".csv"))
                    .alias("duplicate_of")))


# Conversion of each audited cell, in report order.
def _conversions() -> list[tuple[str, Column]]:
    conv = [(c, whole_number(c)) for c in WHOLE_NUMBER_COLUMNS]
    conv += [(c, decimal_float(c)) for c in DECIMAL_COLUMNS]
    conv += [(c, parse_flag(c)) for c in FLAG_COLUMNS]
    conv += [("release_date", strict_date("release_date"))]
    conv += [(c, parse_list_text(c)) for c in LIST_COLUMNS]
    return conv


def bronze_cast_failures(extracts: DataFrame) -> DataFrame:
    """Per audited column: cells holding text that fails to convert, and
    whole numbers written with a ``.0`` tail."""
    rows = read_extract_rows(extracts)
    aggs = []
    names = []
    for name, converted in _conversions():
        fail = F.col(name).isNotNull() & converted.isNull()
        if name in WHOLE_NUMBER_COLUMNS:
            flt = F.col(name).endswith(".0") & converted.isNotNull()
            flt_agg = F.count_if(flt)
        else:
            flt_agg = F.lit(0).cast("bigint")
        aggs += [F.count_if(fail).alias(f"f_{name}"), flt_agg.alias(f"w_{name}")]
        names.append(name)
    wide = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"),
                                 F.col(f"f_{n}").alias("failures"),
                                 F.col(f"w_{n}").alias("float_written")) for n in names])
    return wide.select(F.inline(entries))


REJECTION_REASONS = ("missing_id", "missing_title", "bad_release_date", "missing_release_date")


def rejection_reason() -> F.Column:
    """The first Silver rule that a Bronze row fails, NULL for a valid row."""
    date_ok = strict_date("release_date").isNotNull()
    return (F.when(F.col("id").isNull(), "missing_id")
            .when(F.col("title").isNull(), "missing_title")
            .when(F.col("release_date").isNotNull() & ~date_ok, "bad_release_date")
            .when(F.col("release_date").isNull(), "missing_release_date"))


def silver_rejected_rows(bronze_lineage: DataFrame) -> DataFrame:
    """Read rows that Silver validation drops, each with its first failed rule."""
    return (bronze_lineage.select("file_name", "line_no", "id", "title", "release_date",
                                  rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def film_copy_conflicts(copies: DataFrame) -> DataFrame:
    """Films with several valid copies, and the columns on which the copies disagree.

    Each column is compared through the min and max of a one-field struct, so
    NULL counts as a value equal to NULL; one partial aggregation pass.
    """
    aggs = [F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files")]
    for c in COMPARED_COLUMNS:
        aggs += [F.min(F.struct(c)).alias(f"lo_{c}"), F.max(F.struct(c)).alias(f"hi_{c}")]
    per_id = copies.groupBy("id").agg(*aggs).filter(F.col("copies") >= 2)
    flags = F.array(*[F.when(~F.col(f"lo_{c}").eqNullSafe(F.col(f"hi_{c}")), F.lit(c))
                      for c in COMPARED_COLUMNS])
    differing = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    return per_id.select("id", "copies", "files", differing.alias("differing"))


def unknown_category_values(silver: DataFrame, genres: DataFrame, countries: DataFrame,
                            languages: DataFrame) -> DataFrame:
    """Genre, country and language names that the API's own lists do not contain.

    Silver is read once: the three list columns are tagged with their kind and
    exploded together.  The API lists are fixed and small, so they are broadcast.
    """
    checks = [("genre", "genres", genres.select(F.col("name").alias("value"))),
              ("country", "production_countries",
               countries.select(F.col("english_name").alias("value"))),
              ("language", "spoken_languages", languages.select(F.col("name").alias("value")))]
    tagged_type = "array<struct<kind:string,value:string>>"

    def tag(kind: str, col: str) -> Column:
        elements = F.transform(usable_elements(col, distinct=True),
                               lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))
        return F.coalesce(elements, F.array().cast(tagged_type))

    tagged = [tag(kind, col) for kind, col, _ in checks]
    used = (silver.select("id", F.explode(F.concat(*tagged)).alias("_u"))
            .select("_u.kind", "_u.value", "id"))
    known = reduce(DataFrame.unionByName,
                   [names.select(F.lit(kind).alias("kind"), "value") for kind, _, names in checks])
    return (used.join(F.broadcast(known), ["kind", "value"], "left_anti")
            .groupBy("kind", "value").agg(F.count(F.lit(1)).alias("films"))
            .orderBy(F.col("films").desc(), "kind", "value"))


def same_title_different_ids(silver: DataFrame) -> DataFrame:
    """Films sharing a cleaned title and release year under different ids."""
    # Silver holds one row per id, so the group's ids are already distinct.
    return (silver.groupBy("title", "year")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"),
                 F.count(F.lit(1)).alias("films"))
            .filter(F.col("films") >= 2))


HISTORY_COLUMNS = ["budget", "revenue", "title", "status"]
# Copies of one film inside one file are scanned in slices of this many lines.
HISTORY_SLICE_LINES = 100_000


def _changed(cols: list[str], prev: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a | b,
                  [~F.col(c).eqNullSafe(prev[c]) for c in cols])


def _starts(df: DataFrame, w: Window) -> DataFrame:
    """Rows that begin a run of equal tracked values in window order."""
    prev = {c: F.lag(c).over(w) for c in HISTORY_COLUMNS}
    flagged = df.withColumn("_start", (F.row_number().over(w) == 1)
                            | _changed(HISTORY_COLUMNS, prev))
    return flagged.filter("_start").drop("_start")


def film_value_history(copies: DataFrame) -> DataFrame:
    """Dated versions of each film's budget, revenue, title and status.

    ``file_name`` and ``line_no`` name the first copy of a version.  Copies are ordered by file time, file name and line.  A version starts at
    a film's first copy and whenever the tracked values differ from the
    previous copy's.  Change candidates are found first within slices of
    ``HISTORY_SLICE_LINES`` lines of one file (every slice's first copy is
    kept as a candidate), so a film that fills much of a file is never ordered
    in one task; the candidates, few per slice, are then ordered per film.
    """
    base = copies.select("id", "file_time", "file_name", "line_no", *HISTORY_COLUMNS) \
        .withColumn("_slice", F.floor(F.col("line_no") / HISTORY_SLICE_LINES))
    w1 = Window.partitionBy("id", "file_name", "_slice").orderBy("line_no")
    candidates = _starts(base, w1)
    w2 = Window.partitionBy("id").orderBy("file_time", "file_name", "line_no")
    starts = _starts(candidates, w2)
    w3 = Window.partitionBy("id").orderBy("file_time", "file_name", "line_no")
    nxt = F.lead("file_time").over(w3)
    return starts.select("id", F.col("file_time").alias("valid_from"), "file_name", "line_no",
                         nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
                         *HISTORY_COLUMNS)


def detail_as_silver(latest: DataFrame, *carried: str) -> DataFrame:
    """Latest detail records in Silver form, with ``valid_at`` = their fetch time.

    Lists are already arrays; an empty or invalid release date is NULL; the
    same validation, trimming, renames and derived columns as Silver apply.
    ``sample_date`` is the UTC date of the fetch.  Columns named in ``carried`` are kept.
    """
    from cinelake.plans.silver import is_valid_film, with_derived
    from cinelake.schemas import SILVER_COLUMNS

    utc_day = F.date_from_unix_date(
        F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    typed = latest.select(
        "adult", "budget", "genres", "id", "overview", "popularity",
        "production_countries", strict_date("release_date").alias("release_date"),
        "revenue", F.col("runtime").try_cast("int").alias("runtime"),
        "spoken_languages", clean_text("status").alias("status"),
        clean_text("title").alias("title"), "video",
        F.col("vote_average").alias("average_vote"),
        F.col("vote_count").try_cast("int").alias("total_votes"),
        F.date_format(utc_day, "yyyy-MM-dd").alias("sample_date"),
        F.col("fetched_at").alias("valid_at"), *carried)
    return with_derived(typed.filter(is_valid_film())).select(*SILVER_COLUMNS, "valid_at", *carried)


DRIFT_COLUMNS = ["budget", "revenue", "runtime", "title", "status", "release_date",
                 "genres", "production_countries"]


def extract_detail_drift(silver: DataFrame, detail_silver: DataFrame) -> DataFrame:
    """Films whose cleaned extract row differs from their newest detail record."""
    old = silver.select("id", *[F.col(c).alias(f"o_{c}") for c in DRIFT_COLUMNS])
    new = detail_silver.select("id", *[F.col(c).alias(f"n_{c}") for c in DRIFT_COLUMNS])
    flags = F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c))
                      for c in DRIFT_COLUMNS])
    changed = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    return (old.join(new, "id", "inner")
            .select("id", changed.alias("changed"),
                    F.col("o_budget").alias("old_budget"), F.col("n_budget").alias("new_budget"),
                    F.col("o_revenue").alias("old_revenue"),
                    F.col("n_revenue").alias("new_revenue"))
            .filter(F.size("changed") > 0))


def catalog_churn(silver: DataFrame, latest_detail: DataFrame,
                  detail_silver: DataFrame) -> DataFrame:
    """Films known from only one of the extracts and the newest valid detail records."""
    a = silver.select("id", F.col("title").alias("a_title"))
    valid_ids = detail_silver.select("id")
    b = latest_detail.join(valid_ids, "id", "left_semi") \
        .select("id", F.col("title").alias("b_title"), F.lit(True).alias("_b"))
    both = a.withColumn("_a", F.lit(True)).join(b, "id", "full_outer")
    return (both.filter(F.col("_a").isNull() | F.col("_b").isNull())
            .select("id",
                    F.when(F.col("_a").isNotNull(), "extracts_only")
                    .otherwise("details_only").alias("side"),
                    F.when(F.col("_a").isNotNull(), F.col("a_title"))
                    .otherwise(F.col("b_title")).alias("title")))
