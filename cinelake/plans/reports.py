"""Reports over the Silver film table.

Each report is a DataFrame → DataFrame function.  Aggregations are plain
``groupBy``/``agg`` plans, so Spark combines partial results before the
shuffle and a dominant country or genre never lands whole on one task.
Top-k reports end in an ordered limit, which Spark runs as a per-partition
top-k followed by a small merge.  Ties are always broken explicitly, so
every result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import pooled_return, round_half_up
from cinelake.functions.text import words
from cinelake.operators.lists import element_pairs, explode_elements
from cinelake.operators.ranking import top_k, top_k_per_group, with_share


def _totals(group_df, count_alias: str, count_col: F.Column | None = None):
    """Pooled budget, revenue, profit and return of each group."""
    cnt = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return (group_df.agg(F.try_sum("budget").alias("total_budget"),
                         F.try_sum("revenue").alias("total_revenue"),
                         cnt.alias(count_alias))
            .withColumn("profit", F.try_subtract("total_revenue", "total_budget"))
            .withColumn("profit_percentage",
                        pooled_return("total_revenue", "total_budget")))


# --- the seven catalogue reports -------------------------------------------

def top_countries_by_count(silver: DataFrame, k: int = 10,
                           empty_label: str | None = None) -> DataFrame:
    """Films per production country, largest first; a co-production counts for each country."""
    counts = (explode_elements(silver, "production_countries", "country", [],
                               empty_label=empty_label)
              .groupBy("country").agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, k, [F.col("count").desc(), F.col("country").asc()])


def top_films_by_budget(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k largest budgets, with revenue and profit percentage."""
    return top_k(silver, k, [F.col("budget").desc_nulls_last(), F.col("id").asc()]) \
        .select("title", "budget", "revenue", "profit_percentage")


def top_films_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k largest revenues, with budget and profit percentage."""
    return top_k(silver, k, [F.col("revenue").desc_nulls_last(), F.col("id").asc()]) \
        .select("title", "budget", "revenue", "profit_percentage")


def releases_by_month(silver: DataFrame) -> DataFrame:
    """Films per calendar month with all years pooled, busiest month first."""
    return (silver.groupBy("month_name").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("month_name").asc()))


def top_genre_share(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k most common genres, each as a share of those k."""
    counts = (explode_elements(silver, "genres", "genre", [])
              .groupBy("genre").agg(F.count(F.lit(1)).alias("count")))
    top = top_k(counts, k, [F.col("count").desc(), F.col("genre").asc()])
    return with_share(top, "count").orderBy(F.col("count").desc(), F.col("genre").asc())


def genre_count_by_year(silver: DataFrame, genre: str = "Drama") -> DataFrame:
    """Films of one genre (exact match) per release year, oldest first."""
    return (explode_elements(silver, "genres", "genre", ["year"])
            .filter(F.col("genre") == F.lit(genre))
            .groupBy("year").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("year"))


def country_profitability(silver: DataFrame, k: int = 10,
                          empty_label: str | None = None) -> DataFrame:
    """Countries ranked by pooled return on budget; each gets a co-production's full amounts."""
    per_country = country_totals(silver, empty_label)
    return top_k(per_country, k, [F.col("profit_percentage").desc_nulls_last(),
                                  F.col("country").asc()])


def country_totals(silver: DataFrame, empty_label: str | None = None) -> DataFrame:
    rows = explode_elements(silver, "production_countries", "country",
                            ["budget", "revenue", "id"], empty_label=empty_label)
    return _totals(rows.groupBy("country"), "total_movies", F.col("id")).select(
        "country", "total_budget", "total_revenue", "profit", "profit_percentage",
        "total_movies")


def country_report(silver: DataFrame, empty_label: str = "Other") -> DataFrame:
    """Every country's films and pooled return with its place by either; films that list no
    country count under ``empty_label``.

    The ranks number the few countries, after all films are summed up.
    """
    by_count = Window.orderBy(F.col("total_movies").desc(), "country")
    by_return = Window.orderBy(F.col("profit_percentage").desc_nulls_last(), "country")
    return country_totals(silver, empty_label).select(
        "country", "total_movies", "total_budget", "total_revenue", "profit", "profit_percentage",
        F.row_number().over(by_count).alias("count_rank"),
        F.row_number().over(by_return).alias("return_rank"))


# --- further reports --------------------------------------------------------

def country_films_by_year(silver: DataFrame) -> DataFrame:
    """Films per production country and release year."""
    return (explode_elements(silver, "production_countries", "country", ["year"])
            .groupBy("country", "year").agg(F.count(F.lit(1)).alias("films")))


def genre_profitability(silver: DataFrame) -> DataFrame:
    """Pooled budget, revenue, profit and return per genre."""
    rows = explode_elements(silver, "genres", "genre", ["budget", "revenue"])
    return _totals(rows.groupBy("genre"), "total_movies").select(
        "genre", "total_budget", "total_revenue", "profit", "profit_percentage",
        "total_movies")


def yearly_financial_totals(silver: DataFrame) -> DataFrame:
    """Films, budget and revenue totals and the pooled return per release year."""
    return (_totals(silver.groupBy("year"), "films")
            .select("year", "films", "total_budget", "total_revenue", "profit",
                    "profit_percentage")
            .orderBy("year"))


def releases_by_year_month(silver: DataFrame) -> DataFrame:
    """Releases per year and month (the calendar behind ``releases_by_month``)."""
    return (silver.groupBy("year", F.month("release_date").alias("month"))
            .agg(F.first("month_name").alias("month_name"),
                 F.count(F.lit(1)).alias("count"))
            .orderBy("year", "month"))


def top_films_per_genre_by_revenue(silver: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-grossing films within every genre."""
    rows = explode_elements(silver, "genres", "genre", ["id", "title", "revenue"],
                            distinct=True)
    ranked = top_k_per_group(rows, ["genre"], k,
                             [F.col("revenue").desc_nulls_last(), F.col("id").asc()])
    return ranked.select("genre", "rank", "id", "title", "revenue")


def coproduction_country_pairs(silver: DataFrame) -> DataFrame:
    """Films per unordered pair of co-producing countries."""
    return (element_pairs(silver, "production_countries", [], "country_a", "country_b")
            .groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("films")))


def genre_pair_counts(silver: DataFrame) -> DataFrame:
    """Films per unordered pair of genres given to the same film."""
    return (element_pairs(silver, "genres", [], "genre_a", "genre_b")
            .groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("films")))


def top_spoken_languages(silver: DataFrame, k: int = 10) -> DataFrame:
    """Spoken languages by the number of films using them, the k largest."""
    counts = (explode_elements(silver, "spoken_languages", "language", [])
              .groupBy("language").agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, k, [F.col("count").desc(), F.col("language").asc()])


def runtime_distribution(silver: DataFrame, width: int = 30) -> DataFrame:
    """Films per runtime band of ``width`` minutes; unknown runtimes get a NULL band."""
    band = (F.floor(F.col("runtime") / width) * width).cast("int")
    return (silver.groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("films"))
            .orderBy(F.col("band_start").asc_nulls_first()))


def genre_rating_summary(silver: DataFrame) -> DataFrame:
    """Per genre: films, rated films, plain and vote-weighted mean rating."""
    rows = explode_elements(silver, "genres", "genre", ["average_vote", "total_votes"],
                            distinct=True)
    rated = (F.col("total_votes") > 0) & F.col("average_vote").isNotNull()
    vote = F.when(rated, F.col("average_vote").cast("double"))
    votes = F.when(rated, F.col("total_votes").cast("double"))
    return (rows.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.count(vote).alias("rated_films"),
                 F.avg(vote).alias("mean_vote"),
                 (F.sum(vote * votes) / F.sum(votes)).alias("weighted_vote")))


def top_country_share(silver: DataFrame, k: int = 10) -> DataFrame:
    """Each of the k leading countries' share of the films those k count."""
    return (with_share(top_countries_by_count(silver, k), "count")
            .orderBy(F.col("count").desc(), F.col("country").asc()))


def country_profitability_with_codes(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Every country's pooled totals with its ISO code from the API's country list.

    The country list is a fixed API list (a few dozen rows), so it is broadcast.
    """
    codes = countries.select(F.col("english_name").alias("country"), "iso_3166_1")
    return (country_totals(silver)
            .join(F.broadcast(codes), "country", "left")
            .select("country", "iso_3166_1", "total_budget", "total_revenue", "profit",
                    "profit_percentage", "total_movies"))


def budget_coverage_by_year(silver: DataFrame) -> DataFrame:
    """Per release year, how many films have a known (positive) budget and revenue."""
    has_b, has_r = F.col("budget") > 0, F.col("revenue") > 0
    return (silver.groupBy("year")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.count_if(has_b).alias("with_budget"),
                 F.count_if(has_r).alias("with_revenue"),
                 F.count_if(has_b & has_r).alias("with_both"))
            .withColumn("budget_coverage_pct",
                        round_half_up(F.col("with_budget") / F.col("films") * 100, 2))
            .orderBy("year"))


DECADES = [1970, 1980, 1990, 2000, 2010, 2020]


def genre_by_decade_matrix(silver: DataFrame) -> DataFrame:
    """Genre counts by release decade, one column per decade (d1970 .. d2020)."""
    rows = explode_elements(silver, "genres", "genre", ["year"])
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    in_range = F.col("year").between(DECADES[0], DECADES[-1] + 9)
    return (rows.groupBy("genre")
            .agg(*[F.count_if(in_range & (decade == d)).alias(f"d{d}") for d in DECADES]))


def country_year_budget_rollup(silver: DataFrame) -> DataFrame:
    """Budget totals per country and year, with country subtotals and a grand total."""
    rows = explode_elements(silver, "production_countries", "country", ["year", "budget"])
    gid = F.grouping_id("country", "year")
    return (rows.rollup("country", "year")
            .agg(F.try_sum("budget").alias("total_budget"),
                 F.count(F.lit(1)).alias("films"), gid.alias("_g"))
            .select(F.when(F.col("_g") == 0, "country_year")
                    .when(F.col("_g") == 1, "country").otherwise("all").alias("level"),
                    "country", "year", "total_budget", "films"))


def _filled_years(counts: DataFrame, group: list[str]) -> DataFrame:
    """Every year from each group's first to last year, with counts (0 for gaps).

    One pass over ``counts``: each year also emits the missing years up to the
    group's next year, so the counts are computed once, not joined back.
    """
    w = Window.partitionBy(*group).orderBy("year")
    upto = F.coalesce(F.lead("year").over(w), F.col("year") + 1) - 1
    return (counts.withColumn("_upto", upto)
            .select(*group, "count",
                    F.posexplode(F.sequence(F.col("year"), F.col("_upto"))).alias("_i", "year"))
            .select(*group, "year",
                    F.when(F.col("_i") == 0, F.col("count")).otherwise(F.lit(0))
                    .cast("bigint").alias("count")))


def genre_count_yoy_change(silver: DataFrame, genre: str = "Drama") -> DataFrame:
    """Year-on-year change of one genre's yearly count, gap years filled with 0."""
    counts = genre_count_by_year(silver, genre).withColumn("_g", F.lit(genre))
    filled = _filled_years(counts, ["_g"])
    w = Window.partitionBy("_g").orderBy("year")
    prev = F.lag("count").over(w)
    return (filled.withColumn("_prev", prev)
            .select("year", "count",
                    (F.col("count") - F.col("_prev")).alias("change"),
                    round_half_up(F.try_divide(F.col("count") - F.col("_prev"),
                                               F.when(F.col("_prev") != 0, F.col("_prev")))
                                  * 100, 2).alias("change_pct"))
            .orderBy("year"))


def genre_rolling_three_year(silver: DataFrame) -> DataFrame:
    """Each genre's yearly count and its three-year rolling sum, gap years filled."""
    counts = (explode_elements(silver, "genres", "genre", ["year"])
              .groupBy("genre", "year").agg(F.count(F.lit(1)).alias("count")))
    filled = _filled_years(counts, ["genre"])
    w = Window.partitionBy("genre").orderBy("year").rowsBetween(-2, 0)
    return filled.select("genre", "year", "count",
                         F.sum("count").over(w).alias("rolling_3"))


def overview_top_words(silver: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent overview words, with occurrences and films using each."""
    # A film is one row.  Its words are sorted, so equal ones are neighbours and the first of
    # them counts the film; tasks then hold one count for each word, not for each word and film.
    sorted_words = silver.select(F.sort_array(words("overview")).alias("w"))
    uses = sorted_words.select(F.explode(F.transform("w", lambda word, i: F.struct(
        word.alias("word"), (~word.eqNullSafe(F.get("w", i - 1))).alias("first")))).alias("use"))
    counts = uses.groupBy("use.word").agg(F.count(F.lit(1)).alias("count"),
                                          F.count_if("use.first").alias("films"))
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])


def top_films_by_votes(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most-voted films with their average rating."""
    return top_k(silver, k, [F.col("total_votes").desc_nulls_last(), F.col("id").asc()]) \
        .select("id", "title", "total_votes", "average_vote")


def top_films_by_profit_percentage(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k highest returns on budget among films with known budget and revenue."""
    known = silver.filter((F.col("budget") > 0) & (F.col("revenue") > 0))
    return top_k(known, k, [F.col("profit_percentage").desc(), F.col("id").asc()]) \
        .select("id", "title", "budget", "revenue", "profit_percentage")


def films_by_status(silver: DataFrame) -> DataFrame:
    """Films per cleaned release status; NULL status is its own row."""
    return (silver.groupBy("status").agg(F.count(F.lit(1)).alias("films"))
            .orderBy(F.col("films").desc(), F.col("status").asc_nulls_first()))
