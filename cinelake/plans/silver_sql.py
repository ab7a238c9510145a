"""DuckDB SQL stating what the Bronze and Silver layers contain.

These statements run over the landed tables registered as views under their
own names (``film_extracts`` ...).  They are an independent statement of the
layer rules, used to check the Spark plans.  ``ROUND_HALF_UP`` rounds the
decimal text of a double half away from zero, which is how Spark's ``round``
treats doubles.
"""

from __future__ import annotations

AS_OF_LITERAL = "'2024-12-31'"


def round_half_up(expr: str, scale: int = 2) -> str:
    """SQL rounding ``expr`` (a double) half away from zero on its decimal text."""
    return (f"CAST(round(TRY_CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {scale})"
            " AS DOUBLE)")


def whole_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.0)?') "
            f"THEN TRY_CAST(regexp_replace({c}, '\\.0$', '') AS BIGINT) END")


def decimal_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({c} AS FLOAT) END")


def _whole(c: str) -> str:
    return f"{whole_sql(c)} AS {c}"


def _decimal(c: str) -> str:
    return f"{decimal_sql(c)} AS {c}"


def parse_list_sql(c: str) -> str:
    quoted = "(''[^'']*''|\"[^\"]*\")"
    whole = f"\\[\\s*({quoted}(\\s*,\\s*{quoted})*)?\\s*\\]"
    return (f"CASE WHEN regexp_full_match({c}, '{whole}') THEN "
            f"list_transform(regexp_extract_all({c}, '{quoted}'), lambda x: x[2:-2]) END")


def flag_sql(c: str) -> str:
    t = f"lower(trim({c}, ' '))"
    return (f"CASE WHEN {t} IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN {t} IN ('false', 'f', 'no', 'n', '0') THEN false END")


def date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({c} AS DATE) END")


READ_FILE_SQL = ("regexp_full_match(regexp_extract(file_name, '[^/]*$'), "
                 "'movies_data_.*\\.csv')")

# Bronze rows with the source line they came from.
BRONZE_LINEAGE_CTE = f"""bronze_lineage AS (
  SELECT file_name, line_no, file_time, adult, {_whole('budget')}, genres, {_whole('id')},
         overview, {_decimal('popularity')}, production_countries, release_date,
         {_whole('revenue')}, {_whole('runtime')}, spoken_languages, status, title, video,
         {_decimal('vote_average')}, {_whole('vote_count')}, {AS_OF_LITERAL} AS sample_date
  FROM film_extracts
  WHERE {READ_FILE_SQL}
)"""

BRONZE_COLUMNS_SQL = ("adult, budget, genres, id, overview, popularity, production_countries, "
                      "release_date, revenue, runtime, spoken_languages, status, title, video, "
                      "vote_average, vote_count, sample_date")

BRONZE_CTE = f"""{BRONZE_LINEAGE_CTE},
bronze AS (SELECT {BRONZE_COLUMNS_SQL} FROM bronze_lineage)"""

# Valid, typed, normalised copies of each film.
COPIES_CTE = f"""copies AS (
  SELECT file_name, line_no, file_time,
         {flag_sql('adult')} AS adult, budget, {parse_list_sql('genres')} AS genres, id,
         overview, popularity,
         {parse_list_sql('production_countries')} AS production_countries,
         {date_sql('release_date')} AS release_date, revenue,
         TRY_CAST(runtime AS INTEGER) AS runtime,
         {parse_list_sql('spoken_languages')} AS spoken_languages,
         lower(trim(status, ' ')) AS status, lower(trim(title, ' ')) AS title,
         {flag_sql('video')} AS video, vote_average AS average_vote,
         TRY_CAST(vote_count AS INTEGER) AS total_votes, sample_date
  FROM bronze_lineage
  WHERE id IS NOT NULL AND title IS NOT NULL AND {date_sql('release_date')} IS NOT NULL
)"""

SILVER_COLUMNS_SQL = ("adult, budget, genres, id, overview, popularity, production_countries, "
                      "release_date, revenue, runtime, spoken_languages, status, title, video, "
                      "average_vote, total_votes, sample_date, month_name, year, "
                      "profit_percentage")

SILVER_CTE = f"""{BRONZE_CTE},
{COPIES_CTE},
newest AS (
  SELECT * FROM copies
  QUALIFY row_number() OVER (PARTITION BY id
                             ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1
),
silver AS (
  SELECT adult, budget, genres, id, overview, popularity, production_countries, release_date,
         revenue, runtime, spoken_languages, status, title, video, average_vote, total_votes,
         sample_date, monthname(release_date) AS month_name,
         CAST(year(release_date) AS INTEGER) AS year,
         CASE WHEN budget > 0 AND revenue IS NOT NULL
              THEN {round_half_up('(revenue - budget) / budget * 100')} ELSE 0.0 END
           AS profit_percentage,
         file_time AS valid_at
  FROM newest
)"""


def with_silver(body: str) -> str:
    """Prefix a statement over ``silver`` (and ``bronze``, ``copies``) with their CTEs."""
    body = body.strip()
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {SILVER_CTE},\n{body[14:].strip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {SILVER_CTE},\n{body[4:].strip()}"
    return f"WITH {SILVER_CTE}\n{body}"


BRONZE_LOAD_EXTRACTS_SQL = f"WITH {BRONZE_CTE}\nSELECT * FROM bronze"
SILVER_CLEAN_FILMS_SQL = with_silver(f"SELECT {SILVER_COLUMNS_SQL} FROM silver")
