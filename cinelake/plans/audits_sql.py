"""DuckDB SQL stating what the extract audits return (see :mod:`cinelake.plans.audits`)."""

from __future__ import annotations

from cinelake.plans.landing_sql import PARSED_CTE
from cinelake.plans.silver_sql import (
    READ_FILE_SQL,
    SILVER_COLUMNS_SQL,
    date_sql,
    decimal_sql,
    flag_sql,
    parse_list_sql,
    round_half_up,
    whole_sql,
    with_silver,
)

_COPY_SUFFIX = "' \\([0-9]+\\)\\.csv$'"

EXTRACT_FILE_INVENTORY_SQL = f"""SELECT file_name, count(*) AS rows, max(file_time) AS file_time,
       CAST(nullif(regexp_extract(regexp_extract(file_name, '[^/]*$'),
                                  'movies_data_([0-9]{{4}})', 1), '') AS INTEGER) AS fetch_year,
       {READ_FILE_SQL} AS read,
       CASE WHEN {READ_FILE_SQL} AND regexp_matches(file_name, {_COPY_SUFFIX})
            THEN regexp_replace(file_name, {_COPY_SUFFIX}, '.csv') END AS duplicate_of
FROM film_extracts GROUP BY file_name"""

SILVER_REJECTED_ROWS_SQL = with_silver(f"""SELECT * FROM (
  SELECT file_name, line_no, id, title, release_date,
         CASE WHEN id IS NULL THEN 'missing_id'
              WHEN title IS NULL THEN 'missing_title'
              WHEN release_date IS NOT NULL AND {date_sql('release_date')} IS NULL
                THEN 'bad_release_date'
              WHEN release_date IS NULL THEN 'missing_release_date' END AS reason
  FROM bronze_lineage)
WHERE reason IS NOT NULL""")


def _unknown(kind: str, col: str, known: str) -> str:
    return f"""SELECT DISTINCT '{kind}' AS kind, v AS value, id
  FROM (SELECT unnest({col}) AS v, id FROM silver)
  WHERE v IS NOT NULL AND v <> '' AND v NOT IN ({known})"""


UNKNOWN_CATEGORY_VALUES_SQL = with_silver(f"""WITH u AS (
  {_unknown('genre', 'genres', 'SELECT name FROM genre_list')}
  UNION ALL
  {_unknown('country', 'production_countries', 'SELECT english_name FROM country_list')}
  UNION ALL
  {_unknown('language', 'spoken_languages', 'SELECT name FROM language_list')}
)
SELECT kind, value, count(*) AS films FROM u GROUP BY kind, value
ORDER BY films DESC, kind, value""")

SAME_TITLE_DIFFERENT_IDS_SQL = with_silver("""SELECT title, year, list_sort(list(DISTINCT id)) AS ids,
       count(DISTINCT id) AS films
FROM silver GROUP BY title, year HAVING count(DISTINCT id) >= 2""")

_CASTS = ([(c, whole_sql(c)) for c in ["budget", "id", "revenue", "runtime", "vote_count"]]
          + [(c, decimal_sql(c)) for c in ["popularity", "vote_average"]]
          + [(c, flag_sql(c)) for c in ["adult", "video"]]
          + [("release_date", date_sql("release_date"))]
          + [(c, parse_list_sql(c)) for c in ["genres", "production_countries",
                                              "spoken_languages"]])
_WHOLE = {"budget", "id", "revenue", "runtime", "vote_count"}


def _cast_row(c: str, conv: str) -> str:
    written = (f"count(*) FILTER (WHERE {c} LIKE '%.0' AND ({conv}) IS NOT NULL)"
               if c in _WHOLE else "CAST(0 AS BIGINT)")
    return (f"SELECT '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({conv}) IS NULL) AS failures, "
            f"{written} AS float_written FROM read_rows")


BRONZE_CAST_FAILURES_SQL = (f"WITH read_rows AS (SELECT * FROM film_extracts WHERE {READ_FILE_SQL})\n"
                            + "\nUNION ALL\n".join(_cast_row(c, conv) for c, conv in _CASTS))

_COMPARED = ["adult", "budget", "genres", "overview", "popularity", "production_countries",
             "release_date", "revenue", "runtime", "spoken_languages", "status", "title",
             "video", "average_vote", "total_votes"]


def _differs(c: str) -> str:
    return (f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
            f"THEN '{c}' END")


FILM_COPY_CONFLICTS_SQL = with_silver(f"""SELECT id, count(*) AS copies,
       count(DISTINCT file_name) AS files,
       list_sort(list_filter([{', '.join(_differs(c) for c in _COMPARED)}],
                             lambda x: x IS NOT NULL)) AS differing
FROM copies GROUP BY id HAVING count(*) >= 2""")

FILM_VALUE_HISTORY_SQL = with_silver("""WITH l AS (
  SELECT id, file_time, file_name, line_no, budget, revenue, title, status,
         row_number() OVER w AS rn, lag(budget) OVER w AS pb, lag(revenue) OVER w AS pr,
         lag(title) OVER w AS pt, lag(status) OVER w AS ps
  FROM copies WINDOW w AS (PARTITION BY id ORDER BY file_time, file_name, line_no)
),
s AS (
  SELECT * FROM l
  WHERE rn = 1 OR budget IS DISTINCT FROM pb OR revenue IS DISTINCT FROM pr
        OR title IS DISTINCT FROM pt OR status IS DISTINCT FROM ps
)
SELECT id, file_time AS valid_from, file_name, line_no,
       lead(file_time) OVER w2 AS valid_to, lead(file_time) OVER w2 IS NULL AS is_current,
       budget, revenue, title, status
FROM s WINDOW w2 AS (PARTITION BY id ORDER BY file_time, file_name, line_no)""")

DETAIL_SILVER_CTE = f"""{PARSED_CTE},
latest_detail AS (
  SELECT * FROM parsed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC) = 1
),
detail_typed AS (
  SELECT adult, budget, genres, id, overview, popularity, production_countries,
         {date_sql('release_date')} AS release_date, revenue,
         TRY_CAST(runtime AS INTEGER) AS runtime, spoken_languages,
         lower(trim(status, ' ')) AS status, lower(trim(title, ' ')) AS title, video,
         vote_average AS average_vote, TRY_CAST(vote_count AS INTEGER) AS total_votes,
         strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS sample_date,
         fetched_at AS valid_at
  FROM latest_detail
),
detail_silver AS (
  SELECT adult, budget, genres, id, overview, popularity, production_countries, release_date,
         revenue, runtime, spoken_languages, status, title, video, average_vote, total_votes,
         sample_date, monthname(release_date) AS month_name,
         CAST(year(release_date) AS INTEGER) AS year,
         CASE WHEN budget > 0 AND revenue IS NOT NULL
              THEN {round_half_up('(revenue - budget) / budget * 100')} ELSE 0.0 END
           AS profit_percentage,
         valid_at
  FROM detail_typed
  WHERE id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL
)"""

_DRIFT = ["budget", "revenue", "runtime", "title", "status", "release_date", "genres",
          "production_countries"]

EXTRACT_DETAIL_DRIFT_SQL = with_silver(f"""WITH {DETAIL_SILVER_CTE},
pairs AS (
  SELECT s.id, list_sort(list_filter([{', '.join(
      f"CASE WHEN s.{c} IS DISTINCT FROM d.{c} THEN '{c}' END" for c in _DRIFT)}],
      lambda x: x IS NOT NULL)) AS changed,
         s.budget AS old_budget, d.budget AS new_budget,
         s.revenue AS old_revenue, d.revenue AS new_revenue
  FROM silver s JOIN detail_silver d USING (id)
)
SELECT * FROM pairs WHERE len(changed) > 0""")

CATALOG_CHURN_SQL = with_silver(f"""WITH {DETAIL_SILVER_CTE},
b AS (SELECT l.id, l.title FROM latest_detail l JOIN detail_silver d USING (id))
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NOT NULL THEN 'extracts_only' ELSE 'details_only' END AS side,
       CASE WHEN a.id IS NOT NULL THEN a.title ELSE b.title END AS title
FROM silver a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL""")

SILVER_UPSERT_FROM_DETAILS_SQL = with_silver(f"""WITH {DETAIL_SILVER_CTE},
rows AS (
  SELECT {SILVER_COLUMNS_SQL}, valid_at, 0 AS src FROM silver
  UNION ALL
  SELECT {SILVER_COLUMNS_SQL}, valid_at, 1 AS src FROM detail_silver
)
SELECT {SILVER_COLUMNS_SQL} FROM rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_at DESC, src DESC) = 1""")

REMOVE_DELETED_FILMS_SQL = with_silver("""WITH answers AS (
  SELECT DISTINCT film_id, http_status, fetched_at, request_id FROM detail_responses
  WHERE http_status IN (200, 404)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY fetched_at, request_id) AS n
  FROM answers
),
last_200 AS (SELECT film_id, max(n) AS n FROM numbered WHERE http_status = 200 GROUP BY film_id)
SELECT s.id, any_value(s.title) AS title,
       max(a.fetched_at) FILTER (WHERE a.http_status = 200) AS last_found,
       min(a.fetched_at) FILTER (WHERE a.n > coalesce(l.n, 0)) AS gone_since
FROM silver s JOIN numbered a ON s.id = a.film_id LEFT JOIN last_200 l ON l.film_id = a.film_id
GROUP BY s.id HAVING max(a.n) > coalesce(max(l.n), 0)""")
