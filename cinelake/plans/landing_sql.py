"""DuckDB SQL stating what the landing replays return.

See :mod:`cinelake.plans.landing` and :mod:`cinelake.plans.crawl`.  A body
counts as a JSON object when it is valid JSON whose top level is an object;
a field of another JSON type than its column reads as NULL.
"""

from __future__ import annotations

from cinelake.plans.silver_sql import round_half_up

_OBJECT = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"


def _int(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract_string(body, '{path}') AS BIGINT) END")


def _float(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(body, '{path}') AS FLOAT) END")


def _bool(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') = 'BOOLEAN' "
            f"THEN CAST(json_extract_string(body, '{path}') AS BOOLEAN) END")


def _text(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(body, '{path}') END")


def _names(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') = 'ARRAY' THEN "
            f"list_transform(json_extract(body, '{path}[*]'), "
            f"lambda x: json_extract_string(x, '$.name')) "
            f"ELSE CAST([] AS VARCHAR[]) END")


RECORD_SQL = ", ".join([
    f"{_bool('$.adult')} AS adult", f"{_int('$.budget')} AS budget",
    f"{_names('$.genres')} AS genres", f"{_int('$.id')} AS id",
    f"{_text('$.overview')} AS overview", f"{_float('$.popularity')} AS popularity",
    f"{_names('$.production_countries')} AS production_countries",
    f"{_text('$.release_date')} AS release_date", f"{_int('$.revenue')} AS revenue",
    f"{_int('$.runtime')} AS runtime", f"{_names('$.spoken_languages')} AS spoken_languages",
    f"{_text('$.status')} AS status", f"{_text('$.title')} AS title",
    f"{_bool('$.video')} AS video", f"{_float('$.vote_average')} AS vote_average",
    f"{_int('$.vote_count')} AS vote_count",
])
RECORD_COLUMNS = ("adult, budget, genres, id, overview, popularity, production_countries, "
                  "release_date, revenue, runtime, spoken_languages, status, title, video, "
                  "vote_average, vote_count")

PARSED_CTE = f"""parsed AS (
  SELECT request_id, crawl_id, film_id, fetched_at, {RECORD_SQL}
  FROM (SELECT * FROM detail_responses WHERE http_status = 200 AND {_OBJECT}
        QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
)"""

CRAWL_DETAIL_CTE = f"""{PARSED_CTE},
crawl_detail AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY crawl_id, film_id
                             ORDER BY fetched_at DESC, request_id DESC) = 1
)"""

WALK_CTE = f"""pages AS (
  SELECT * FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY crawl_id, fetch_year, page
                             ORDER BY fetched_at, request_id) = 1
),
marked AS (
  SELECT *, http_status = 200 AND {_OBJECT} AS good,
         row_number() OVER (PARTITION BY crawl_id, fetch_year ORDER BY page) AS rn
  FROM pages
),
flags AS (
  SELECT *, (NOT good OR page <> rn) AS failed,
         good AND page >= coalesce(CASE WHEN good THEN {_int('$.total_pages')} END, 0)
           AS ends
  FROM marked
),
walk AS (
  SELECT *, min(CASE WHEN failed THEN page END) OVER (PARTITION BY crawl_id, fetch_year)
              AS first_fail,
            min(CASE WHEN ends THEN page END) OVER (PARTITION BY crawl_id, fetch_year)
              AS first_end
  FROM flags
),
walked AS (
  SELECT *, (first_fail IS NULL OR page < first_fail)
            AND (first_end IS NULL OR page <= first_end) AS taken
  FROM walk
),
entries AS (
  SELECT crawl_id, fetch_year, page, CAST(pos AS INTEGER) AS pos,
         TRY_CAST(json_extract_string(body, '$.results[' || pos || '].id') AS BIGINT) AS id,
         CASE WHEN json_type(body, '$.results[' || pos || '].title') = 'VARCHAR'
              THEN json_extract_string(body, '$.results[' || pos || '].title') END AS title,
         CASE WHEN json_type(body, '$.results[' || pos || '].release_date') = 'VARCHAR'
              THEN json_extract_string(body, '$.results[' || pos || '].release_date') END
           AS release_date
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(body, '$.results') = 'ARRAY'
                                         THEN json_array_length(body, '$.results')
                                         ELSE 0 END AS BIGINT))) AS pos
        FROM walked WHERE taken)
)"""

FLATTEN_LISTING_PAGES_SQL = f"""WITH {WALK_CTE}
SELECT crawl_id, fetch_year, page, pos, id FROM entries"""

PARSE_DETAIL_RESPONSES_SQL = f"""WITH {PARSED_CTE}
SELECT * FROM parsed"""

FILM_LATEST_DETAIL_SQL = f"""WITH {PARSED_CTE}
SELECT id, request_id, crawl_id, film_id, fetched_at, adult, budget, genres, overview,
       popularity, production_countries, release_date, revenue, runtime, spoken_languages,
       status, title, video, vote_average, vote_count
FROM parsed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC) = 1"""

DETAIL_STATUS_SUMMARY_SQL = f"""WITH d AS (
  SELECT request_id, crawl_id, film_id, http_status,
         http_status = 200 AND NOT {_OBJECT} AS bad
  FROM detail_responses QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
s AS (SELECT crawl_id, http_status, count(*) AS requests, count(DISTINCT film_id) AS films,
             count(*) FILTER (WHERE bad) AS unparseable
      FROM d GROUP BY crawl_id, http_status)
SELECT *, {round_half_up('requests / sum(requests) OVER (PARTITION BY crawl_id) * 100')}
       AS share_pct
FROM s"""

_LAG = "(epoch_us(landed_at) - epoch_us(fetched_at))"
LATE_LANDED_RESPONSES_SQL = f"""SELECT 'listing' AS source, request_id, crawl_id, fetched_at,
       landed_at, CAST(floor({_LAG} / 1000000) AS BIGINT) AS lag_seconds
FROM listing_pages WHERE {_LAG} > 3600000000
UNION ALL
SELECT * FROM (
  SELECT DISTINCT 'detail' AS source, request_id, crawl_id, fetched_at, landed_at,
         CAST(floor({_LAG} / 1000000) AS BIGINT) AS lag_seconds
  FROM detail_responses WHERE {_LAG} > 3600000000)"""

LISTING_REPEATED_IDS_SQL = f"""WITH {WALK_CTE}
SELECT crawl_id, id, count(*) AS occurrences, count(DISTINCT (fetch_year, page)) AS pages,
       count(DISTINCT fetch_year) AS years
FROM entries GROUP BY crawl_id, id HAVING count(*) > 1
ORDER BY occurrences DESC, crawl_id, id"""

CRAWL_LOSS_REPORT_SQL = f"""WITH {WALK_CTE}, {CRAWL_DETAIL_CTE},
p AS (SELECT crawl_id, fetch_year, count(*) FILTER (WHERE taken) AS pages_taken,
             count(*) FILTER (WHERE NOT taken) AS pages_lost
      FROM walked GROUP BY crawl_id, fetch_year),
o AS (SELECT e.crawl_id, e.fetch_year, count(*) AS listed,
             count(*) FILTER (WHERE d.film_id IS NULL) AS details_missing
      FROM entries e LEFT JOIN crawl_detail d ON d.crawl_id = e.crawl_id AND d.film_id = e.id
      GROUP BY e.crawl_id, e.fetch_year)
SELECT p.crawl_id, p.fetch_year, p.pages_taken, p.pages_lost,
       coalesce(o.listed, 0) AS listed, coalesce(o.details_missing, 0) AS details_missing,
       coalesce(o.listed, 0) - coalesce(o.details_missing, 0) AS extracted
FROM p LEFT JOIN o USING (crawl_id, fetch_year)"""

EXTRACT_CTE = f"""{WALK_CTE}, {CRAWL_DETAIL_CTE},
extract AS (
  SELECT * FROM (
    SELECT e.crawl_id, e.fetch_year, e.page, e.pos, d.adult, d.budget, d.genres, d.id,
           d.overview, d.popularity, d.production_countries, d.release_date, d.revenue,
           d.runtime, d.spoken_languages, d.status, d.title, d.video, d.vote_average,
           d.vote_count,
           row_number() OVER (PARTITION BY e.crawl_id
                              ORDER BY e.fetch_year DESC, e.page, e.pos) AS n
    FROM entries e JOIN crawl_detail d ON d.crawl_id = e.crawl_id AND d.film_id = e.id
    WHERE e.fetch_year BETWEEN 1970 AND 2024)
  WHERE n <= 106632
)"""

CRAWL_EXTRACT_FROM_LANDING_SQL = f"""WITH {EXTRACT_CTE}
SELECT crawl_id, fetch_year, page, pos, {RECORD_COLUMNS} FROM extract"""

EXTRACT_ROWS_PER_YEAR_SQL = f"""WITH {EXTRACT_CTE},
years AS (SELECT c.crawl_id, CAST(y.year AS INTEGER) AS fetch_year
          FROM (SELECT DISTINCT crawl_id FROM listing_pages) c,
               (SELECT unnest(generate_series(1970, 2024)) AS year) y),
counts AS (SELECT y.crawl_id, y.fetch_year, count(x.n) AS records
           FROM years y LEFT JOIN extract x USING (crawl_id, fetch_year)
           GROUP BY y.crawl_id, y.fetch_year),
run AS (SELECT *, coalesce(sum(records) OVER (PARTITION BY crawl_id ORDER BY fetch_year DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM counts)
SELECT crawl_id, fetch_year, records FROM run WHERE before < 106632"""

LISTING_DETAIL_MISMATCH_SQL = f"""WITH {WALK_CTE}, {CRAWL_DETAIL_CTE}
SELECT e.crawl_id, e.id, e.title AS listing_title, d.title AS detail_title,
       e.release_date AS listing_release_date, d.release_date AS detail_release_date
FROM entries e JOIN crawl_detail d ON d.crawl_id = e.crawl_id AND d.film_id = e.id
WHERE e.title IS DISTINCT FROM d.title OR e.release_date IS DISTINCT FROM d.release_date
QUALIFY row_number() OVER (PARTITION BY e.crawl_id, e.id
                           ORDER BY e.fetch_year DESC, e.page, e.pos) = 1"""

DETAIL_RETRY_OUTCOMES_SQL = f"""WITH r AS (
  SELECT request_id, crawl_id, film_id, http_status, fetched_at,
         http_status = 200 AND {_OBJECT} AS usable
  FROM detail_responses QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
f AS (
  SELECT crawl_id, film_id,
         arg_min(http_status, (fetched_at, request_id)) AS first_status,
         arg_min(usable, (fetched_at, request_id)) AS first_usable,
         count(*) AS requests, bool_or(usable) AS any_usable
  FROM r GROUP BY crawl_id, film_id
)
SELECT crawl_id, first_status, count(*) AS films,
       count(*) FILTER (WHERE requests > 1) AS retried,
       count(*) FILTER (WHERE NOT first_usable AND any_usable) AS recovered,
       count(*) FILTER (WHERE NOT any_usable) AS unresolved
FROM f GROUP BY crawl_id, first_status"""

STREAM_FETCH_STATUS_WINDOWS_SQL = f"""WITH d AS (
  SELECT * FROM detail_responses QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, http_status,
       count(*) FILTER (WHERE {_LAG} <= 86400000000) AS requests,
       count(*) FILTER (WHERE {_LAG} > 86400000000) AS late
FROM d GROUP BY window_start, http_status"""

STREAM_LISTING_PROGRESS_SQL = f"""WITH {WALK_CTE},
landed AS (
  SELECT crawl_id, fetch_year, count(DISTINCT page) AS pages_landed,
         count(DISTINCT page) FILTER (WHERE http_status = 200) AS pages_ok,
         CAST(max(CASE WHEN http_status = 200 AND {_OBJECT} THEN {_int('$.total_pages')} END)
              AS INTEGER) AS total_pages
  FROM listing_pages GROUP BY crawl_id, fetch_year
),
last_taken AS (
  SELECT crawl_id, fetch_year, count(*) AS pages_taken,
         arg_max(page, page) AS last_page,
         arg_max({_int('$.total_pages')}, page) AS last_total
  FROM walked WHERE taken GROUP BY crawl_id, fetch_year
)
SELECT l.crawl_id, l.fetch_year, l.pages_landed, l.pages_ok, l.total_pages,
       coalesce(t.pages_taken, 0) AS pages_taken,
       coalesce(t.last_total IS NOT NULL AND t.last_page >= t.last_total, false) AS complete
FROM landed l LEFT JOIN last_taken t USING (crawl_id, fetch_year)"""

BACKFILL_LOST_FILMS_SQL = f"""WITH {WALK_CTE},
usable AS (
  SELECT DISTINCT crawl_id, film_id FROM detail_responses WHERE http_status = 200 AND {_OBJECT}
),
record AS (
  SELECT film_id, {RECORD_SQL} FROM detail_backfill WHERE http_status = 200 AND {_OBJECT}
  QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT e.crawl_id, e.fetch_year, e.page, e.pos, r.* EXCLUDE (film_id)
FROM entries e JOIN record r ON e.id = r.film_id
WHERE e.fetch_year BETWEEN 1970 AND 2024
  AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.crawl_id = e.crawl_id AND u.film_id = e.id)"""

_TYPE_NAMES = {"VARCHAR": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object",
               "NULL": "null"}
_TYPE_CASES = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _TYPE_NAMES.items())

DETAIL_FIELD_TYPES_SQL = f"""WITH record AS (
  SELECT 'crawl' AS source, request_id, body FROM detail_responses
  WHERE http_status = 200 AND {_OBJECT}
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
  UNION ALL
  SELECT 'backfill', request_id, body FROM detail_backfill WHERE http_status = 200 AND {_OBJECT}
),
typed AS (
  SELECT source, field, CASE WHEN json_type(body, '$.' || field) IS NULL THEN 'absent'
    ELSE CASE json_type(body, '$.' || field) {_TYPE_CASES} ELSE 'number' END END AS json_type
  FROM record, (SELECT unnest(string_split('{RECORD_COLUMNS}', ', ')) AS field)
)
SELECT source, field, json_type, count(*) AS records, json_type = CASE
    WHEN field IN ('adult', 'video') THEN 'boolean'
    WHEN field IN ('genres', 'production_countries', 'spoken_languages') THEN 'array'
    WHEN field IN ('overview', 'release_date', 'status', 'title') THEN 'string'
    ELSE 'number' END AS expected
FROM typed GROUP BY ALL"""

_RELOADED_COLUMNS = ", ".join(
    f"nullif({c}, '') AS {c}" if c in ("overview", "release_date", "status", "title") else c
    for c in RECORD_COLUMNS.split(", "))

# Extract files hold the crawl's records and the backfilled ones; an empty cell is NULL.
RELOAD_CRAWL_EXTRACTS_SQL = f"""SELECT crawl_id, fetch_year, {_RELOADED_COLUMNS}
FROM (({CRAWL_EXTRACT_FROM_LANDING_SQL}) UNION ALL BY NAME ({BACKFILL_LOST_FILMS_SQL}))"""
