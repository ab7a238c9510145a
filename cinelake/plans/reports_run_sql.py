"""DuckDB SQL stating the report rows of a whole run from landed responses."""

from __future__ import annotations

from cinelake.plans import reports_sql
from cinelake.plans.audits_sql import DETAIL_SILVER_CTE
from cinelake.plans.landing_sql import EXTRACT_CTE, PARSED_CTE
from cinelake.plans.reports_run import CONTENTS
from cinelake.plans.silver_sql import SILVER_CTE, date_sql

# The details that the extracts hold, newest valid one of each film, as Silver.
_USED_CTE = f"""used AS (
  SELECT DISTINCT d.* FROM crawl_detail d
  JOIN entries e ON e.crawl_id = d.crawl_id AND e.id = d.film_id
  JOIN extract x ON x.crawl_id = e.crawl_id AND x.fetch_year = e.fetch_year
                AND x.page = e.page AND x.pos = e.pos
  WHERE d.title IS NOT NULL AND {date_sql('d.release_date')} IS NOT NULL
)"""
CRAWLED_SILVER_CTE = (
    f"{EXTRACT_CTE}, {_USED_CTE}"
    + DETAIL_SILVER_CTE.removeprefix(PARSED_CTE).replace("FROM parsed", "FROM used")
    + ", silver AS (SELECT * FROM detail_silver)")

CRAWL_TO_REPORTS_RUN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report, CAST(row_number() OVER () AS INTEGER) AS position,
       CAST({label} AS VARCHAR) AS label, CAST({value} AS DOUBLE) AS value
FROM ({getattr(reports_sql, name.upper() + '_SQL').replace(SILVER_CTE, CRAWLED_SILVER_CTE)})"""
    for name, (label, value) in CONTENTS.items())
