"""DuckDB SQL stating the rows each output of the refresh run stores."""

from __future__ import annotations

from cinelake.plans import reports_sql, silver_sql

_OUTPUTS = {
    "bronze_load_extracts": silver_sql.BRONZE_LOAD_EXTRACTS_SQL,
    "silver_clean_films": silver_sql.SILVER_CLEAN_FILMS_SQL,
    "top_countries_by_count": reports_sql.TOP_COUNTRIES_BY_COUNT_SQL,
    "top_films_by_budget": reports_sql.TOP_FILMS_BY_BUDGET_SQL,
    "top_films_by_revenue": reports_sql.TOP_FILMS_BY_REVENUE_SQL,
    "releases_by_month": reports_sql.RELEASES_BY_MONTH_SQL,
    "top_genre_share": reports_sql.TOP_GENRE_SHARE_SQL,
    "genre_count_by_year": reports_sql.GENRE_COUNT_BY_YEAR_SQL,
    "country_profitability": reports_sql.COUNTRY_PROFITABILITY_SQL,
}

CATALOG_REFRESH_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output, count(*) AS row_count FROM ({sql})"
    for name, sql in _OUTPUTS.items())
