"""DuckDB SQL stating what the layer profiles return (see :mod:`cinelake.plans.profiling`)."""

from __future__ import annotations

from cinelake.plans.silver_sql import BRONZE_COLUMNS_SQL, with_silver

_BRONZE = [c.strip() for c in BRONZE_COLUMNS_SQL.split(",")]

LAYER_TABLE_SHAPE_SQL = with_silver("""SELECT 'bronze' AS layer, count(*) AS total_rows,
       17 AS total_columns FROM bronze
UNION ALL
SELECT 'silver', count(*), 20 FROM silver""")

BRONZE_NON_NULL_COUNTS_SQL = with_silver(
    "SELECT " + ", ".join(f"count({c}) AS {c}" for c in _BRONZE) + " FROM bronze")

BRONZE_NULL_COUNTS_SQL = with_silver(
    "SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _BRONZE)
    + " FROM bronze")

SILVER_MIN_MAX_PROFILE_SQL = with_silver("SELECT " + ", ".join(
    f"min({c}) AS min_{c}, max({c}) AS max_{c}"
    for c in ["runtime", "budget", "revenue", "total_votes", "average_vote", "popularity"])
    + " FROM silver")
