"""Extract audits agree with their DuckDB statements, on sf0.01 and the odd rows."""

from __future__ import annotations

import pytest

from cinelake import jobs
from cinelake.plans import audits_sql
from tests.compare import assert_same

NAMES = ["extract_file_inventory", "silver_rejected_rows", "unknown_category_values",
         "same_title_different_ids", "bronze_cast_failures", "film_copy_conflicts",
         "film_value_history", "extract_detail_drift", "catalog_churn",
         "silver_upsert_from_details", "remove_deleted_films"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    sql = getattr(audits_sql, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, path), path, sql)
