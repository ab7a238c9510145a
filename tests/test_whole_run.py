"""The run from landed responses to reports agrees with its DuckDB statement; reruns replace."""

from __future__ import annotations

import pytest

from cinelake import jobs
from cinelake.plans.reports_run_sql import CRAWL_TO_REPORTS_RUN_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_run_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    jobs.crawl_to_reports_run(spark, path)
    assert_same(jobs.crawl_to_reports_run(spark, path), path, CRAWL_TO_REPORTS_RUN_SQL)
