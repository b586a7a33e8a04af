"""Every job with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from commerce_lakehouse import jobs
from commerce_lakehouse.plans.reference_sql import reference_queries
from tests.helpers import duckdb_rows, normalized, spark_rows

CASES = sorted(reference_queries().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid", "odd"])
def test_job_matches_reference_sql(spark, mid_dir, odd_dir, name, sql, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    cols, expected = duckdb_rows(sql, data_dir)
    got_cols, got = spark_rows(getattr(jobs, name)(spark, data_dir))
    assert got_cols == cols
    assert len(got) == len(expected)
    assert normalized(got) == normalized(expected)
