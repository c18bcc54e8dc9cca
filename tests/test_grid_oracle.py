"""Every step of the grid refresh against the refresh written in SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from paygrid import jobs
from paygrid.plans import refresh as R
from tests.oracle import assert_same_rows, duck_views

CASES = [
    ("normalize_dates", jobs.normalize_dates, R.NORMALIZE_DATES_SQL),
    ("resolve_layouts", jobs.resolve_layouts, R.RESOLVE_LAYOUTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(job(spark, root), duck_views(root), sql)
