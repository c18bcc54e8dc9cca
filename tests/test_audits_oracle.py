"""Audits, breakdowns and pay-day analyses against SQL oracles run by DuckDB."""

from __future__ import annotations

import pytest

from paygrid import jobs
from paygrid.operators import audits
from paygrid.sources import load
from tests.oracle import assert_same_rows, duck_views

CASES = [
    ("gift_subscription_daily", jobs.gift_subscription_daily, audits.GIFT_SUBSCRIPTION_DAILY_SQL),
    ("diamond_match_audit", jobs.diamond_match_audit, audits.DIAMOND_MATCH_AUDIT_SQL),
    ("duplicate_row_audit", jobs.duplicate_row_audit, load.DUPLICATE_ROW_AUDIT_SQL),
    ("refund_audit", jobs.refund_audit, audits.REFUND_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(job(spark, root), duck_views(root), sql)
