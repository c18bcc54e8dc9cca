"""Reports and their building blocks against SQL oracles run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from paygrid import jobs
from paygrid.operators.feed import COERCE_METRICS_SQL, DEDUPE_LAST_WINS_SQL

from tests.oracle import assert_same_rows, duck_views

CASES = [
    ("coerce_metrics", jobs.coerce_metrics, COERCE_METRICS_SQL),
    ("dedupe_last_wins", jobs.dedupe_last_wins, DEDUPE_LAST_WINS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(job(spark, root), duck_views(root), sql)


def test_reports_sorted_by_day(spark, sf01):
    for job in (jobs.payers_report, jobs.revenue_report):
        days = [r["dt"] for r in job(spark, sf01).select("dt").collect()]
        assert days == sorted(days)


def test_lifecycle_counts_add_up(spark, sf01):
    rows = jobs.payers_report(spark, sf01).collect()
    assert rows
    for r in rows:
        assert r["reactivated_payers"] + r["continuing_payers"] + r["new_payers"] == r["payers"]


def test_revenue_splits_add_up(spark, sf01):
    for r in jobs.revenue_report(spark, sf01).collect():
        if r["total_gross"] is not None:
            assert abs(r["external_rev"] + r["internal_rev"] - r["total_gross"]) < 1e-6


def test_later_as_of_keeps_states(spark, sf01):
    """A later as_of never changes the lifecycle state of a day already reported."""
    early = {(r["day"], r["userid"]): r["state"]
             for r in jobs.payer_lifecycle_days(spark, sf01, "2024-05-15").collect()}
    late = {(r["day"], r["userid"]): r["state"]
            for r in jobs.payer_lifecycle_days(spark, sf01, "2024-06-15").collect()}
    shared = set(early) & set(late)
    assert shared
    assert all(early[k] == late[k] for k in shared)
