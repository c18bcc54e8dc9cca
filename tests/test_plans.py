"""Physical plans of the reports: no Python UDFs, no products, filters in the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from paygrid.plans.payers import payers_report
from paygrid.plans.revenue import revenue_report
from paygrid.sources.tables import load


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("report", [payers_report, revenue_report])
def test_no_python_or_products(spark, sf01, report):
    text = plan_text(report(load(spark, sf01, grids=False)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_revenue_filters_reach_scans(spark, sf01):
    text = plan_text(revenue_report(load(spark, sf01, grids=False)))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    store_like = [p for p in pushed if "datecreated" in p]
    assert store_like, "period bounds should be pushed into the scans"
    assert all("GreaterThanOrEqual(datecreated" in p and "LessThan(datecreated" in p
               for p in store_like)
    assert any("In(status" in p for p in pushed)


def test_payers_aggregate_before_window(spark, sf01):
    text = plan_text(payers_report(load(spark, sf01, grids=False)))
    lines = text[:text.index("\n\n")].splitlines()  # the plan tree: inputs stand below
    window_at = next(i for i, line in enumerate(lines) if "Window" in line)
    assert any("HashAggregate" in line for line in lines[window_at:])
    store = next(line for line in text.splitlines()
                 if line.startswith("ReadSchema") and "amountdollars" in line)
    assert store.count(":") - 1 == 5  # amount, id, time, status and user
