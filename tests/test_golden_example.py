"""The reports and the grid refresh on the hand-worked example."""

from __future__ import annotations

import datetime as dt

import pytest

from paygrid.plans.payers import payers_report
from paygrid.plans.refresh import GridRefresh, grid_metrics
from paygrid.plans.revenue import revenue_report
from tests.golden import golden_sources

def D(month: int, day: int) -> dt.date:
    return dt.date(2024, month, day)


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


def test_payers_report(src):
    got = {(r["dt"], r["region"]): tuple(r)[2:] for r in payers_report(src).collect()}
    assert got == {
        (D(3, 3), "en"): (0, 1, 1, 2, None, 5.0, 10.0, 15.0),
        (D(3, 4), "me"): (0, 0, 1, 1, None, None, 3.0, 3.0),
        (D(3, 11), "en"): (1, 0, 0, 1, 20.0, None, None, 20.0),
    }


def test_revenue_report(src):
    got = {(r["dt"], r["region"]): tuple(r)[2:] for r in revenue_report(src).collect()}
    assert got == {
        (D(3, 3), "en"): (15.0, 13.0, 2.0, 5.0, 10.0, 0.0, 0.0, 2, 1, 1, 2, 0, 0),
        (D(3, 4), "me"): (3.0, 0.0, 3.0, 0.0, 0.0, 0.0, 3.0, 0, 1, 0, 0, 0, 1),
        (D(3, 11), "en"): (20.0, 20.0, 0.0, 0.0, 0.0, 0.0, 20.0, 1, 0, 0, 0, 0, 1),
        (D(3, 11), "me"): (5.0, 0.0, 5.0, 0.0, 0.0, 0.0, 5.0, 0, 1, 0, 0, 0, 1),
    }


@pytest.fixture(scope="module")
def refresh(spark, src):
    return GridRefresh(grid_metrics(src), src.layouts, src.cells)


def grid_of(df):
    return {(r["row_no"], r["col_no"]): (r["text"], r["num"]) for r in df.collect()}


def test_refreshed_grid(refresh):
    cells = grid_of(refresh.new_cells)

    def num(row: int, col: int):
        return cells.get((row, col), (None, None))[1]

    # Row 3: payers_gross for en, written L3..N3 and cleared through O3.
    assert [num(3, c) for c in range(11, 18)] == [-1.0, 15.0, None, 20.0, None, -1.0, -1.0]
    # Row 4: a NULL metric on an existing day is written as 0.
    assert [num(4, c) for c in range(11, 18)] == [-1.0, 0.0, None, 20.0, None, -1.0, -1.0]
    # Row 5: revenue for me starts at M; L5 keeps its old value, P5 is cleared.
    assert [num(5, c) for c in range(11, 18)] == [-1.0, -1.0, 3.0, 5.0, None, None, -1.0]
    # Rows 6-8: blank region, no metric, unknown metric: untouched.
    for row in (6, 7, 8):
        assert [num(row, c) for c in range(11, 18)] == [-1.0] * 7
    # Headers and bindings are untouched.
    assert cells[(2, 15)] == ("Total", None)
    assert cells[(3, 8)] == ("payers", None)


def test_export_plan(refresh):
    plan = {r["row_no"]: (r["write_cell"], r["clear_range"], r["vals"])
            for r in refresh.export_range_plan().collect()}
    assert plan == {3: ("L3", "L3:O3", [15.0, None, 20.0]),
                    4: ("L4", "L4:O4", [0.0, None, 20.0]),
                    5: ("M5", "M5:P5", [3.0, 5.0])}


def test_summary(refresh):
    got = {r["report"]: (r["status"], r["write_col"], r["found"], r["matched"], r["written"],
                         r["skipped"]) for r in refresh.summary().collect()}
    assert got == {"payers": ("ok", 12, True, 4, 2, 2), "revenue": ("ok", 12, True, 1, 1, 0)}


def test_binding_audit(refresh):
    got = {r["row_no"]: r["status"] for r in refresh.binding_audit().collect()}
    assert got == {3: "written", 4: "written", 5: "written", 6: "unknown_region",
                   8: "unknown_metric"}


def test_refresh_is_idempotent(refresh, src):
    first = refresh.new_cells.checkpoint()
    again = GridRefresh(refresh.metrics, src.layouts, first, materialize=False).new_cells
    assert grid_of(first) == grid_of(again)


def test_no_write_when_nothing_changes(spark, refresh, src, tmp_path):
    from paygrid.plans.refresh import write_refresh
    first = write_refresh(spark, refresh, str(tmp_path / "first"))
    assert first["changed"] is True and first["snapshot"] is not None
    settled = GridRefresh(refresh.metrics, src.layouts, refresh.new_cells.checkpoint(),
                          materialize=False)
    second = write_refresh(spark, settled, str(tmp_path / "second"))
    assert second["changed"] is False and second["snapshot"] is None
    assert not (tmp_path / "second" / "cells").exists()
