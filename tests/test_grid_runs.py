"""Refreshing some sheets, reviewing changes before they are published, and late updates of the payer report."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paygrid import jobs
from paygrid.operators import grid
from paygrid.plans.payers import payers_full_history
from paygrid.session import job_dir
from paygrid.sources.tables import load, read_table

AS_OF = "2024-06-15"


def cells(df) -> dict:
    found = df.collect()
    out = {(r["sheet_id"], r["row_no"], r["col_no"]): (r["text"], r["num"]) for r in found}
    assert len(out) == len(found)
    return out


def filled(grid: dict) -> dict:
    """Cells with text or a number: an empty one is as good as missing."""
    return {k: v for k, v in grid.items() if v != (None, None)}


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def old(spark, root):
    return cells(read_table(spark, root, "grid_cells"))


@pytest.fixture(scope="module")
def refreshed(spark, root):
    return cells(jobs.refresh_grids(spark, root))


def test_applying_the_changes_gives_the_refreshed_grid(spark, root, old, refreshed):
    after = dict(old)
    for r in jobs.grid_history_diff(spark, root).collect():
        key = r["sheet_id"], r["row_no"], r["col_no"]
        before, now = (r["old_text"], r["old_num"]), (r["new_text"], r["new_num"])
        assert old.get(key, (None, None)) == before != now
        assert r["change"] == ("added" if before == (None, None) else "removed" if now == (None, None) else "changed")
        after[key] = now
    assert filled(after) == filled(refreshed) != filled(old)


def test_changed_cells_with_unknown_and_special_values(spark):
    nan = float("nan")
    schema = "sheet_id string, row_no int, col_no int, text string, num double"
    was = [("s", 1, 1, "a", None), ("s", 1, 2, None, nan), ("s", 1, 3, None, 1.0), ("s", 1, 4, None, None), ("s", 1, 5, "x", None)]
    now = [("s", 1, 1, "a ", None), ("s", 1, 2, None, nan), ("s", 1, 6, None, 0.0), ("s", 1, 5, None, 5.0)]
    found = grid.changed_cells(*[spark.createDataFrame(x, schema) for x in (was, now)]).collect()
    assert {r["col_no"]: r["change"] for r in found} == {1: "changed", 3: "removed", 5: "changed", 6: "added"}


def test_only_named_sheets_change(spark, root, old, refreshed):
    sheets = sorted({k[0] for k in refreshed if refreshed[k] != old.get(k)})
    chosen = [sheets[0], "no such sheet"]
    expected = {k: v for k, v in refreshed.items() if k[0] == sheets[0]} | {k: v for k, v in old.items() if k[0] != sheets[0]}
    assert cells(jobs.refresh_chosen_sheets(spark, root, chosen)) == expected
    assert cells(jobs.refresh_chosen_sheets(spark, root, chosen)) == expected
    out = Path(job_dir(spark, "refresh_chosen_sheets", root, AS_OF, sorted(chosen)).removeprefix("file:"))
    assert len(list((out / "cells").glob("snapshot-*"))) == 2


def test_every_sheet_or_none(spark, root, old, refreshed):
    everything = [r["sheet_id"] for r in read_table(spark, root, "grid_layouts").collect()]
    assert cells(jobs.refresh_chosen_sheets(spark, root, everything)) == refreshed
    assert cells(jobs.refresh_chosen_sheets(spark, root, [])) == old
    assert not Path(job_dir(spark, "refresh_chosen_sheets", root, AS_OF, []).removeprefix("file:")).exists()


def test_sheets_whose_latest_run_failed(spark):
    runs = spark.sql("""SELECT * FROM VALUES
        (1L, 'ok', timestamp_ntz'2024-06-01 06:00', 'FAILED'), (2L, 'ok', timestamp_ntz'2024-06-01 07:00', 'SUCCESS'),
        (3L, 'bad', timestamp_ntz'2024-06-01 07:00', 'SUCCESS'), (4L, 'bad', timestamp_ntz'2024-06-01 07:00', 'FAILED'),
        (5L, 'silent', timestamp_ntz'2024-06-01 07:00', NULL), (6L, 'case', timestamp_ntz'2024-06-01 07:00', 'Success')
        AS runs(run_id, sheet_id, finished_at, status)""")
    assert {r[0] for r in grid.latest_failed_sheets(runs).collect()} == {"bad", "silent", "case"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_rows_restate_the_payer_report(spark, data_root, scale):
    root, cutoff = f"{data_root}/{scale}", "2024-05-20 00:00"
    src = load(spark, root, grids=False)
    late = (read_table(spark, root, "store_loads").groupBy("exttransactionid").agg(F.min("loaded_at").alias("t"))
            .filter(F.col("t") >= F.lit(cutoff).cast("timestamp_ntz")).select("exttransactionid"))

    def report(source) -> dict:
        return {(r["dt"], r["region"]): tuple(r) for r in payers_full_history(source, AS_OF).collect()}

    current = report(src)
    src.store = src.store.join(late, "exttransactionid", "left_anti").select(src.store.columns)
    stored = report(src)
    found = jobs.incremental_payers_update(spark, root, AS_OF, cutoff)
    assert found.columns == payers_full_history(src, AS_OF).columns
    changes = {(r["dt"], r["region"]): tuple(r) for r in found.collect()}
    assert changes == {k: v for k, v in current.items() if stored.get(k) != v} != {}
    assert stored | changes == current
    out = Path(job_dir(spark, "payers_update", root, AS_OF, cutoff).removeprefix("file:"))
    written = {p: p.stat().st_mtime_ns for p in out.rglob("*.parquet")}
    assert sorted(jobs.incremental_payers_update(spark, root, AS_OF, cutoff).collect(), key=str) == sorted(found.collect(), key=str)
    assert written == {p: p.stat().st_mtime_ns for p in out.rglob("*.parquet")}
