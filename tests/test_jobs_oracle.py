"""Streams, backfills and source jobs against SQL oracles run by DuckDB."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from paygrid import jobs
from paygrid.operators.feed import DEDUPE_LAST_WINS_SQL
from paygrid.plans.refresh import COLUMN_LETTERS_SQL
from paygrid.sources.load import LOAD_SOURCES_SQL, QUARANTINE_COUNTS_SQL
from paygrid.sources.tables import read_table
from paygrid.streaming.jobs import STREAM_DAILY_REVENUE_SQL, STREAM_FIRST_PAY_DAY_SQL
from tests.oracle import assert_same_rows, duck_rows, duck_views

CASES = [
    ("stream_daily_revenue", jobs.stream_daily_revenue, STREAM_DAILY_REVENUE_SQL),
    ("stream_first_pay_day", jobs.stream_first_pay_day, STREAM_FIRST_PAY_DAY_SQL),
    ("stream_feed_latest", jobs.stream_feed_latest, DEDUPE_LAST_WINS_SQL),
    ("load_sources", jobs.load_sources, LOAD_SOURCES_SQL),
    ("column_letters", jobs.column_letters, COLUMN_LETTERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(job(spark, root), duck_views(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    out = jobs.quarantine_unusable_rows(spark, root)
    got = out.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    expect = [r for r in duck_rows(duck_views(root), QUARANTINE_COUNTS_SQL)
              if r["reason"] is not None]
    assert sorted(map(tuple, got.collect())) == sorted(
        (r["table_name"], r["reason"], r["n"]) for r in expect)
    # Every quarantined row carries all its columns, NULLs included.
    cols = set(read_table(spark, root, "store_transaction").columns)
    for r in out.filter(F.col("table_name") == "store_transaction").limit(20).collect():
        assert set(json.loads(r["row_json"])) == cols


def test_daily_run_reports_status(spark, sf01):
    row = jobs.daily_report_run(spark, sf01).first()
    assert row["status"] in ("ok", "partial")
    assert row["reports"] >= 2 and row["sheets"] >= 1


def test_wide_export_lines(spark, sf01):
    cells = jobs.refresh_grids(spark, sf01)
    widths = {(r["sheet_id"], r["row_no"]): r["w"] for r in
              cells.filter(F.col("col_no") >= 1).groupBy("sheet_id", "row_no")
              .agg(F.max("col_no").alias("w")).collect()}
    lines = jobs.grid_wide_export(spark, sf01).collect()
    assert len(lines) == len(widths)
    for r in lines:
        assert len(r["line"].split("\t")) == widths[(r["sheet_id"], r["row_no"])]


def test_column_letters_round_trip(spark, sf01):
    for r in jobs.column_letters(spark, sf01).collect():
        if r["col_no"] >= 1:
            assert r["round_trip"] == r["col_no"]
        else:
            assert r["letters"] == "" and r["round_trip"] is None
