"""Reports added as SQL files join the metrics table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paygrid.plans.pack import read_sql_reports, report_pack_with_sql
from paygrid.sources.tables import load


def test_sql_reports_join_the_pack(spark, sf01, tmp_path):
    folder = tmp_path / "reports"
    folder.mkdir()
    (folder / "store_mix.sql").write_text(
        "SELECT CAST(datecreated AS DATE) AS dt, storename AS region, count(*) AS purchases, "
        "sum(amountdollars) AS cash FROM store_transaction "
        "WHERE datecreated < :as_of AND datecreated IS NOT NULL GROUP BY 1, 2")
    (folder / "notes.SQL").write_text("SELECT 1")        # wrong suffix case: ignored
    (folder / "nested").mkdir()
    (folder / "nested" / "inner.sql").write_text("SELECT 1")  # subfolders are not read
    assert set(read_sql_reports(spark, str(folder))) == {"store_mix"}
    pack = report_pack_with_sql(spark, load(spark, sf01, grids=False), "2024-06-15",
                                str(folder))
    mix = pack.filter(F.col("report") == "store_mix")
    assert {r["metric"] for r in mix.select("metric").distinct().collect()} == {"purchases",
                                                                                "cash"}
    assert mix.filter(F.col("dt") >= F.lit("2024-06-15").cast("date")).count() == 0
    total = mix.filter(F.col("metric") == "purchases").agg(F.sum("value")).first()[0]
    expect = (load(spark, sf01, grids=False).store
              .filter(F.col("datecreated") < F.lit("2024-06-15").cast("timestamp_ntz")).count())
    assert total == expect
    assert pack.filter(F.col("report").isin("payers", "revenue")).count() > 0


def test_missing_report_folder_fails(spark, sf01, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sql_reports(spark, str(tmp_path / "absent"))
