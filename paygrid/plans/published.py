"""Comparing the numbers that stand on the sheets with what the source tables say today.

A refresh rewrites the reporting period only. Older cells keep what an earlier
run or a person wrote there, even if the data behind them has changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.dates import as_date, is_real_iso_date
from ..operators import grid as G
from ..sources.tables import Sources
from .pack import REPORTS, to_metrics
from .payers import payers_full_history
from .refresh import GridRefresh
from .revenue import revenue_full_history


def all_time_metrics(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every metric of both reports for every day before ``as_of``, as long rows."""
    reports = {"payers": payers_full_history(src, as_of), "revenue": revenue_full_history(src, as_of)}
    payers, revenue = [to_metrics(rows, name, REPORTS[name][1]) for name, rows in reports.items()]
    return payers.unionByName(revenue)


def wrong_values(refresh: GridRefresh, src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cells of the refreshed grids whose number differs by a cent or more from the data.

    Checked is each row that binds a metric of the two reports, in each column
    from the sheet's start column on whose header is a real date before
    ``as_of``, also where the cell is missing. A cell with text, or none,
    publishes NULL; a day without data expects NULL, and NULL equals only NULL.
    """
    cells = refresh.new_cells.checkpoint()
    days = (G.header_row_cells(refresh.valid, cells).filter(F.col("col_no") >= F.col("start_col"))
            .select("sheet_id", "col_no", "header").checkpoint()
            .filter(is_real_iso_date("header"))
            .select("sheet_id", "col_no", F.to_date("header").alias("dt"))
            .filter(F.col("dt") < F.lit(as_date(as_of))))
    known = src.users.sparkSession.createDataFrame(
        [(report, metric) for report, (_, metrics) in REPORTS.items() for metric in metrics],
        "report string, metric string")
    checked = refresh.bindings.join(known, ["report", "metric"]).join(days, "sheet_id")
    number = F.when(F.col("text").isNull(), F.col("num")).alias("published")
    found = (checked.join(cells.select(*G.CELL_KEY, number), G.CELL_KEY, "left")
             .join(all_time_metrics(src, as_of).withColumnRenamed("value", "expected"),
                   ["report", "region", "metric", "dt"], "left"))
    return (found.filter(~F.round("published", 2).eqNullSafe(F.round("expected", 2)))
            .select(*G.CELL_KEY, "report", "region", "metric", "dt", "published", "expected"))
