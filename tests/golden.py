"""A small hand-worked example: made-up users, purchases and one report sheet.

Every expected value below was worked out by hand from the report rules.
Dates are in 2024 and the reports run for as_of 2024-06-15 (period 03-01 to 06-14).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from paygrid.sources.tables import SCHEMAS, Sources


def ts(month: int, day: int) -> dt.datetime:
    return dt.datetime(2024, month, day, 12, 0)


def golden_sources(spark: SparkSession, with_grid: bool = True) -> Sources:
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    users = frame("users_data", [
        (1, "en", "en", "US", 3, 0), (2, "en", "en", "US", 7, 0),
        (3, "me", "ar", "SA", -1, 0), (4, "en", "en", "US", 3, 1)])

    def store_row(user, ext, cash, when, status):
        return (user, 0, "IOS", Decimal(cash), when, status, 1, 0, ext)

    store = frame("store_transaction", [
        store_row(1, "card-1", "10", ts(2, 25), "COMPLETED"),   # history before the period
        store_row(1, "card-2", "5", ts(3, 3), "COMPLETED"),     # gap of exactly 7
        store_row(1, "card-3", "20", ts(3, 11), "AUTHORIZED"),  # gap of 8
        store_row(1, "card-4", "7", ts(6, 15), "COMPLETED"),    # as_of itself is excluded
        store_row(2, "card-5", "8", ts(3, 3), "COMPLETED"),     # new payer
        store_row(2, "diamond-1", "0", ts(3, 3), "COMPLETED"),  # truncated diamonds
        store_row(2, "card-6", "0", ts(3, 4), "COMPLETED"),     # no cash, no diamonds
        store_row(3, "card-7", "4", ts(3, 3), "FAILED"),        # unsettled
        store_row(4, "card-8", "9", ts(3, 3), "COMPLETED"),     # closed account
        store_row(5, "card-9", "9", ts(3, 3), "COMPLETED"),     # unknown user
    ])
    diamonds = frame("diamond_transactions", [
        ("diamond-1", -25000, "COMPLETED"), ("diamond-1", -90000, "FAILED")])
    gifts = frame("diamond_transactions_est", [
        (3, -30000, ts(3, 4), "COMPLETED", "BUY_GIFT_SUBSCRIPTION"),
        (3, -50000, ts(3, 11), "AUTHORIZED", "BUY_GIFT_SUBSCRIPTION"),
        (3, -70000, ts(3, 11), "COMPLETED", "OTHER")])
    goodies = frame("goodie_transaction", [
        (1, ts(3, 3), 11), (1, ts(3, 3), -1), (1, ts(3, 11), -1)])
    src = Sources(store=store, diamonds=diamonds, gifts=gifts, goodies=goodies, users=users)
    if with_grid:
        src.layouts = frame("grid_layouts", [("book!Daily", 11, "K2", "H:J")])
        cells = [("book!Daily", 2, col, text, None) for col, text in
                 [(11, "2024/3/2"), (12, "03/03/2024"), (13, "2024-3-4"),
                  (14, "2024年3月11日"), (15, "Total")]]
        bindings = {3: ("payers", "en", "payers_gross"),
                    4: ("payers", "en", "reactivated_payers_gross"),
                    5: ("revenue", "me", "total_gross"),
                    6: ("payers", None, "payers"),
                    7: ("payers", "en", None),
                    8: ("payers", "en", "no_such_metric")}
        for row, texts in bindings.items():
            for col, text in zip((8, 9, 10), texts):
                if text is not None:
                    cells.append(("book!Daily", row, col, text, None))
            for col in range(11, 18):
                cells.append(("book!Daily", row, col, None, -1.0))
        src.cells = frame("grid_cells", cells)
        src.feed = frame("report_feed", [])
    return src
