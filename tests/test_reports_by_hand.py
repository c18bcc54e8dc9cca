"""The payer report worked out row by row in plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from paygrid import jobs

SETTLED = ("COMPLETED", "AUTHORIZED")


def dollars(diamonds: int | None) -> Decimal:
    """Whole dollars of spent diamonds, cut towards zero; an unknown amount is worth nothing."""
    return Decimal(int(-(diamonds or 0) / 10_000))


def payers_by_day(root: str) -> dict:
    tables = {name: pq.read_table(f"{root}/{name}.parquet").to_pylist() for name in (
        "store_transaction", "diamond_transactions", "diamond_transactions_est", "users_data")}
    region = {u["userid"]: u["locale"] for u in tables["users_data"] if u["terminated"] == 0}
    legs = defaultdict(list)
    for leg in tables["diamond_transactions"]:
        if leg["status"] in SETTLED:
            legs[leg["exttransactionid"]].append(leg["totaldiamonds"])
    spent = defaultdict(Decimal)

    def add(row: dict, amount: Decimal) -> None:
        if row["userid"] in region and row["datecreated"] is not None:
            spent[row["userid"], row["datecreated"].date()] += amount

    for row in tables["store_transaction"]:
        name = row["exttransactionid"] or ""
        if row["status"] in SETTLED and ((row["amountdollars"] or 0) > 0 or name.startswith("diamond")):
            for leg in legs.get(name) or [None]:
                add(row, Decimal(0) if row["amountdollars"] is None else row["amountdollars"] + dollars(leg))
    for row in tables["diamond_transactions_est"]:
        if row["type"] == "BUY_GIFT_SUBSCRIPTION" and row["status"] == "COMPLETED":
            add(row, dollars(row["totaldiamonds"]))
    days = defaultdict(list)
    for user, day in sorted(spent):
        days[user].append(day)
    report = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for user, own in days.items():
        for before, day in zip([None, *own], own):
            state = 2 if before is None else int((day - before).days <= 7)
            row = report[day, region[user]]
            row[state] += 1
            row[3] += spent[user, day]
    return report


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_payers_report(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    expected = payers_by_day(root)
    rows = jobs.payers_report(spark, root).collect()
    assert len(rows) > 50
    for r in rows:
        got = [r["reactivated_payers"], r["continuing_payers"], r["new_payers"], r["payers_gross"] or 0.0]
        own = expected[r["dt"], r["region"]]
        assert got == [*own[:3], float(own[3])], (r["dt"], r["region"])
