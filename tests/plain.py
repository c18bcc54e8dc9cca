"""The ledger and the pay days worked out row by row in plain Python, to compare jobs with."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from functools import cached_property

import pyarrow.parquet as pq

SETTLED = ("COMPLETED", "AUTHORIZED")
FROM, TO = dt.date(2024, 3, 1), dt.date(2024, 6, 15)  # the period of 2024-06-15


def dollars(diamonds: int | None) -> Decimal | None:
    """Whole dollars of spent diamonds, cut towards zero."""
    return None if diamonds is None else Decimal(int(-diamonds / 10_000))


def total(values) -> Decimal | None:
    """Sum without the unknown values; unknown when there is no other."""
    known = [v for v in values if v is not None]
    return sum(known, Decimal(0)) if known else None


def number(value: Decimal | None) -> float | None:
    return None if value is None else float(value)


def month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def grouped(rows, key) -> dict:
    out = defaultdict(list)
    for row in rows:
        out[key(row)].append(row)
    return out


class Plain:
    """Tables below a folder, and what follows from them."""

    def __init__(self, root: str):
        self.root = root

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.root}/{name}.parquet").to_pylist()

    @cached_property
    def users(self) -> dict[int, dict]:
        return {u["userid"]: u for u in self.table("users_data")}

    def is_open(self, user: int | None) -> bool:
        return user in self.users and self.users[user]["terminated"] == 0

    def region(self, user: int) -> str | None:
        return self.users[user]["locale"]

    @cached_property
    def ledger(self) -> list[dict]:
        """Each purchase with ``value`` in dollars and ``day``; gifts have ``gift`` set."""
        legs, rows = defaultdict(list), []
        for leg in self.table("diamond_transactions"):
            if leg["status"] in SETTLED:
                legs[leg["exttransactionid"]].append(leg["totaldiamonds"])
        for row in self.table("store_transaction"):
            name, cash = row["exttransactionid"], row["amountdollars"]
            if (cash or 0) > 0 or (name or "").startswith("diamond"):
                for leg in (legs.get(name) if name is not None else None) or [None]:
                    value = None if cash is None else cash + (dollars(leg) or 0)
                    rows.append(row | {"value": value, "gift": False, "diamonds": leg})
        for row in self.table("diamond_transactions_est"):
            if row["type"] == "BUY_GIFT_SUBSCRIPTION":
                rows.append({"userid": row["userid"], "touserid": 0, "storename": "WEB", "amountdollars": Decimal(0),
                             "datecreated": row["datecreated"], "status": row["status"], "exttransactionid": None,
                             "value": dollars(row["totaldiamonds"]), "gift": True,
                             "diamonds": row["totaldiamonds"]})
        return [r | {"day": r["datecreated"] and r["datecreated"].date()} for r in rows]

    @cached_property
    def in_period(self) -> list[dict]:
        return [r for r in self.ledger if r["day"] is not None and FROM <= r["day"] < TO]

    @cached_property
    def settled(self) -> list[dict]:
        """Settled purchases of the period by open accounts."""
        return [r for r in self.in_period if r["status"] in SETTLED and self.is_open(r["userid"])]

    @cached_property
    def pay_days(self) -> dict[int, dict[dt.date, tuple[Decimal | None, Decimal | None]]]:
        """Per open account, its pay days in order with gross and cash."""
        rows = [r for r in self.ledger if r["day"] is not None and self.is_open(r["userid"])
                and (r["status"] == "COMPLETED" if r["gift"] else r["status"] in SETTLED)]
        out = defaultdict(dict)
        for (user, day), own in sorted(grouped(rows, lambda r: (r["userid"], r["day"])).items()):
            out[user][day] = total(r["value"] for r in own), total(r["amountdollars"] for r in own)
        return out

    @cached_property
    def steps(self) -> list[dict]:
        """One row per pay day: user, region, day, gross, the day before and the state."""
        out = []
        for user, days in self.pay_days.items():
            before = None
            for day, (gross, cash) in days.items():
                state = "new" if before is None else "continuing" if (day - before).days <= 7 else "reactivated"
                out.append({"user": user, "region": self.region(user), "day": day, "gross": gross, "cash": cash,
                            "before": before, "state": state})
                before = day
        return out
