"""Jobs compared with plain Python over the same tables, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from statistics import median

import pytest

from paygrid import jobs, steps
from tests.plain import FROM, SETTLED, TO, Plain, grouped, month, number, total

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def plain(request, data_root):
    return Plain(f"{data_root}/{request.param}")


def rows(df, *columns) -> dict:
    """The job's rows by the named columns; each key once."""
    found = df.collect()
    out = {tuple(r[c] for c in columns): tuple(v for k, v in r.asDict().items() if k not in columns) for r in found}
    assert len(out) == len(found) > 0
    return out


def test_neighbouring_pay_days(spark, plain):
    expected = {}
    for user, days in plain.pay_days.items():
        own = [None, *days, None]
        for before, day, after in zip(own, own[1:], own[2:]):
            cash = [d if d is not None and (days[d][1] or 0) > 0 else None for d in (before, after)]
            expected[user, day] = before, after, *cash
    found = jobs.user_day_revenue(spark, plain.root).select(
        "userid", "day", "previous_gross_pay_day", "next_gross_pay_day", "previous_external_pay_day",
        "next_external_pay_day")
    assert rows(found, "userid", "day") == expected
    for at, name in enumerate(("previous_pay_day", "next_pay_day", "previous_external_pay_day", "next_external_pay_day")):
        step = getattr(steps, name)(spark, plain.root)
        column = step.columns[-1]
        assert rows(step.select("userid", "day", column), "userid", "day") == {k: (v[at],) for k, v in expected.items()}


def test_pay_gaps_streaks_and_transitions(spark, plain):
    later = [r for r in plain.steps if r["before"]]
    gaps = grouped(later, lambda r: (month(r["day"]), r["region"], (r["day"] - r["before"]).days))
    assert rows(jobs.pay_gap_histogram(spark, plain.root), "month", "region", "gap_days") == {
        k: (len(v), len({r["user"] for r in v}), number(total(r["gross"] for r in v))) for k, v in gaps.items()}
    streaks, number_of = {}, Counter()
    for r in plain.steps:
        number_of[r["user"]] += r["state"] != "continuing"
        streaks.setdefault((r["user"], number_of[r["user"]]), []).append(r)
    assert rows(jobs.pay_streaks(spark, plain.root), "userid", "streak_no") == {
        k: (v[0]["day"], v[-1]["day"], len(v), number(total(r["gross"] for r in v))) for k, v in streaks.items()}
    flows = grouped([(a, b) for a, b in zip(plain.steps, plain.steps[1:]) if a["user"] == b["user"]],
                    lambda p: (month(p[0]["day"]), p[0]["region"], p[0]["state"], p[1]["state"]))
    assert rows(jobs.lifecycle_transitions(spark, plain.root), "month", "region", "from_state", "to_state") == {
        k: (len(v), len({a["user"] for a, _ in v})) for k, v in flows.items()}


def test_rolling_and_top_payers(spark, plain):
    recent = [r for r in plain.steps if FROM - 6 * DAY <= r["day"] < TO]
    expected = {}
    for day, region in {(r["day"], r["region"]) for r in recent if r["day"] >= FROM}:
        own = [r for r in recent if r["region"] == region and day - 6 * DAY <= r["day"] <= day]
        expected[day, region] = len({r["user"] for r in own}), number(total(r["gross"] for r in own))
    assert rows(jobs.rolling_7day_payers(spark, plain.root), "dt", "region") == expected
    spent = {k: (total(r["gross"] for r in v), len(v)) for k, v in grouped(
        [r for r in recent if r["day"] >= FROM], lambda r: (r["region"], r["user"])).items()}
    top = {}
    for region, users in grouped([k for k, v in spent.items() if v[0] is not None], lambda k: k[0]).items():
        for place, key in enumerate(sorted(users, key=lambda k: (-spent[k][0], k[1]))[:100], 1):
            top[key] = place, float(spent[key][0]), spent[key][1]
    assert rows(jobs.top_payers_period(spark, plain.root), "region", "userid") == top


def test_revenue_breakdowns(spark, plain):
    by_store = grouped(plain.settled, lambda r: (r["day"], plain.region(r["userid"]), r["storename"]))
    assert rows(jobs.revenue_by_store(spark, plain.root), "dt", "region", "storename") == {
        k: (number(total(r["value"] for r in v)), number(total(r["amountdollars"] for r in v)),
            len({r["userid"] for r in v}), len(v)) for k, v in by_store.items()}
    received = grouped([r for r in plain.settled if not r["gift"] and r["touserid"]],
                       lambda r: (r["day"], r["touserid"]))
    assert rows(jobs.recipient_gross_daily(spark, plain.root), "day", "touserid") == {
        k: (len({r["userid"] for r in v}), len(v), number(total(r["value"] for r in v))) for k, v in received.items()}

    def reason(r: dict) -> str | None:
        if r["userid"] not in plain.users:
            return "unknown_user"
        return "unsettled" if r["status"] not in SETTLED else None if plain.is_open(r["userid"]) else "terminated"

    left_out = grouped(plain.in_period, lambda r: (r["day"], reason(r)))
    assert rows(jobs.excluded_revenue_audit(spark, plain.root), "day", "reason") == {
        k: (len(v), number(total(r["value"] for r in v)), len({r["userid"] for r in v} - {None}))
        for k, v in left_out.items() if k[1]}


def test_dollars_lost_to_whole_dollars(spark, plain):
    legs = grouped([r for r in plain.ledger if r["diamonds"] is not None],
                   lambda r: (r["day"], "diamond_sub" if r["gift"] else "non_diamond_sub"))
    expected = {}
    for key, own in legs.items():
        spent, cut = -sum(r["diamonds"] for r in own), sum(int(-r["diamonds"] / 10_000) for r in own)
        expected[key] = len(own), spent, cut, spent / 10_000, spent / 10_000 - cut
    assert rows(jobs.diamond_truncation_loss(spark, plain.root), "day", "diamond_sub_flag") == expected


def test_payer_cohorts(spark, plain):
    first = {user: month(min(days)) for user, days in plain.pay_days.items()}
    expected = {}
    for (cohort, region), own in grouped(plain.steps, lambda r: (first[r["user"]], r["region"])).items():
        size = len({r["user"] for r in own})
        for m, some in grouped(own, lambda r: month(r["day"])).items():
            to_date = total(r["gross"] for r in own if month(r["day"]) <= m)
            no = (m.year - cohort.year) * 12 + m.month - cohort.month
            expected[cohort, region, no] = (size, len({r["user"] for r in some}),
                                            number(total(r["gross"] for r in some)), number(to_date))
    assert rows(jobs.payer_cohort_value(spark, plain.root), "cohort", "region", "month_no") == expected


def test_revenue_bridge(spark, plain):
    spend = {k: total(r["gross"] for r in v) or 0 for k, v in grouped(
        plain.steps, lambda r: (r["region"], r["user"], month(r["day"]))).items()}
    months = sorted({k[2] for k in spend})
    first = {user: month(min(days)) for user, days in plain.pay_days.items()}
    expected = {}
    for region in {k[0] for k in spend}:
        users = {k[1] for k in spend if k[0] == region}
        for m in months:
            before = month(m - DAY)
            parts = [0] * 7
            for user in users:
                was, now = spend.get((region, user, before)), spend.get((region, user, m))
                if was is None and now is None:
                    continue
                at = (5 if now is None else 1 if first[user] == m else 2 if was is None else 3 if now > was else 4)
                for i, x in ((0, was or 0), (at, (now or 0) - (was or 0)), (6, now or 0)):
                    parts[i] += x
                expected[m, region] = tuple(map(float, parts))
    assert rows(jobs.revenue_bridge(spark, plain.root), "month", "region") == expected


def load_times(plain) -> dict:
    return {k: min(r["loaded_at"] for r in v) for k, v in grouped(
        plain.table("store_loads"), lambda r: r["exttransactionid"]).items()}


def test_late_arrivals(spark, plain):
    loaded, reported = load_times(plain), {}
    for run in plain.table("report_runs"):
        if run["status"] == "SUCCESS":
            day = run["as_of"].date() - DAY
            months = run["as_of"].year * 12 + run["as_of"].month - 4
            while day >= dt.date(months // 12, months % 12 + 1, 1):
                reported[day] = min(reported.get(day, run["finished_at"]), run["finished_at"])
                day -= DAY
    store = [r for r in plain.ledger if not r["gift"] and r["day"] and r["status"] in SETTLED and plain.is_open(r["userid"])]
    expected = {}
    for day, own in grouped(store, lambda r: r["day"]).items():
        times = [loaded.get(r["exttransactionid"]) for r in own]
        late = [r["value"] for r, t in zip(own, times) if t and day in reported and t > reported[day]]
        expected[day,] = (reported.get(day), float(total(r["value"] for r in own) or 0), float(total(late) or 0),
                          len(late), float(total(r["value"] for r, t in zip(own, times) if t is None) or 0))
    assert rows(jobs.late_arrival_impact(spark, plain.root), "dt") == expected


def test_weekly_pack(spark, plain):
    daily = rows(jobs.report_pack(spark, plain.root), "report", "dt", "region", "metric")
    days = jobs.payer_lifecycle_days(spark, plain.root).collect()
    segments = jobs.user_segment_day(spark, plain.root).collect()
    fits = {"payers": lambda r: True, "interanl_payers": lambda r: r["txn_type"] == "internal",
            "external_payers": lambda r: r["txn_type"] == "external",
            **{f"{s}_payers": lambda r, s=s: r["state"] == s for s in ("new", "continuing", "reactivated")},
            **{f"{t}_payers": lambda r, t=t: r["crown_tier"] == t for t in ("golden", "pla", "red", "no_crown")}}

    def monday(day: dt.date) -> dt.date:
        return day - day.weekday() * DAY

    weeks = {name: grouped(found, lambda r: (monday(r["day"]), r["locale"]))
             for name, found in (("payers", days), ("revenue", segments))}
    expected = {}
    for (report, week, region, metric), cents in grouped(
            daily.items(), lambda kv: (kv[0][0], monday(kv[0][1]), *kv[0][2:])).items():
        value = sum(round(v[0] * 100) for _, v in cents) / 100
        if not metric.endswith(("_gross", "_rev")):
            value = float(len({r["userid"] for r in weeks[report][week, region] if fits[metric](r)}))
        expected[report, week, region, metric] = (value,)
    assert rows(jobs.weekly_report_pack(spark, plain.root), "report", "dt", "region", "metric") == expected


def test_metric_alerts(spark, plain):
    known = {k: round(v[0] * 100) for k, v in rows(
        jobs.report_pack(spark, plain.root), "report", "dt", "region", "metric").items()}
    period = [FROM + i * DAY for i in range((TO - FROM).days)]
    expected = {}
    for report, region, metric in {(k[0], *k[2:]) for k in known}:
        cents = [known.get((report, day, region, metric), 0) for day in period]
        for i in range(28, len(period)):
            middle = median(cents[i - 28:i])
            spread = median(abs(c - middle) for c in cents[i - 28:i])
            if spread > 0 and abs(cents[i] - middle) > 5 * spread:
                expected[report, period[i], region, metric] = cents[i] / 100, middle / 100, spread / 100
    assert rows(jobs.metric_alerts(spark, plain.root), "report", "dt", "region", "metric") == expected
