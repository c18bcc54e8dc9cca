"""The report steps run on their own agree with SQL and with the reports built from them."""

from __future__ import annotations

from pyspark.sql import functions as F

from paygrid import jobs, steps
from tests.oracle import duck_rows, duck_views
from tests.plain import Plain


def _count(con, sql):
    return duck_rows(con, f"SELECT count(*) AS n FROM ({sql})")[0]["n"]


def test_filters_match_sql(spark, sf01):
    con = duck_views(sf01)
    assert steps.filter_purchases(spark, sf01).count() == _count(
        con, "SELECT * FROM store_transaction WHERE amountdollars > 0 "
             "OR starts_with(exttransactionid, 'diamond')")
    assert steps.filter_gift_subscriptions(spark, sf01).count() == _count(
        con, "SELECT * FROM diamond_transactions_est WHERE type = 'BUY_GIFT_SUBSCRIPTION'")


def test_user_joins_keep_or_drop_unknown_users(spark, sf01):
    ledger_rows = jobs.purchase_ledger(spark, sf01).count()
    assert steps.join_users_left(spark, sf01).count() == ledger_rows
    inner = steps.join_users_inner(spark, sf01)
    assert inner.count() < ledger_rows
    assert inner.filter(F.col("userid").isNull()).count() == 0


def test_report_columns_are_the_reports(spark, sf01):
    report = {(r["dt"], r["region"]): r for r in jobs.payers_report(spark, sf01).collect()}
    for r in steps.agg_lifecycle_counts(spark, sf01).collect():
        full = report[(r["dt"], r["region"])]
        assert (r["new_payers"], r["continuing_payers"], r["reactivated_payers"]) == (
            full["new_payers"], full["continuing_payers"], full["reactivated_payers"])


def test_day_gap_and_neighbours(spark, sf01):
    rows = steps.day_gap(spark, sf01).collect()
    assert rows
    for r in rows:
        if r["previous_gross_pay_day"] is None:
            assert r["gap_days"] is None
        else:
            assert r["gap_days"] == (r["day"] - r["previous_gross_pay_day"]).days > 0


def test_diamond_leg_fan_out_and_settled_filter(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        con = duck_views(root)
        assert steps.join_diamond_leg(spark, root).count() == sum(not r["gift"] for r in Plain(root).ledger)
        no_id = _count(con, """
            SELECT * FROM store_transaction
            WHERE amountdollars > 0 AND exttransactionid IS NULL""")
        unmatched = steps.join_diamond_leg(spark, root).filter(F.col("leg_diamonds").isNull())
        assert unmatched.count() >= no_id  # rows without an id never meet a leg
        active = {r[0] for r in con.execute("SELECT userid FROM users_data WHERE terminated = 0").fetchall()}
        expected = sum(r["status"] in ("COMPLETED", "AUTHORIZED") and r["userid"] in active
                       for r in jobs.purchase_ledger(spark, root).select("status", "userid").collect())
        assert steps.filter_settled_active(spark, root).count() == expected
