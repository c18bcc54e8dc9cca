"""Erasing closed accounts, reports from a folder of SQL, checking published numbers and forecasting revenue."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import udf

from paygrid import jobs
from paygrid.functions.dates import as_date
from paygrid.operators.forecast import revenue_forecast
from paygrid.plans import erasure
from paygrid.plans.revenue import revenue_full_history
from paygrid.session import job_dir
from paygrid.sources.tables import load, read_table

from .plain import FROM, TO, Plain, number, total

AS_OF = "2024-06-15"


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def plain(root):
    return Plain(root)


def rows_of(spark, root, name) -> list[dict]:
    return [r.asDict() for r in read_table(spark, root, name).collect()]


def as_counts(rows) -> Counter:
    return Counter(tuple(r.values()) for r in rows)


def test_closed_accounts_leave_every_table(spark, root):
    names = [*erasure.OWNER, *erasure.BY_STORE_ID]
    old = {name: rows_of(spark, root, name) for name in names}
    closed = {u["userid"] for u in old["users_data"] if u["terminated"] == 1}
    found = {r["table_name"]: tuple(r)[1:] for r in jobs.closed_account_erasure(spark, root).collect()}

    expected = {name: [r for r in old[name] if r[owner] not in closed] for name, owner in erasure.OWNER.items()}
    stay = {r["exttransactionid"] for r in expected["store_transaction"]}
    gone = {r["exttransactionid"] for r in old["store_transaction"] if r["userid"] in closed} - stay - {None}
    for name in erasure.BY_STORE_ID:
        expected[name] = [r for r in old[name] if r["exttransactionid"] not in gone]
    emptied = sum(r["touserid"] in closed for r in expected["store_transaction"])
    expected["store_transaction"] = [r | {"touserid": None} if r["touserid"] in closed else r
                                     for r in expected["store_transaction"]]

    cleaned = erasure.cleaned_root(spark, job_dir(spark, "closed_account_erasure", root, AS_OF))
    for name in names:
        assert as_counts(rows_of(spark, cleaned, name)) == as_counts(expected[name])
        before, after = len(old[name]), len(expected[name])
        assert found[name] == (before, before - after, emptied if name == "store_transaction" else 0, after)
    assert emptied and gone
    assert all(r["rows_removed"] == r["rows_changed"] == 0 for r in jobs.closed_account_erasure(spark, cleaned).collect())


def test_each_table_is_joined_once(spark, root, monkeypatch, tmp_path):
    """Rows are counted while they are written, not by going through the joins again."""
    seen, found = spark.sparkContext.accumulator(0), erasure.erased_tables

    @udf("boolean")
    def passing(removed):
        seen.add(1)
        return removed

    monkeypatch.setattr(erasure, "erased_tables", lambda tables: {
        name: rows.withColumn("_removed", passing.asNondeterministic()("_removed")) for name, rows in found(tables).items()})
    counts = erasure.erase_closed_accounts(spark, root, str(tmp_path)).collect()
    assert seen.value == sum(r["rows_before"] for r in counts) > 0


def test_copies_that_change_a_report_are_not_used(spark, root, monkeypatch, tmp_path):
    monkeypatch.setattr(erasure, "_same_rows", lambda left, right: False)
    with pytest.raises(RuntimeError, match="payers_report"):
        erasure.erase_closed_accounts(spark, root, str(tmp_path))
    assert erasure.cleaned_root(spark, str(tmp_path)) is None


def test_reports_of_the_default_folder(spark, root, plain):
    expected = {}
    per_region = defaultdict(list)
    for r in plain.settled:
        per_region[r["day"], plain.region(r["userid"])].append(r)
    for (day, region), own in per_region.items():
        for store, metric in (("IOS", "ios_gross"), ("GOOGLE_PLAY", "play_gross"), ("WEB", "web_gross")):
            gross = number(total(r["value"] for r in own if r["storename"] == store)) or 0.0
            expected["store_mix", day, region, metric] = gross
    crowned = defaultdict(set)
    for g in plain.table("goodie_transaction"):
        user, day = g["fromuserid"], g["datecreated"] and g["datecreated"].date()
        if user in plain.users and day and FROM <= day < TO:
            crowned[day, plain.region(user)] |= {user} if (g["reserved_int_5"] or 0) > 0 else set()
    expected |= {("crowns", *key, "crowned_users"): float(len(users)) for key, users in crowned.items()}
    found = jobs.report_folder_refresh(spark, root).collect()
    assert {tuple(r)[:4]: r["value"] for r in found} == expected
    assert len(found) == len(expected)


def test_folders_without_usable_reports(spark, root, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.report_folder_refresh(spark, root, folder=str(tmp_path / "absent"))
    (tmp_path / "folder.sql").mkdir()
    (tmp_path / "days.sql").write_text("SELECT :as_of AS dt, 'x' AS region")
    assert jobs.report_folder_refresh(spark, root, folder=str(tmp_path)).collect() == []
    (tmp_path / "bad.sql").write_text("SELECT :as_of AS dt, 1 AS metric")
    with pytest.raises(ValueError, match="bad lacks columns.*region"):
        jobs.report_folder_refresh(spark, root, folder=str(tmp_path))


def test_published_numbers_that_disagree(spark, root):
    refresh = jobs.grid_refresh(spark, root)
    written = {(r["sheet_id"], r["row_no"], r["col_no"]) for r in refresh.patch.filter("num IS NOT NULL").collect()}
    cells = {(r["sheet_id"], r["row_no"], r["col_no"]): r for r in refresh.new_cells.collect()}
    series = {}
    for report, rows in (("payers", jobs.payers_backfill(spark, root)), ("revenue", jobs.revenue_backfill(spark, root))):
        for r in rows.collect():
            day = r.asDict()
            series |= {(report, r["region"], m, r["dt"]): float(v or 0) for m, v in day.items() if m not in ("dt", "region")}
    metrics = {(report, metric) for report, _, metric, _ in series}
    layouts = {r["sheet_id"]: r for r in refresh.valid.collect()}
    headers = {(r["sheet_id"], r["col_no"]): r["header"] for r in refresh.header_cells.collect()}

    def day(text) -> dt.date | None:
        try:
            return dt.datetime.strptime(text or "", "%Y-%m-%d").date()
        except ValueError:
            return None

    expected = {}
    for b in refresh.bindings.collect():
        for (sheet, col), header in headers.items():
            when = day(header)
            if (sheet != b["sheet_id"] or col < layouts[sheet]["start_col"] or when is None or when >= as_date(AS_OF)
                    or (b["report"], b["metric"]) not in metrics):
                continue
            cell = cells.get((sheet, b["row_no"], col))
            shown = cell["num"] if cell and cell["text"] is None else None
            true = series.get((b["report"], b["region"], b["metric"], when))
            if (shown is None) != (true is None) or shown is not None and abs(shown - true) > 0.005:
                expected[sheet, b["row_no"], col] = shown, true
    found = {tuple(r)[:3]: (r["published"], r["expected"]) for r in jobs.published_value_audit(spark, root).collect()}
    assert found == expected != {}
    assert not written & set(found)


def test_forecast_of_small_series(spark):
    day = dt.date(2024, 6, 1)
    rows = [(day + dt.timedelta(days=i), "a", float(i)) for i in range(10)]
    rows += [(day, None, 30.0), (day + dt.timedelta(days=1), None, None), (day + dt.timedelta(days=10), "later", 5.0)]
    history = spark.createDataFrame(rows, "dt date, region string, total_gross double")
    found = {(r["dt"], r["region"]): tuple(r)[2:] for r in revenue_forecast(history, "2024-06-11", days=2).collect()}
    ahead = [dt.date(2024, 6, 11), dt.date(2024, 6, 12)]
    assert found == {(d, "a"): (4.5, 1.0, 8.0) for d in ahead} | {(d, None): (3.0, 0.0, 3.0) for d in ahead}
    assert revenue_forecast(history.limit(0), "2024-06-11").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_against_later_days(spark, data_root, scale):
    """Better than repeating the last week, and about four days in five within the range."""
    root, start = f"{data_root}/{scale}", as_date(AS_OF)
    later = revenue_full_history(load(spark, root, grids=False), "2024-06-29")
    truth = {(r["dt"], r["region"]): r["total_gross"] or 0.0 for r in later.collect()}
    error = repeated = within = 0
    found = jobs.revenue_forecast(spark, root).collect()
    for r in found:
        value = truth.get((r["dt"], r["region"]), 0.0)
        week_before = start - dt.timedelta(days=7 - (r["dt"] - start).days % 7)
        error += abs(value - r["forecast"])
        repeated += abs(value - truth.get((week_before, r["region"]), 0.0))
        within += r["low"] <= value <= r["high"]
        assert r["low"] <= r["forecast"] <= r["high"]
    assert error <= 0.9 * repeated
    assert 0.6 <= within / len(found) <= 0.97
