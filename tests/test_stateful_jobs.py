"""Streams, backfills and the history table: restarts, reruns and resumes."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from paygrid.plans import backfill, history, pack
from paygrid.plans.payers import payers_full_history
from paygrid.sources.tables import SCHEMAS, load
from paygrid.streaming import jobs as stream_jobs
from paygrid.streaming import sink


def _store_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["store_transaction"])


def _row(user, cash, when, status="COMPLETED", ext="card-x"):
    return (user, 0, "IOS", Decimal(cash), when, status, 1, 0, ext)


def _daily(df):
    return {(r["dt"], r["region"]): (float(r["cash"]), r["purchases"]) for r in df.collect()}


def test_stream_daily_revenue_restarts_without_double_counting(spark, tmp_path):
    # Made-up store rows arriving in three files; the third holds a very late row.
    users = spark.createDataFrame([(1, "en", "en", "US", 3, 0), (2, "tr", "tr", "TR", 1, 0),
                                   (3, "en", "en", "US", 1, 1)], SCHEMAS["users_data"])
    inbox = tmp_path / "store"
    day1, day2 = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 2, 10)
    batches = [
        [_row(1, "5.00", day1), _row(2, "3.00", day1), _row(1, "5.00", day1)],   # repeat counts
        [_row(1, "2.50", day2), _row(3, "9.00", day2), _row(2, "1.00", day2, "FAILED"),
         _row(2, "0.00", day2)],
        [_row(2, "4.00", day1)],                                                 # late row
    ]
    out = str(tmp_path / "out")
    _store_rows(spark, batches[0]).write.parquet(str(inbox / "part=1"))
    _store_rows(spark, batches[1]).write.parquet(str(inbox / "part=2"))
    first = _daily(stream_jobs.run_daily_revenue(spark, str(inbox), users, out))
    assert first == {(dt.date(2024, 3, 1), "en"): (10.0, 2), (dt.date(2024, 3, 1), "tr"): (3.0, 1),
                     (dt.date(2024, 3, 2), "en"): (2.5, 1)}
    # A rerun with nothing new changes nothing.
    assert _daily(stream_jobs.run_daily_revenue(spark, str(inbox), users, out)) == first
    _store_rows(spark, batches[2]).write.parquet(str(inbox / "part=3"))
    final = _daily(stream_jobs.run_daily_revenue(spark, str(inbox), users, out))
    everything = _store_rows(spark, [r for b in batches for r in b])
    assert final == _daily(stream_jobs.daily_cash_updates(everything, users))
    assert final[(dt.date(2024, 3, 1), "tr")] == (7.0, 2)


def test_stream_first_pay_day_moves_back_for_late_rows(spark, tmp_path):
    inbox, out = tmp_path / "store", str(tmp_path / "out")
    _store_rows(spark, [_row(7, "1.00", dt.datetime(2024, 3, 5)),
                        _row(7, "0.00", dt.datetime(2024, 3, 6), ext="diamond-9"),
                        _row(8, "0.00", dt.datetime(2024, 3, 6), ext="card-1")]
                ).write.parquet(str(inbox / "a"))
    got = {r["userid"]: tuple(r)[1:] for r in
           stream_jobs.run_first_pay_day(spark, str(inbox), out).collect()}
    assert got == {7: (dt.date(2024, 3, 5), dt.date(2024, 3, 6), 2)}
    _store_rows(spark, [_row(7, "1.00", dt.datetime(2024, 2, 1))]).write.parquet(str(inbox / "b"))
    got = {r["userid"]: tuple(r)[1:] for r in
           stream_jobs.run_first_pay_day(spark, str(inbox), out).collect()}
    assert got == {7: (dt.date(2024, 2, 1), dt.date(2024, 3, 6), 3)}


def test_stream_state_has_few_parts_however_many_a_shuffle_has(spark, tmp_path):
    inbox, out, setting = tmp_path / "store", tmp_path / "out", "spark.sql.shuffle.partitions"
    users, before = range(1, 41), spark.conf.get(setting)
    most = max(sink.STATE_PARTS, spark.sparkContext.defaultParallelism)

    def arrive_and_run(day: int, shuffle_parts: int) -> dict:
        _store_rows(spark, [_row(user, "1.00", dt.datetime(2024, 3, day)) for user in users]
                    ).coalesce(1).write.parquet(str(inbox / f"day={day}"))
        spark.conf.set(setting, str(shuffle_parts))
        try:
            found = stream_jobs.run_first_pay_day(spark, str(inbox), str(out)).collect()
            assert spark.conf.get(setting) == str(shuffle_parts)
        finally:
            spark.conf.set(setting, before)
        assert len(list((out / "checkpoint" / "state" / "0").glob("[0-9]*"))) == most
        return {r["userid"]: r["pay_rows"] for r in found}

    assert arrive_and_run(1, most + 20) == dict.fromkeys(users, 1)
    # A later run keeps the parts that the state began with.
    assert arrive_and_run(2, 3) == dict.fromkeys(users, 2)


def test_merged_batches_read_the_same(spark, tmp_path):
    # Made-up store rows in one file per batch; users pay again in later batches.
    inbox, out = tmp_path / "store", str(tmp_path / "out")
    inbox.mkdir()
    table, keys = f"{out}/table", stream_jobs.FIRST_PAY_DAY_KEYS
    updates = stream_jobs.first_pay_day_updates(
        sink.stream_source(spark, str(inbox), SCHEMAS["store_transaction"], files_per_batch=1))

    def arrive(days: range) -> None:
        for day in days:
            rows = [_row(user, "1.00", dt.datetime(2024, 3, day)) for user in (day % 3, 100 + day)]
            _store_rows(spark, rows).coalesce(1).write.parquet(str(inbox / f"day={day}"))

    def read() -> list:
        return sorted(map(tuple, sink.read_table(spark, table, keys, updates).collect()))

    def pending() -> int:
        return len(sink.pending_batches(spark, table, sink.merged_up_to(spark, table)))

    arrive(range(1, 11))
    stream_jobs.keep_current(spark, updates, keys, out)
    before = read()
    assert pending() == 10 and len(before) == 13
    assert sorted(map(tuple, sink.merge_batches(spark, table, keys, updates).collect())) == before == read()
    assert pending() == 0
    written = sorted(Path(f"{table}-base").rglob("*"))
    sink.merge_batches(spark, table, keys, updates)
    assert sorted(Path(f"{table}-base").rglob("*")) == written
    # The stream goes on, and a merge that stopped before it committed is ignored and done again.
    arrive(range(11, 14))
    stream_jobs.keep_current(spark, updates, keys, out)
    everything = spark.read.schema(SCHEMAS["store_transaction"]).option("recursiveFileLookup", "true").parquet(str(inbox))
    expected = sorted(map(tuple, stream_jobs.first_pay_day_updates(everything).collect()))
    assert pending() == 3 and read() == expected
    sink.merge_batches(spark, table, keys, updates)
    (Path(f"{table}-base") / "upto=000000000012" / "_SUCCESS").unlink()
    assert pending() == 3 and read() == expected
    sink.merge_batches(spark, table, keys, updates)
    assert pending() == 0 and read() == expected


def test_payers_backfill_resumes_missing_months(spark, sf001, tmp_path):
    src = load(spark, sf001, grids=False)
    out = str(tmp_path / "payers")
    backfill.payers_backfill(spark, src, out)
    cols = ["dt", "region", *pack.REPORTS["payers"][1]]
    first = sorted(map(tuple, backfill.read_months(spark, out, cols).collect()), key=str)
    months = sorted(p.name for p in Path(out).iterdir() if p.name.startswith("month="))
    assert len(months) >= 6
    # Simulate a run stopped before two months were committed.
    for name in months[2:4]:
        shutil.rmtree(Path(out) / name)
    backfill.payers_backfill(spark, src, out)
    again = sorted(map(tuple, backfill.read_months(spark, out, cols).collect()), key=str)
    assert again == first
    expect = payers_full_history(src).filter(F.col("dt") < F.lit(dt.date(2024, 6, 15)))
    assert len(again) == expect.count()
    keys = [(r[0], r[1]) for r in again]
    assert len(keys) == len(set(keys))


def test_history_upsert_replaces_only_its_period(spark, sf001, tmp_path):
    src = load(spark, sf001, grids=False)
    table = str(tmp_path / "history")
    names = list(pack.REPORTS)
    early = pack.report_pack(src, "2024-05-15")
    history.upsert_history(spark, table, early, names, "2024-05-15")
    late = pack.report_pack(src, "2024-06-15")
    merged = history.upsert_history(spark, table, late, names, "2024-06-15")
    rows = {(r["report"], r["dt"], r["region"], r["metric"]): r["value"] for r in merged.collect()}
    start = dt.date(2024, 3, 1)
    old = {(r["report"], r["dt"], r["region"], r["metric"]): r["value"]
           for r in early.collect() if r["dt"] < start}
    new = {(r["report"], r["dt"], r["region"], r["metric"]): r["value"] for r in late.collect()}
    assert rows == {**old, **new}
    again = history.upsert_history(spark, table, late, names, "2024-06-15")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()),
                                                                   key=str)
