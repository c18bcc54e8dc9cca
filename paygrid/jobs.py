"""Runnable jobs: each takes a session and the folder holding the source tables.

Every function here reads the raw tables under ``root`` (``<root>/<table>.parquet``)
with their declared schemas, runs one job, and returns its result as a
DataFrame. Jobs that persist results write below the shared checkpoint
folder of the session, in a folder keyed by the job, the input folder and
the parameters, and return what they stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import DEFAULT_AS_OF
from .functions.a1 import column_number, letters
from .functions.dates import normalize_date_text
from .operators import (
    alerts, arrivals, audits, cohorts, feed, forecast, graph, grid, models, paydays, segments, sketches)
from .operators.ledger import purchase_ledger as _ledger
from .plans import backfill, erasure, history, incremental, pack, published, refresh, weekly
from .plans.payers import payers_report as _payers_report
from .plans.revenue import revenue_by_market as _revenue_by_market
from .plans.revenue import revenue_full_history
from .plans.revenue import revenue_report as _revenue_report
from .reports import DAILY_REPORTS
from .session import job_dir, work_root
from .sources import load as source_jobs
from .sources.snapshots import next_snapshot, whole_table
from .sources.tables import load, read_table, table_pattern
from .streaming import jobs as stream_jobs

# ---------------------------------------------------------------- ledger and pay days


def purchase_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Cash purchases, diamond spends and gift subscriptions in dollars, all history."""
    src = load(spark, root, grids=False)
    return _ledger(src.store, src.diamonds, src.gifts)


def _udr(spark: SparkSession, root: str) -> DataFrame:
    src = load(spark, root, grids=False)
    return paydays.user_day_revenue(src.store, src.diamonds, src.gifts, src.users)


def user_day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per user and pay day: gross, cash and diamond revenue with neighbouring pay days."""
    return _udr(spark, root)


def payer_lifecycle_days(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Paying user-days in the period labelled new, continuing or reactivated."""
    src = load(spark, root, grids=False)
    udr = paydays.user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of)
    return paydays.payer_lifecycle_days(udr, as_of)


def pay_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Day gaps between consecutive pay days per region and month."""
    return paydays.pay_gap_histogram(_udr(spark, root))


def pay_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each user's paying streaks (no gap over seven days)."""
    return paydays.pay_streaks(_udr(spark, root))


def lifecycle_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flow of payers between lifecycle states."""
    return paydays.lifecycle_transitions(_udr(spark, root))


def rolling_7day_payers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct payers per region over each trailing seven days of the period."""
    src = load(spark, root, grids=False)
    udr = paydays.user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of)
    return paydays.rolling_payers(udr, as_of)


def top_payers_period(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      k: int = 100) -> DataFrame:
    """The ``k`` highest-spending users per region over the period."""
    src = load(spark, root, grids=False)
    udr = paydays.user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of)
    return paydays.top_payers(udr, as_of, k)


def approx_daily_payers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct payers per day and region over all history."""
    return sketches.approx_daily_payers(_udr(spark, root))


def payer_sketch_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct payers per month and region from merged daily sketches."""
    return sketches.payer_sketch_rollup(_udr(spark, root))


def user_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly spend quantiles of paying users per region."""
    return sketches.user_spend_quantiles(_udr(spark, root))


# ---------------------------------------------------------------- reports


def payers_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payer lifecycle KPIs per day and region, stored under its report name."""
    src = load(spark, root, grids=False)
    base = job_dir(spark, "reports", root, as_of)
    stored = pack.store_report(spark, _payers_report(src, as_of), base, "payers")
    return stored.orderBy("dt", "region")


def revenue_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue segment KPIs per day and region, stored under its report name."""
    src = load(spark, root, grids=False)
    base = job_dir(spark, "reports", root, as_of)
    stored = pack.store_report(spark, _revenue_report(src, as_of), base, "revenue")
    return stored.orderBy("dt", "region")


def daily_crown_levels(spark: SparkSession, root: str) -> DataFrame:
    """Highest crown level each gift sender showed on each day."""
    return segments.daily_crown_levels(read_table(spark, root, "goodie_transaction"))


def user_market(spark: SparkSession, root: str) -> DataFrame:
    """Language market of every user."""
    return segments.user_market(read_table(spark, root, "users_data"))


def user_segment_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user-day in the period: revenue by type with crown level, tier and market."""
    src = load(spark, root, grids=False)
    return segments.user_segment_day(src.store, src.diamonds, src.gifts, src.goodies,
                                     src.users, as_of)


def crown_level_source_mix(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How often the crown level came from a same-day gift versus the profile rank."""
    src = load(spark, root, grids=False)
    rows = segments.segment_rows(src.store, src.diamonds, src.gifts, src.goodies, src.users, as_of)
    return segments.crown_level_source_mix(rows)


def revenue_by_market(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue and payers per day, region and language market."""
    src = load(spark, root, grids=False)
    segs = segments.user_segment_day(src.store, src.diamonds, src.gifts, src.goodies,
                                     src.users, as_of)
    return _revenue_by_market(segs)


def report_pack(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All reports for ``as_of`` as one long metrics table, persisted for the grid refresh."""
    src = load(spark, root, grids=False)
    path = job_dir(spark, "report_pack", root, as_of)
    return pack.store_pack(spark, pack.report_pack(src, as_of), path)


def weekly_report_pack(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Both reports per ISO week and region, with payers counted once a week."""
    return weekly.weekly_report_pack(load(spark, root, grids=False), as_of)


def metric_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Report values far out of line with the four weeks before, stored for review before a refresh."""
    metrics = pack.report_pack(load(spark, root, grids=False), as_of)
    return _store_alerts(spark, metrics, as_of, job_dir(spark, "metric_alerts", root, as_of))


def _store_alerts(spark: SparkSession, metrics: DataFrame, as_of: str, out: str) -> DataFrame:
    path = next_snapshot(spark, f"{out}/alerts")
    alerts.metric_alerts(metrics, as_of).write.mode("overwrite").parquet(path)
    return spark.read.schema(alerts.ALERTS_SCHEMA).parquet(path)


def report_reconciliation(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payers and revenue reports compared per day and region."""
    src = load(spark, root, grids=False)
    return audits.report_reconciliation(_payers_report(src, as_of), _revenue_report(src, as_of))


def payers_backfill(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payer KPIs for every day before ``as_of``, written one partition per month."""
    out = job_dir(spark, "payers_backfill", root, as_of)
    backfill.payers_backfill(spark, load(spark, root, grids=False), out, as_of)
    return backfill.read_months(spark, out, ["dt", "region", *pack.REPORTS["payers"][1]])


def revenue_backfill(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue KPIs for every day before ``as_of``, written one partition per month."""
    out = job_dir(spark, "revenue_backfill", root, as_of)
    backfill.revenue_backfill(spark, load(spark, root, grids=False), out, as_of)
    return backfill.read_months(spark, out, ["dt", "region", *pack.REPORTS["revenue"][1]])


def incremental_payers_update(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                              cutoff: str = "2024-06-08 00:00") -> DataFrame:
    """Add the store rows loaded since ``cutoff`` to the stored payer report and return what changed."""
    src = load(spark, root, grids=False)
    src.store = arrivals.with_load_time(src.store, read_table(spark, root, "store_loads"))
    is_new = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz")
    return incremental.update_payers(spark, src, is_new, job_dir(spark, "payers_update", root, as_of, cutoff), as_of)


def metrics_history_upsert(spark: SparkSession, root: str,
                           first_as_of: str = "2024-05-15",
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the pack at ``first_as_of`` into an empty history, then upsert the run at ``as_of``."""
    src = load(spark, root, grids=False)
    table = job_dir(spark, "metrics_history", root, first_as_of, as_of) + "/history"
    names = list(pack.REPORTS)
    if history.read_history(spark, table) is None:
        history.upsert_history(spark, table, pack.report_pack(src, first_as_of), names,
                               first_as_of)
    return history.upsert_history(spark, table, pack.report_pack(src, as_of), names, as_of)


# ---------------------------------------------------------------- audits


def excluded_revenue_audit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ledger value the reports leave out, per day and reason."""
    src = load(spark, root, grids=False)
    return audits.excluded_revenue(_ledger(src.store, src.diamonds, src.gifts), src.users, as_of)


def gift_subscription_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily gift subscription purchases by status."""
    return audits.gift_subscription_daily(read_table(spark, root, "diamond_transactions_est"))


def revenue_by_store(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily settled revenue per region and store channel."""
    src = load(spark, root, grids=False)
    return audits.revenue_by_store(_ledger(src.store, src.diamonds, src.gifts), src.users, as_of)


def recipient_gross_daily(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily value of diamond spends received by each creator."""
    src = load(spark, root, grids=False)
    return audits.recipient_gross_daily(_ledger(src.store, src.diamonds, src.gifts),
                                        src.users, as_of)


def diamond_truncation_loss(spark: SparkSession, root: str) -> DataFrame:
    """Dollars lost per day by truncating diamond amounts to whole dollars."""
    src = load(spark, root, grids=False)
    return audits.diamond_truncation_loss(
        _ledger(src.store, src.diamonds, src.gifts, keep_diamonds=True))


def diamond_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Diamond store rows by day and number of settled legs matched."""
    return audits.diamond_match_audit(read_table(spark, root, "store_transaction"),
                                      read_table(spark, root, "diamond_transactions"))


def refund_audit(spark: SparkSession, root: str) -> DataFrame:
    """Refunds per day, region and store, which the reports leave out."""
    return audits.refund_audit(read_table(spark, root, "store_transaction"),
                               read_table(spark, root, "users_data"))


def late_arrival_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the store revenue that was loaded after the day's first report."""
    tables = [read_table(spark, root, name) for name in (
        "store_transaction", "store_loads", "report_runs", "diamond_transactions", "users_data")]
    return arrivals.late_arrival_impact(*tables)


def payer_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    """Retention and spend of payers by the month of their first payment."""
    return cohorts.payer_cohort_value(_udr(spark, root))


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in revenue per region, by new, returning, growing, shrinking and lost payers."""
    return cohorts.revenue_bridge(_udr(spark, root))


def revenue_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Expected daily revenue per region for the ``days`` days from ``as_of``, with a range."""
    src = load(spark, root, grids=False)
    return forecast.revenue_forecast(revenue_full_history(src, as_of), as_of, days)


def gift_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Users linked by diamond spends, grouped into connected communities."""
    return graph.gift_network_components(read_table(spark, root, "store_transaction"))


# ---------------------------------------------------------------- sources


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Typed copies of the five source tables, with row counts."""
    return source_jobs.load_sources(spark, root, job_dir(spark, "load_sources", root))


def quarantine_unusable_rows(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows no report can use, with reasons; kept rows are stored apart."""
    return source_jobs.quarantine_unusable_rows(spark, root, job_dir(spark, "quarantine", root))


def closed_account_erasure(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows removed and changed per table in new copies of the sources without closed accounts."""
    return erasure.erase_closed_accounts(spark, root, job_dir(spark, "closed_account_erasure", root, as_of), as_of)


def duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in each raw table."""
    return source_jobs.duplicate_row_audit(spark, root)


# ---------------------------------------------------------------- report feed


def coerce_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Delivered metric text read as numbers, bad values as zero."""
    return feed.coerce_metrics(read_table(spark, root, "report_feed"))


def dedupe_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered value per report metric, day and region."""
    return feed.dedupe_last_wins(read_table(spark, root, "report_feed"))


# ---------------------------------------------------------------- grids


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Grid cell texts in mixed date layouts cleaned to yyyy-MM-dd keys."""
    cells = read_table(spark, root, "grid_cells")
    return cells.filter(F.col("text").isNotNull()).select(
        "sheet_id", "row_no", "col_no", "text", normalize_date_text("text").alias("normalized"))


def resolve_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Sheet layouts with A1 references as numbers and a validity flag."""
    return grid.resolve_layouts(read_table(spark, root, "grid_layouts"))


def column_letters(spark: SparkSession, root: str) -> DataFrame:
    """A1 letters of every column number used in the grids, and back."""
    cols = read_table(spark, root, "grid_cells").select("col_no").distinct()
    return (cols.withColumn("letters", letters("col_no"))
            .withColumn("round_trip", column_number("letters")))


def grid_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Header rows and binding areas of every sheet with a valid layout."""
    valid = grid.valid_layouts(grid.resolve_layouts(read_table(spark, root, "grid_layouts")))
    return grid.grid_range_scan(valid, read_table(spark, root, "grid_cells"))


def extract_bindings(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows binding a report, region and metric."""
    valid = grid.valid_layouts(grid.resolve_layouts(read_table(spark, root, "grid_layouts")))
    return grid.extract_bindings(valid, read_table(spark, root, "grid_cells"))


def header_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Header cells per sheet by how they parse."""
    valid = grid.valid_layouts(grid.resolve_layouts(read_table(spark, root, "grid_layouts")))
    return grid.header_parse_audit(grid.header_row_cells(valid,
                                                         read_table(spark, root, "grid_cells")))


def grid_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 sql_dir: str | None = None) -> refresh.GridRefresh:
    """The refresh plan over the grid metrics, checkpointed once for all its branches."""
    src = load(spark, root)
    work_root(spark)
    metrics = refresh.grid_metrics(src, as_of, spark, sql_dir)
    return refresh.GridRefresh(metrics, src.layouts, src.cells)


def report_min_date(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Earliest day each report delivers."""
    return grid_refresh(spark, root, as_of).min_dates


def locate_start_column(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per sheet and report, the column of the report's first day, else the anchor."""
    return grid_refresh(spark, root, as_of).located


def header_axis(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The date axis each report writes along on each sheet."""
    return grid_refresh(spark, root, as_of).axis


def aligned_binding_values(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each binding's series laid along its report's date axis."""
    return grid_refresh(spark, root, as_of).aligned


def trim_to_data_span(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per binding row, the span of its aligned values."""
    return grid_refresh(spark, root, as_of).spans.select(
        "sheet_id", "row_no", "report", "first_col", "last_col", "values_in_span", "written")


def plan_clear_ranges(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per written binding row, the cells to clear before writing."""
    return grid_refresh(spark, root, as_of).plan


def grid_patch(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The cell changes of one refresh."""
    return grid_refresh(spark, root, as_of).patch


def apply_grid_patch(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The cells after the patch, written as a new snapshot beside the cells read."""
    r = grid_refresh(spark, root, as_of)
    path = next_snapshot(spark, job_dir(spark, "apply_grid_patch", root, as_of) + "/cells")
    whole_table(r.new_cells.hint("rebalance", "sheet_id"), "sheet_id").parquet(path)
    return refresh.read_snapshot(spark, path)


def refresh_grids(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every sheet after the refresh; the snapshot and summary are written once."""
    r = grid_refresh(spark, root, as_of)
    result = refresh.write_refresh(spark, r, job_dir(spark, "refresh_grids", root, as_of))
    if result["snapshot"] is None:
        return r.cells.select(*grid.CELL_KEY, "text", "num")
    return refresh.read_snapshot(spark, result["snapshot"])


def grid_history_diff(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The cells a refresh would change, old and new, stored for review; no grid is written."""
    return refresh.write_changes(spark, grid_refresh(spark, root, as_of),
                                 job_dir(spark, "grid_history_diff", root, as_of))


def refresh_chosen_sheets(spark: SparkSession, root: str, sheet_ids: Iterable[str] | None = None,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All grids after refreshing only the named sheets, or those whose latest run failed.

    The new snapshot takes over the cells of all other sheets. Without a sheet
    to refresh no report runs, and nothing is written when no cell changes.
    """
    cells, layouts = read_table(spark, root, "grid_cells"), read_table(spark, root, "grid_layouts")
    if sheet_ids is None:
        names, chosen = None, grid.latest_failed_sheets(read_table(spark, root, "report_runs"))
    else:
        names = sorted(set(sheet_ids))
        chosen = spark.createDataFrame([(name,) for name in names], "sheet_id string")
    layouts = layouts.join(chosen, "sheet_id", "left_semi").checkpoint()
    if layouts.isEmpty():
        return cells
    metrics = refresh.grid_metrics(load(spark, root), as_of)
    r = refresh.GridRefresh(metrics, layouts, cells.join(layouts, "sheet_id", "left_semi"))
    result = refresh.write_refresh(spark, r, job_dir(spark, "refresh_chosen_sheets", root, as_of, names),
                                   carried=cells.join(layouts, "sheet_id", "left_anti"))
    return cells if result["snapshot"] is None else refresh.read_snapshot(spark, result["snapshot"])


def refresh_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per sheet and report: what a refresh did."""
    return grid_refresh(spark, root, as_of).summary()


def export_range_plan(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The refresh as A1 write instructions."""
    return grid_refresh(spark, root, as_of).export_range_plan()


def binding_audit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each binding row: written, or why not."""
    return grid_refresh(spark, root, as_of).binding_audit()


def published_value_audit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Numbers on the refreshed sheets that disagree with the reports over all history."""
    return published.wrong_values(grid_refresh(spark, root, as_of), load(spark, root, grids=False), as_of)


def grid_wide_export(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each refreshed sheet as tab-separated text rows, also stored as text files per sheet."""
    cells = refresh_grids(spark, root, as_of)
    rows = refresh.wide_rows(cells)
    out = next_snapshot(spark, job_dir(spark, "grid_wide_export", root, as_of))
    numbered = F.concat(F.col("row_no").cast("string"), F.lit("\t"), "line")
    whole_table(rows.select("sheet_id", numbered.alias("value")), "sheet_id").text(out)
    return rows.select("sheet_id", "row_no", "line")


def daily_report_run(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     sql_dir: str | None = None) -> DataFrame:
    """Run all reports, refresh every grid, write the snapshot and reply with the run status.

    Alerts on the two built-in reports and the cells about to change are stored
    before the snapshot.
    ``sql_dir`` optionally names a folder of SQL reports run alongside the
    built-in ones.
    """
    r = grid_refresh(spark, root, as_of, sql_dir)
    out = job_dir(spark, "daily_report_run", root, as_of, sql_dir)
    _store_alerts(spark, r.metrics.filter(F.col("report").isin(*pack.REPORTS)), as_of, out)
    result = refresh.write_refresh(spark, r, out)
    summary = spark.read.parquet(result["summary"])
    return summary.agg(
        F.lit(as_of).cast("date").alias("as_of"),
        F.when(F.count_if(F.col("status") != "ok") == 0, F.lit("ok"))
         .otherwise(F.lit("partial")).alias("status"),
        F.countDistinct("report").alias("reports"),
        F.countDistinct("sheet_id").alias("sheets"),
        F.countDistinct(F.when(F.col("status") == "ok", F.col("sheet_id"))).alias("sheets_refreshed"),
        F.sum("written").alias("rows_written"),
        F.sum("skipped").alias("rows_skipped"),
        F.lit(bool(result["changed"])).alias("changed"),
        F.lit(result["snapshot"]).cast("string").alias("snapshot"))


def database_report_refresh(spark: SparkSession, root: str, env_var: str, reports: dict[str, str],
                            as_of: str = DEFAULT_AS_OF, driver: str | None = None) -> DataFrame:
    """Run reports in an external database, merge their results into every grid and return them.

    ``reports`` maps report names to SQL for that database and ``env_var``
    names the variable that holds its connection string. SQL that fails ends
    the run before any grid is written.
    """
    return _refresh_with(spark, root, pack.database_pack(spark, env_var, reports, as_of, driver),
                         job_dir(spark, "database_report_refresh", root, as_of, *reports))


def report_folder_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          folder: str = DAILY_REPORTS) -> DataFrame:
    """Run every SQL file of ``folder`` as a report, merge the results into every grid and return them.

    A missing folder, SQL that fails and a result without ``dt`` or ``region``
    end the run before any grid is written.
    """
    return _refresh_with(spark, root, pack.sql_pack(spark, load(spark, root, grids=False), as_of, folder),
                         job_dir(spark, "report_folder_refresh", root, as_of, folder))


def _refresh_with(spark: SparkSession, root: str, metrics: DataFrame, path: str) -> DataFrame:
    """Store ``metrics``, refresh every grid with them alone and return the stored rows."""
    metrics = pack.store_pack(spark, metrics, f"{path}/metrics")
    r = refresh.GridRefresh(metrics, read_table(spark, root, "grid_layouts"),
                            read_table(spark, root, "grid_cells"), materialize=False)
    refresh.write_refresh(spark, r, path)
    return metrics


# ---------------------------------------------------------------- streams


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily settled cash per region, kept current from the store transaction stream."""
    out = job_dir(spark, "stream_daily_revenue", root)
    users = read_table(spark, root, "users_data")
    return stream_jobs.run_daily_revenue(spark, table_pattern(root, "store_transaction"),
                                         users, out)


def stream_first_pay_day(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first and last settled pay day, kept current from the store stream."""
    out = job_dir(spark, "stream_first_pay_day", root)
    return stream_jobs.run_first_pay_day(spark, table_pattern(root, "store_transaction"),
                                         out)


def stream_feed_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest value of each fed report metric, kept current from the feed stream."""
    out = job_dir(spark, "stream_feed_latest", root)
    return stream_jobs.run_feed_latest(spark, table_pattern(root, "report_feed"), out)


def merge_stream_batches(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the streamed tables up to date and merge their finished batches into base tables."""
    return stream_jobs.merge_streams(
        spark, table_pattern(root, "store_transaction"), table_pattern(root, "report_feed"),
        read_table(spark, root, "users_data"), job_dir(spark, "merge_stream_batches", root), files_per_batch)


# ---------------------------------------------------------------- models


def payer_return_model(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Probability that each recent paying user-day is followed by a pay day within seven days."""
    src = load(spark, root, grids=False)
    return models.payer_return_scores(src, as_of)


def crown_level_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Crown level forecasts for paying user-days without a same-day gift."""
    src = load(spark, root, grids=False)
    return models.crown_level_forecast(src, as_of)
