"""Grid refresh: merge report metrics into every sheet's grid in one lazy plan.

The metrics table is checkpointed once (to the shared checkpoint folder) and
read by every branch of the plan, so the reports are not recomputed per
branch and a lost executor does not force the reports to rerun.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.a1 import cell_name, letters
from ..operators import grid as G
from ..operators.feed import DEDUPE_LAST_WINS_SQL, dedupe_last_wins
from ..operators.joins import pair_with_all
from ..sources.tables import Sources
from ..sources.snapshots import next_snapshot, whole_table
from .pack import REPORTS, read_sql_reports, report_pack, report_pack_with_sql


def grid_metrics(src: Sources, as_of: str = DEFAULT_AS_OF, spark: SparkSession | None = None,
                 sql_dir: str | None = None) -> DataFrame:
    """Metrics the grids can show: the report pack plus the latest feed values of other reports.

    With ``sql_dir`` the SQL reports of that folder join the pack; fed rows of
    a report the run produces itself are left out.
    """
    if sql_dir is None:
        pack = report_pack(src, as_of)
        produced = list(REPORTS)
    else:
        pack = report_pack_with_sql(spark, src, as_of, sql_dir)
        produced = list(REPORTS) + list(read_sql_reports(spark, sql_dir))
    feed = (dedupe_last_wins(src.feed)
            .filter(~F.col("report").isin(*produced))
            .select("report", "dt", "region", "metric", "value"))
    return pack.unionByName(feed)


class GridRefresh:
    """Every step of one refresh over one snapshot of the cells, as lazy DataFrames."""

    def __init__(self, metrics: DataFrame, layouts: DataFrame, cells: DataFrame,
                 materialize: bool = True):
        # The metrics feed many branches; one reliable checkpoint computes the
        # reports once and keeps every branch's plan short.
        self.metrics = metrics.checkpoint() if materialize else metrics
        self.layouts = layouts
        self.cells = cells

    @cached_property
    def resolved(self) -> DataFrame:
        return G.resolve_layouts(self.layouts)

    @cached_property
    def valid(self) -> DataFrame:
        return G.valid_layouts(self.resolved)

    @cached_property
    def header_cells(self) -> DataFrame:
        # Header rows are small (at most 702 cells per sheet) and feed several
        # branches; materializing them once keeps the date normalization from
        # being recomputed, and inlined, in every branch.
        return G.header_row_cells(self.valid, self.cells).checkpoint()

    @cached_property
    def min_dates(self) -> DataFrame:
        return G.report_min_date(self.metrics)

    @cached_property
    def sheet_reports(self) -> DataFrame:
        # Every sheet with every report: the key set of the summary.
        return pair_with_all(self.resolved.select("sheet_id", "valid", "write_anchor"),
                             self.min_dates)

    @cached_property
    def located(self) -> DataFrame:
        return G.locate_start_column(self.resolved, self.header_cells, self.min_dates,
                                     pairs=self.sheet_reports)

    @cached_property
    def axis(self) -> DataFrame:
        return G.header_axis(self.located, self.header_cells)

    @cached_property
    def bindings(self) -> DataFrame:
        return G.extract_bindings(self.valid, self.cells)

    @cached_property
    def aligned(self) -> DataFrame:
        # Read by the spans, the patch, the audit and the export plan.
        return G.aligned_binding_values(self.bindings, self.axis, self.metrics).checkpoint()

    @cached_property
    def spans(self) -> DataFrame:
        return G.trim_to_data_span(self.aligned)

    @cached_property
    def plan(self) -> DataFrame:
        return G.plan_clear_ranges(self.spans, self.axis)

    @cached_property
    def patch(self) -> DataFrame:
        return G.grid_patch(self.plan, self.spans, self.aligned)

    @cached_property
    def new_cells(self) -> DataFrame:
        return G.apply_grid_patch(self.cells, self.patch)

    def changes(self) -> DataFrame:
        """Cells whose text or number the refresh changes, with the old and the new ones.

        Only cells of the patch can change, so no other cell is compared. A
        missing cell reads as NULL text and number.
        """
        new = self.patch.select(*G.CELL_KEY, F.lit(None).cast("string").alias("text"), "num")
        old = self.cells.join(new.select(*G.CELL_KEY), G.CELL_KEY, "left_semi")
        return G.changed_cells(old, new)

    def summary(self) -> DataFrame:
        """Per sheet and report: status, start column, bindings matched, written, skipped."""
        pairs = self.sheet_reports.select("sheet_id", "report", "valid", "min_date")
        widths = self.axis.groupBy("sheet_id", "report").agg(F.count(F.lit(1)).alias("n_axis"))
        matched = self.bindings.groupBy("sheet_id", "report").agg(
            F.count(F.lit(1)).alias("n_matched"))
        written = (self.spans.filter(F.col("written")).groupBy("sheet_id", "report")
                   .agg(F.count(F.lit(1)).alias("n_written")))
        keys = ["sheet_id", "report"]
        rows = (pairs.join(widths, keys, "left")
                .join(self.located.select(*keys, "write_col", "found"), keys, "left")
                .join(matched, keys, "left").join(written, keys, "left"))
        status = (F.when(~F.col("valid"), F.lit("bad_layout"))
                  .when(F.col("n_axis").isNull(), F.lit("no_header"))
                  .otherwise(F.lit("ok")))
        ok = F.col("status") == "ok"
        n_matched = F.when(ok, F.coalesce("n_matched", F.lit(0))).otherwise(F.lit(0)).cast("long")
        n_written = F.when(ok, F.coalesce("n_written", F.lit(0))).otherwise(F.lit(0)).cast("long")
        return (rows.withColumn("status", status)
                .select("sheet_id", "report", "status", "min_date",
                        F.when(ok, F.col("write_col")).cast("int").alias("write_col"),
                        F.when(ok, F.col("found")).alias("found"),
                        n_matched.alias("matched"), n_written.alias("written"),
                        (n_matched - n_written).alias("skipped")))

    def binding_audit(self) -> DataFrame:
        """Each binding row: written, or the first reason it stayed untouched."""
        m = self.metrics
        known_reports = self.min_dates.select("report", F.lit(True).alias("r_ok"))
        has_axis = self.axis.select("sheet_id", "report").distinct().withColumn("a_ok", F.lit(True))
        metrics_known = m.select("report", "metric").distinct().withColumn("m_ok", F.lit(True))
        regions_known = (m.select("report", "metric", "region").distinct()
                         .withColumn("g_ok", F.lit(True)))
        spans = self.spans.select("sheet_id", "row_no", F.col("written").alias("w"))
        rows = (self.bindings.join(known_reports, "report", "left")
                .join(has_axis, ["sheet_id", "report"], "left")
                .join(metrics_known, ["report", "metric"], "left")
                .join(regions_known, ["report", "metric", "region"], "left")
                .join(spans, ["sheet_id", "row_no"], "left"))
        status = (F.when(F.col("r_ok").isNull(), F.lit("unknown_report"))
                  .when(F.col("a_ok").isNull(), F.lit("no_header"))
                  .when(F.col("m_ok").isNull(), F.lit("unknown_metric"))
                  .when(F.col("g_ok").isNull(), F.lit("unknown_region"))
                  .when(~F.coalesce(F.col("w"), F.lit(False)), F.lit("no_data"))
                  .otherwise(F.lit("written")))
        return rows.select("sheet_id", "row_no", "report", "region", "metric",
                           status.alias("status"))

    def export_range_plan(self) -> DataFrame:
        """The refresh as A1 instructions: start cell, clear range and ordered values."""
        spans = self.spans.filter(F.col("written")).select(
            "sheet_id", "row_no", "first_col", "last_col")
        in_span = (self.aligned.join(spans, ["sheet_id", "row_no"])
                   .filter(F.col("col_no").between(F.col("first_col"), F.col("last_col"))))
        vals = (in_span.groupBy("sheet_id", "row_no")
                .agg(F.sort_array(F.collect_list(F.struct("col_no", "value"))).alias("cells"))
                .select("sheet_id", "row_no",
                        F.transform("cells", lambda c: c["value"]).alias("vals")))
        row = F.col("row_no").cast("string")
        return (self.plan.join(vals, ["sheet_id", "row_no"])
                .select("sheet_id", "report", "row_no",
                        cell_name("clear_from", "row_no").alias("write_cell"),
                        F.concat(letters("clear_from"), row, F.lit(":"),
                                 letters("clear_to"), row).alias("clear_range"),
                        "vals"))


def wide_rows(cells: DataFrame) -> DataFrame:
    """Each sheet row as one tab-separated line of cell texts, blanks kept in place.

    Numbers are shown in their shortest decimal form, without an exponent where
    12 decimal places hold them. Tabs, line breaks and backslashes in a cell are
    written as \\t, \\n, \\r and \\\\. Each row gathers only
    its own cells (bounded by the sheet's width), so the job scales with the
    number of rows.
    """
    text = F.col("text")
    for mark, written in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(mark), F.lit(written))
    plain = F.col("num").try_cast("decimal(38,12)")
    number = F.when(plain.cast("double") == F.col("num"), plain.cast("string")).otherwise(F.col("num").cast("string"))
    shown = F.coalesce(text, F.regexp_replace(number, r"\.0+$|(\.[0-9]*[1-9])0+$", "$1"))
    per_row = (cells.filter(F.col("col_no") >= 1)
               .groupBy("sheet_id", "row_no")
               .agg(F.map_from_entries(F.collect_list(F.struct("col_no", shown))).alias("m"),
                    F.max("col_no").alias("width")))
    line = F.array_join(
        F.transform(F.sequence(F.lit(1), F.col("width")),
                    lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(""))), "\t")
    return per_row.select("sheet_id", "row_no", line.alias("line"), "width")


def write_changes(spark: SparkSession, refresh: GridRefresh, out: str) -> DataFrame:
    """Store the cells a refresh changes as a new snapshot below ``out`` and return them."""
    path = next_snapshot(spark, f"{out}/changes")
    refresh.changes().write.mode("overwrite").parquet(path)
    return spark.read.schema(G.CHANGES_SCHEMA).parquet(path)


def write_refresh(spark: SparkSession, refresh: GridRefresh, out: str,
                  carried: DataFrame | None = None) -> dict[str, object]:
    """Write the refreshed snapshot (partitioned by sheet) and the summary under ``out``.

    The changed cells are stored first, so they can be reviewed before the
    snapshot appears; without any, no snapshot is written. ``carried`` holds
    the cells of sheets that aren't refreshed, which the snapshot takes over.
    Each run writes new numbered snapshots, so what earlier runs wrote stays
    readable.
    """
    snapshot, summary_path = (next_snapshot(spark, f"{out}/{part}") for part in ("cells", "summary"))
    changed = not write_changes(spark, refresh, out).isEmpty()
    if changed:
        cells = refresh.new_cells
        if carried is not None:
            cells = cells.unionByName(carried.select(cells.columns))
        # One file per sheet, unless a sheet is large enough to be split.
        whole_table(cells.hint("rebalance", "sheet_id"), "sheet_id").parquet(snapshot)
    refresh.summary().write.mode("overwrite").parquet(summary_path)
    return {"changed": changed, "snapshot": snapshot if changed else None,
            "summary": summary_path}


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot written by :func:`write_refresh`, in the cell table's column order."""
    schema = "row_no int, col_no int, text string, num double, sheet_id string"
    return spark.read.schema(schema).parquet(path).select(*G.CELL_KEY, "text", "num")


# ---------------------------------------------------------------- oracle SQL
# The refresh written in SQL for the default as_of, as a test oracle. Each
# constant selects one step; GRID_CTE holds the shared steps.

def _col_num(expr: str) -> str:
    return (f"list_reduce(list_transform(string_split({expr}, ''), lambda c: ascii(c) - 64), "
            f"lambda a, b: a * 26 + b)")


def _iso(y: str, m: str, d: str) -> str:
    return f"({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'))"


def _normalize_sql(t: str) -> str:
    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({t}, '^{pattern}$', {i})"
    ymd_dash = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
    ymd_slash = "([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})"
    xyy = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    cjk = "([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日"
    loose = "([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})"
    out = [f"CASE WHEN {t} = '' THEN {t}"]
    for pattern, order in ((ymd_dash, (1, 2, 3)), (ymd_slash, (1, 2, 3)), (xyy, (3, 1, 2)),
                           (xyy, (3, 2, 1)), (cjk, (1, 2, 3))):
        iso = _iso(*(g(pattern, i) for i in order))
        out.append(f" WHEN regexp_full_match({t}, '{pattern}') "
                   f"AND try_strptime({iso}, '%Y-%m-%d') IS NOT NULL THEN {iso}")
    out.append(f" WHEN regexp_full_match({t}, '{loose}') THEN "
               f"{_iso(g(loose, 1), g(loose, 2), g(loose, 3))}")
    out.append(f" WHEN regexp_full_match({t}, '{xyy}') THEN "
               f"{_iso(g(xyy, 3), g(xyy, 1), g(xyy, 2))}")
    out.append(f" ELSE {t} END")
    return "".join(out)


def _real_sql(t: str) -> str:
    return (f"coalesce(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL, false)")


NORMALIZE_DATES_SQL = f"""
SELECT sheet_id, row_no, col_no, text, {_normalize_sql('text')} AS normalized
FROM grid_cells WHERE text IS NOT NULL
"""

RESOLVE_LAYOUTS_SQL = f"""
SELECT sheet_id,
  coalesce(regexp_full_match(start_cell, '[A-Z]+[0-9]+'), false) AS valid,
  CASE WHEN regexp_full_match(start_cell, '[A-Z]+[0-9]+')
       THEN CAST({_col_num("regexp_extract(start_cell, '^([A-Z]+)', 1)")} AS INTEGER) END AS start_col,
  CASE WHEN regexp_full_match(start_cell, '[A-Z]+[0-9]+')
       THEN TRY_CAST(regexp_extract(start_cell, '([0-9]+)$', 1) AS INTEGER) END AS header_row,
  write_anchor,
  CASE WHEN regexp_full_match(param_range, '[A-Z]+:[A-Z]+')
         OR regexp_full_match(param_range, '[A-Z]+[0-9]+:[A-Z]+[0-9]+')
       THEN CAST({_col_num("regexp_extract(param_range, '^([A-Z]+)', 1)")} AS INTEGER) END
    AS bind_first_col,
  CASE WHEN regexp_full_match(param_range, '[A-Z]+:[A-Z]+')
         OR regexp_full_match(param_range, '[A-Z]+[0-9]+:[A-Z]+[0-9]+')
       THEN CAST({_col_num("regexp_extract(param_range, ':([A-Z]+)', 1)")} AS INTEGER) END
    AS bind_last_col,
  CASE WHEN regexp_full_match(param_range, '[A-Z]+[0-9]+:[A-Z]+[0-9]+')
       THEN TRY_CAST(regexp_extract(param_range, '^[A-Z]+([0-9]+):', 1) AS INTEGER) END
    AS bind_first_row,
  CASE WHEN regexp_full_match(param_range, '[A-Z]+[0-9]+:[A-Z]+[0-9]+')
       THEN TRY_CAST(regexp_extract(param_range, ':[A-Z]+([0-9]+)$', 1) AS INTEGER) END
    AS bind_last_row
FROM grid_layouts
"""


def _letters_sql(n: str) -> str:
    return (f"(CASE WHEN {n} > 702 THEN chr(CAST(65 + (({n} - 703) // 676) % 26 AS INTEGER)) "
            f"ELSE '' END || CASE WHEN {n} > 26 THEN chr(CAST(65 + (({n} - 27) // 26) % 26 "
            f"AS INTEGER)) ELSE '' END || CASE WHEN {n} >= 1 THEN chr(CAST(65 + ({n} - 1) % 26 "
            f"AS INTEGER)) ELSE '' END)")


COLUMN_LETTERS_SQL = f"""
SELECT col_no, {_letters_sql('col_no')} AS letters,
       CASE WHEN col_no >= 1 THEN col_no END AS round_trip
FROM (SELECT DISTINCT col_no FROM grid_cells)
"""
