"""Report grids held as tables of cells, and the refresh that writes metrics into them.

A grid is a sheet of cells (``sheet_id, row_no, col_no, text, num``) with a
header row of dates and binding rows that name a report, region and metric.
The refresh finds where each report's data starts on the date axis, lays each
binding's series along that axis, clears the row's planned range and writes
the new values, leaving every other cell alone.

All steps are joins and aggregations keyed by sheet. Per-sheet fan-out is
bounded by the date axis, which never passes column ZZ (702), so no step
grows with the square of anything. Sheet layouts are a configuration table;
they are broadcast after a size check, so the cells of a very large sheet
never shuffle to one task for the layout join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.a1 import (CELL_PATTERN, COLUMN_RANGE_PATTERN, LAST_SEARCH_COLUMN,
                            RECT_RANGE_PATTERN, column_number)
from ..functions.dates import is_real_iso_date, iso_text, normalize_date_text
from .joins import pair_with_all

CELL_KEY = ["sheet_id", "row_no", "col_no"]


def resolve_layouts(layouts: DataFrame) -> DataFrame:
    """Layouts with their A1 references turned into row and column numbers.

    ``start_cell`` must be capitals then digits; anything else is invalid and
    gets NULL coordinates. ``param_range`` 'H:J' binds columns on all rows,
    'H3:J40' a rectangle; other forms bind nothing.
    """
    cell, rng = F.col("start_cell"), F.col("param_range")
    valid = F.coalesce(cell.rlike(CELL_PATTERN), F.lit(False))
    is_cols = F.coalesce(rng.rlike(COLUMN_RANGE_PATTERN), F.lit(False))
    is_rect = F.coalesce(rng.rlike(RECT_RANGE_PATTERN), F.lit(False))

    def part(pattern: str, idx: int):
        return F.regexp_extract(rng, pattern, idx)

    return layouts.select(
        "sheet_id", valid.alias("valid"),
        F.when(valid, column_number(F.regexp_extract(cell, CELL_PATTERN, 1))).alias("start_col"),
        F.when(valid, F.regexp_extract(cell, CELL_PATTERN, 2).try_cast("int")).alias("header_row"),
        F.col("write_anchor").cast("int").alias("write_anchor"),
        F.when(is_cols, column_number(part(COLUMN_RANGE_PATTERN, 1)))
         .when(is_rect, column_number(part(RECT_RANGE_PATTERN, 1))).alias("bind_first_col"),
        F.when(is_cols, column_number(part(COLUMN_RANGE_PATTERN, 2)))
         .when(is_rect, column_number(part(RECT_RANGE_PATTERN, 3))).alias("bind_last_col"),
        F.when(is_rect, part(RECT_RANGE_PATTERN, 2).try_cast("int")).alias("bind_first_row"),
        F.when(is_rect, part(RECT_RANGE_PATTERN, 4).try_cast("int")).alias("bind_last_row"),
    )


def valid_layouts(resolved: DataFrame) -> DataFrame:
    """Resolved layouts whose cell references are all valid."""
    return resolved.filter(F.col("valid"))


def header_row_cells(valid: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells on each valid sheet's header row up to column ZZ, with normalized text."""
    lay = valid.select("sheet_id", "header_row", "start_col")
    return (cells.join(lay, "sheet_id")
            .filter((F.col("row_no") == F.col("header_row"))
                    & F.col("col_no").between(1, LAST_SEARCH_COLUMN))
            .select("sheet_id", "col_no", "start_col", "text", "num",
                    normalize_date_text("text").alias("header")))


def binding_area_cells(valid: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells inside each valid sheet's binding columns (and rows, when bounded)."""
    lay = valid.filter(F.col("bind_first_col").isNotNull()).select(
        "sheet_id", "bind_first_col", "bind_last_col", "bind_first_row", "bind_last_row")
    in_rows = (F.col("bind_first_row").isNull()
               | F.col("row_no").between(F.col("bind_first_row"), F.col("bind_last_row")))
    return (cells.join(lay, "sheet_id")
            .filter(F.col("col_no").between(F.col("bind_first_col"), F.col("bind_last_col"))
                    & in_rows))


def grid_range_scan(valid: DataFrame, cells: DataFrame) -> DataFrame:
    """The header row (from the start column to ZZ) and binding area of each valid sheet."""
    cols = ["sheet_id", "area", "row_no", "col_no", "text", "num"]
    lay = valid.select("sheet_id", "header_row", "start_col")
    header = (cells.join(lay, "sheet_id")
              .filter((F.col("row_no") == F.col("header_row"))
                      & F.col("col_no").between(F.col("start_col"), F.lit(LAST_SEARCH_COLUMN)))
              .withColumn("area", F.lit("header")).select(*cols))
    binds = binding_area_cells(valid, cells).withColumn("area", F.lit("bindings")).select(*cols)
    return header.unionByName(binds)


def report_min_date(metrics: DataFrame) -> DataFrame:
    """Earliest day and row count of each report in the metrics table."""
    return metrics.groupBy("report").agg(F.min("dt").alias("min_date"),
                                         F.count(F.lit(1)).alias("rows_in"))


def locate_start_column(resolved: DataFrame, header_cells: DataFrame,
                        min_dates: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per valid sheet and report: the leftmost header equal to the report's first day.

    Searches from the sheet's start column to ZZ; without a match the sheet's
    ``write_anchor`` is used and ``found`` is false. ``pairs`` (every sheet
    with every report, as built for the refresh summary) saves rebuilding it.
    """
    reports = min_dates.select("report", "min_date", iso_text("min_date").alias("min_key"))
    if pairs is None:
        pairs = pair_with_all(resolved.select("sheet_id", "valid", "write_anchor"), min_dates)
    pairs = pairs.filter(F.col("valid")).select("sheet_id", "write_anchor", "report",
                                                "min_date")
    candidates = (header_cells
                  .filter((F.col("col_no") >= F.col("start_col")) & is_real_iso_date("header"))
                  .select("sheet_id", "col_no", F.col("header").alias("min_key")))
    hits = (candidates.join(reports.select("report", "min_key"), "min_key")
            .groupBy("sheet_id", "report").agg(F.min("col_no").alias("hit_col")))
    located = pairs.join(hits, ["sheet_id", "report"], "left")
    return located.select(
        "sheet_id", "report", "min_date",
        F.coalesce("hit_col", "write_anchor").cast("int").alias("write_col"),
        F.col("hit_col").isNotNull().alias("found"))


def header_axis(located: DataFrame, header_cells: DataFrame) -> DataFrame:
    """The date axis each report writes along: from its write column to the last header.

    One row per column, blanks and non-dates included; empty when no header
    cell lies at or after the write column.
    """
    cells = header_cells.select("sheet_id", "col_no", "text", "header")
    last = (located.select("sheet_id", "report", "write_col")
            .join(cells.select("sheet_id", "col_no"), "sheet_id")
            .filter(F.col("col_no") >= F.col("write_col"))
            .groupBy("sheet_id", "report").agg(F.max("col_no").alias("last_col")))
    spans = located.join(last, ["sheet_id", "report"]).select(
        "sheet_id", "report", "write_col",
        F.explode(F.sequence(F.col("write_col"), F.col("last_col"))).alias("col_no"))
    axis = spans.join(cells, ["sheet_id", "col_no"], "left")
    return axis.select(
        "sheet_id", "report", F.col("col_no").cast("int"),
        (F.col("col_no") - F.col("write_col")).cast("int").alias("pos"),
        F.when(F.col("text").isNull(), F.lit("")).otherwise(F.col("header")).alias("header"))


def extract_bindings(valid: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows of the binding area that name a report, region and metric.

    A row binds when its last filled cell in the area is the third one. The
    region is '' when its cell is missing, the report NULL, which matches no
    report. Text is kept exactly as written.
    """
    area = binding_area_cells(valid, cells)
    pos = F.col("col_no") - F.col("bind_first_col") + 1
    filled = F.col("text").isNotNull() | F.col("num").isNotNull()

    def text_at(k: int):
        return F.max(F.when(pos == k, F.col("text")))

    rows = (area.groupBy("sheet_id", "row_no")
            .agg(F.max(F.when(filled, pos)).alias("length"),
                 text_at(1).alias("report"), text_at(2).alias("region"),
                 text_at(3).alias("metric")))
    return (rows.filter(F.col("length") == 3)
            .select("sheet_id", F.col("row_no").cast("int"), "report",
                    F.coalesce("region", F.lit("")).alias("region"), "metric"))


def aligned_binding_values(bindings: DataFrame, axis: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each binding's metric series laid along its report's date axis on the sheet.

    A header without data gets NULL; data without a header is dropped; a
    repeated date header gets the value in each of its columns. Region and
    metric match exactly, so a NULL region matches nothing.
    """
    slots = bindings.join(axis, ["sheet_id", "report"])
    series = metrics.select("report", "region", "metric",
                            iso_text("dt").alias("header"), "value")
    return (slots.join(series, ["report", "region", "metric", "header"], "left")
            .select("sheet_id", "row_no", "report", "col_no", "header", "value"))


def trim_to_data_span(aligned: DataFrame) -> DataFrame:
    """Per binding row, the first and last column holding a value; unwritten when none."""
    has = F.col("value").isNotNull()
    spans = (aligned.groupBy("sheet_id", "row_no", "report")
             .agg(F.min(F.when(has, F.col("col_no"))).alias("first_col"),
                  F.max(F.when(has, F.col("col_no"))).alias("last_col"),
                  F.count("value").alias("values_in_span")))
    return spans.withColumn("written", F.col("values_in_span") > 0)


def plan_clear_ranges(spans: DataFrame, axis: DataFrame) -> DataFrame:
    """Cells to clear per written row: as many as the axis has columns, from the first value.

    The range may pass the last header and wipe non-date columns; cells left
    of the first value keep their contents.
    """
    widths = axis.groupBy("sheet_id", "report").agg(
        F.count(F.lit(1)).cast("int").alias("n_headers"))
    return (spans.filter(F.col("written")).join(widths, ["sheet_id", "report"])
            .select("sheet_id", "row_no", "report",
                    F.col("first_col").alias("clear_from"),
                    (F.col("first_col") + F.col("n_headers") - 1).cast("int").alias("clear_to"),
                    "n_headers"))


def grid_patch(plan: DataFrame, spans: DataFrame, aligned: DataFrame) -> DataFrame:
    """Cell changes of a refresh: new values inside each span, NULL (cleared) elsewhere."""
    cols = (plan.join(spans.select("sheet_id", "row_no", "last_col"), ["sheet_id", "row_no"])
            .select("sheet_id", "report", "row_no", "last_col",
                    F.explode(F.sequence("clear_from", "clear_to")).alias("col_no")))
    values = aligned.select("sheet_id", "row_no", "col_no", "value")
    return (cols.join(values, ["sheet_id", "row_no", "col_no"], "left")
            .select("sheet_id", "report", "row_no", F.col("col_no").cast("int"),
                    F.when(F.col("col_no") <= F.col("last_col"), F.col("value")).alias("num")))


def apply_grid_patch(cells: DataFrame, patch: DataFrame) -> DataFrame:
    """Replace the patched range and keep every other cell unchanged.

    Patch cells with a value become numeric cells; cleared ones disappear.
    Applying the same patch twice gives the same cells.
    """
    kept = cells.join(patch.select(*CELL_KEY), CELL_KEY, "left_anti")
    written = patch.filter(F.col("num").isNotNull()).select(
        *CELL_KEY, F.lit(None).cast("string").alias("text"), "num")
    return kept.select(*CELL_KEY, "text", "num").unionByName(written)


CHANGES_SCHEMA = ("sheet_id string, row_no int, col_no int, change string, old_text string, old_num double, "
                  "new_text string, new_num double")


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells whose text or number differs between two versions of a grid.

    A missing cell reads as NULL text and NULL number, NaN equals NaN and NULL
    equals only NULL. ``change`` is added, removed or changed. Both versions
    are grouped by cell in one shuffle.
    """
    sides = [df.select(*CELL_KEY, F.lit(side).alias("side"), F.struct("text", "num").alias("held"))
             for side, df in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1]).groupBy(*CELL_KEY).agg(
        *[F.max(F.when(F.col("side") == side, F.col("held"))).alias(side) for side in ("old", "new")])
    columns = both.select(*CELL_KEY, *[F.col(f"{side}.{part}").alias(f"{side}_{part}")
                                       for side in ("old", "new") for part in ("text", "num")])
    differs = ~(F.col("old_text").eqNullSafe(F.col("new_text")) & F.col("old_num").eqNullSafe(F.col("new_num")))

    def empty(side: str) -> Column:
        return F.col(f"{side}_text").isNull() & F.col(f"{side}_num").isNull()

    change = F.when(empty("old"), "added").when(empty("new"), "removed").otherwise("changed")
    return columns.filter(differs).select(*CELL_KEY, change.alias("change"), "old_text", "old_num",
                                          "new_text", "new_num")


def latest_failed_sheets(runs: DataFrame) -> DataFrame:
    """``sheet_id`` of each sheet whose latest run ended with a status other than SUCCESS.

    The latest run is the one that finished last, of several the one with the
    largest number. A run without a status counts as failed.
    """
    last = F.max(F.struct("finished_at", "run_id", "status")).alias("last")
    return (runs.groupBy("sheet_id").agg(last)
            .filter(~F.col("last.status").eqNullSafe("SUCCESS")).select("sheet_id"))


def header_parse_audit(header_cells: DataFrame) -> DataFrame:
    """Header cells per sheet by how they parse: real date, unchecked date-like, or other."""
    shaped = F.col("header").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    kind = (F.when(is_real_iso_date("header"), F.lit("date"))
            .when(shaped, F.lit("unchecked")).otherwise(F.lit("other")))
    return (header_cells
            .filter((F.col("col_no") >= F.col("start_col")) & F.col("text").isNotNull())
            .groupBy("sheet_id", kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.countDistinct("header").alias("distinct_headers"))
            .withColumn("repeated", F.col("cells") - F.col("distinct_headers")))
