"""Odd sheet cells: rows without a report name, long numbers and texts with tabs. All made up here."""

from paygrid import steps
from paygrid.operators.grid import extract_bindings
from paygrid.plans.refresh import wide_rows
from paygrid.sources.tables import read_table

CELLS = "sheet_id string, row_no int, col_no int, text string, num double"


def test_wide_rows_are_plain_text(spark):
    cells = spark.createDataFrame([
        ("s", 1, 1, None, 12345678.0), ("s", 1, 2, "a\tb\nc\\", None), ("s", 1, 4, None, 12345678.25),
        ("s", 1, 5, None, 0.5), ("s", 1, 6, "1.0", None), ("s", 1, 7, None, 1e300)], CELLS)
    line = wide_rows(cells).first()["line"]
    assert line.split("\t") == ["12345678", "a\\tb\\nc\\\\", "", "12345678.25", "0.5", "1.0", "1.0E300"]


def test_scan_counts_rows_and_filled_cells(spark, data_root):
    root = f"{data_root}/sf0.001"
    for row in steps.scan_tables(spark, root).collect():
        held = read_table(spark, root, row["table_name"]).collect()
        assert (row["rows"], row["filled"]) == (len(held), sum(v is not None for r in held for v in r))


def test_a_row_without_report_name_still_binds(spark):
    layout = spark.createDataFrame(
        [("s", 1, 5, 2, 9, 1, 3)],
        "sheet_id string, header_row int, start_col int, bind_first_row int, bind_last_row int,"
        "bind_first_col int, bind_last_col int")
    cells = spark.createDataFrame([("s", 2, 3, "gross", None), ("s", 3, 1, "payers", None)], CELLS)
    assert [tuple(r) for r in extract_bindings(layout, cells).collect()] == [("s", 2, None, "", "gross")]
