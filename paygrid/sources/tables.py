"""Source tables: fixed schemas, typed reads and the load job.

Each table is read from ``<root>/<name>.parquet``. A read checks that every
declared column exists and casts it to the declared type, so a report never
runs on a silently re-typed or half-missing table. Only the selected columns
reach the Parquet scan (``ReadSchema`` in the plan), and filters placed on the
result are pushed into it by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BIGINT, INT, STR, DOUBLE = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Declared schemas of the raw inputs: ids bigint, money decimal(18,2),
# diamonds and bars bigint, levels and flags int, times without zone.
SCHEMAS: dict[str, T.StructType] = {
    "store_transaction": _schema(
        ("userid", BIGINT), ("touserid", BIGINT), ("storename", STR),
        ("amountdollars", MONEY), ("datecreated", TS), ("status", STR),
        ("productid", BIGINT), ("amountbars", BIGINT), ("exttransactionid", STR)),
    "diamond_transactions": _schema(
        ("exttransactionid", STR), ("totaldiamonds", BIGINT), ("status", STR)),
    "diamond_transactions_est": _schema(
        ("userid", BIGINT), ("totaldiamonds", BIGINT), ("datecreated", TS),
        ("status", STR), ("type", STR)),
    "goodie_transaction": _schema(
        ("fromuserid", BIGINT), ("datecreated", TS), ("reserved_int_5", INT)),
    "users_data": _schema(
        ("userid", BIGINT), ("locale", STR), ("language", STR), ("country", STR),
        ("globalspenderrank", INT), ("terminated", INT)),
    "grid_layouts": _schema(
        ("sheet_id", STR), ("write_anchor", INT), ("start_cell", STR), ("param_range", STR)),
    "grid_cells": _schema(
        ("sheet_id", STR), ("row_no", INT), ("col_no", INT), ("text", STR), ("num", DOUBLE)),
    "report_feed": _schema(
        ("report", STR), ("dt", TS), ("region", STR), ("metric", STR),
        ("value_text", STR), ("loaded_at", TS)),
    "store_loads": _schema(("exttransactionid", STR), ("loaded_at", TS)),
    "report_runs": _schema(
        ("run_id", BIGINT), ("sheet_id", STR), ("as_of", TS), ("finished_at", TS), ("status", STR)),
}

# The five transaction and user tables the two reports read.
REPORT_SOURCES = ("store_transaction", "diamond_transactions",
                  "diamond_transactions_est", "goodie_transaction", "users_data")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the declared schema of table ``name``.

    Raises ValueError naming the table and the columns it lacks.
    """
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_pattern(root: str, name: str) -> str:
    """A path pattern matching exactly the table's file or folder.

    The brace form is a Hadoop glob, which is what a file stream source needs
    when a table is a single Parquet file rather than a folder of files.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; a missing file or column fails."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


@dataclass
class Sources:
    """The raw inputs of one run, as lazily read DataFrames."""

    store: DataFrame
    diamonds: DataFrame
    gifts: DataFrame
    goodies: DataFrame
    users: DataFrame
    layouts: DataFrame | None = None
    cells: DataFrame | None = None
    feed: DataFrame | None = None


def load(spark: SparkSession, root: str, grids: bool = True) -> Sources:
    """All inputs under ``root``; the grid and feed tables only when ``grids``."""
    def read(name: str) -> DataFrame:
        return read_table(spark, root, name)

    return Sources(
        store=read("store_transaction"),
        diamonds=read("diamond_transactions"),
        gifts=read("diamond_transactions_est"),
        goodies=read("goodie_transaction"),
        users=read("users_data"),
        layouts=read("grid_layouts") if grids else None,
        cells=read("grid_cells") if grids else None,
        feed=read("report_feed") if grids else None,
    )
