"""Erasing closed accounts from the source tables.

The cleaned tables are written as new copies. They count as usable once both
reports have been found unchanged on them; until then no reader is pointed to
them, and the tables they were made from are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..sources.snapshots import latest_snapshot, next_snapshot
from ..sources.tables import load, read_table
from .payers import payers_report
from .revenue import revenue_report

# Column naming the acting user in each table that has one.
OWNER = {"users_data": "userid", "store_transaction": "userid", "diamond_transactions_est": "userid",
         "goodie_transaction": "fromuserid"}
# Tables whose rows belong to the store rows with the same external id.
BY_STORE_ID = ("diamond_transactions", "store_loads")
COUNTS = "table_name string, rows_before long, rows_removed long, rows_changed long, rows_after long"


def closed_accounts(users: DataFrame) -> DataFrame:
    """``userid`` of every closed account (terminated exactly 1)."""
    return users.filter((F.col("terminated") == 1) & F.col("userid").isNotNull()).select("userid").distinct()


def _names_one(rows: DataFrame, column: str, closed: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``column`` names a closed account (NULL names none)."""
    marked = closed.select(F.col("userid").alias("_closed"))
    return (rows.join(marked, F.col(column) == F.col("_closed"), "left")
            .withColumn(flag, F.col("_closed").isNotNull()).drop("_closed"))


def erased_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with ``_removed`` (the row goes) and ``_changed`` (its recipient is emptied).

    Rows tied to a store row by external id go when every store row with that
    id goes. An id is compared as exact text, and a NULL id ties nothing.
    Repeated rows are kept or removed alike.
    """
    closed = closed_accounts(tables["users_data"]).checkpoint()
    out = {name: _names_one(tables[name], column, closed, "_removed").withColumn("_changed", F.lit(False))
           for name, column in OWNER.items()}
    store = _names_one(out["store_transaction"].drop("_changed"), "touserid", closed, "_changed")
    out["store_transaction"] = (store.withColumn("_changed", F.col("_changed") & ~F.col("_removed"))
                                .withColumn("touserid", F.when(~F.col("_changed"), F.col("touserid"))))
    ids = (out["store_transaction"].filter(F.col("exttransactionid").isNotNull())
           .groupBy(F.col("exttransactionid").alias("_id")).agg(F.bool_and("_removed").alias("_gone"))
           .filter("_gone").select("_id").checkpoint())
    for name in BY_STORE_ID:
        out[name] = (tables[name].join(ids, F.col("exttransactionid") == F.col("_id"), "left")
                     .withColumn("_removed", F.col("_id").isNotNull()).withColumn("_changed", F.lit(False))
                     .drop("_id"))
    return out


def _same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Both hold the same rows equally often; NULL equals NULL."""
    sides = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    return sides.groupBy(*left.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0").isEmpty()


def erase_closed_accounts(spark: SparkSession, root: str, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write copies of the source tables without closed accounts and return what was removed.

    The counts are stored last, and only when the payer and the revenue report
    for ``as_of`` are the same on the copies; otherwise the run fails and
    :func:`cleaned_root` goes on naming the copies of the run before.
    """
    counts = next_snapshot(spark, f"{out}/counts")
    copies = _copies_of(out, counts)
    names = [*OWNER, *BY_STORE_ID]
    rows = []
    for name, table in erased_tables({n: read_table(spark, root, n) for n in names}).items():
        path = f"{copies}/{name}.parquet"
        seen = Observation()  # counts the rows as they are written, so that they are joined once
        table = table.observe(seen, F.count(F.lit(1)).alias("before"), F.count_if("_removed").alias("removed"),
                              F.count_if("_changed").alias("changed"))
        table.filter("NOT _removed").drop("_removed", "_changed").write.mode("overwrite").parquet(path)
        rows.append((name, *[seen.get[c] for c in ("before", "removed", "changed")], spark.read.parquet(path).count()))
    before, cleaned = load(spark, root, grids=False), load(spark, copies, grids=False)
    for report in (payers_report, revenue_report):
        if not _same_rows(report(before, as_of), report(cleaned, as_of)):
            raise RuntimeError(f"{report.__name__} differs on the cleaned tables in {copies}; they are not used")
    spark.createDataFrame(rows, COUNTS).coalesce(1).write.mode("overwrite").parquet(counts)
    return spark.read.parquet(counts)


def _copies_of(out: str, counts: str) -> str:
    return f"{out}/tables/{counts.rsplit('/', 1)[1]}"


def cleaned_root(spark: SparkSession, out: str) -> str | None:
    """Folder with the newest cleaned tables that passed the check, to be used as any other source folder."""
    counts = latest_snapshot(spark, f"{out}/counts")
    return None if counts is None else _copies_of(out, counts)
