"""Source-level jobs: typed copies, quarantine of unusable rows, duplicate audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import REPORT_SOURCES, SCHEMAS, read_table


def load_sources(spark: SparkSession, root: str, out: str,
                 names: tuple[str, ...] = REPORT_SOURCES) -> DataFrame:
    """Read each source with its declared schema and store a typed copy under ``out``.

    Every row is copied unchanged (nothing dropped or deduplicated). A missing
    table or column fails the run before anything is written. Returns one row
    per table with the rows read and the rows whose first column is NULL,
    counted from the stored copy.
    """
    frames = {name: read_table(spark, root, name) for name in names}
    counts = []
    for name, df in frames.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        key = SCHEMAS[name].fields[0].name
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows_read"),
                                 F.count_if(F.col(key).isNull()).alias("rows_null_key"))
                      .select(F.lit(name).alias("table_name"), "rows_read", "rows_null_key"))
    return reduce(DataFrame.unionByName, counts)


# Columns naming the acting user in each transaction table.
USER_COLUMN = {"store_transaction": "userid", "diamond_transactions_est": "userid",
               "goodie_transaction": "fromuserid"}


def quarantine_reason(name: str):
    """First reason no report can use a row of table ``name``, else NULL."""
    reason = (F.when(F.col(USER_COLUMN[name]).isNull(), F.lit("no_user"))
              .when(F.col("datecreated").isNull(), F.lit("no_time")))
    if name == "store_transaction":
        reason = reason.when(F.col("amountdollars").isNull()
                             & F.col("exttransactionid").isNull(), F.lit("no_value"))
    return reason


def split_unusable(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows as table_name, reason, row_json; kept rows unchanged)."""
    tagged = df.withColumn("_reason", quarantine_reason(name))
    as_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                        {"ignoreNullFields": "false"})
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
        as_json.alias("row_json"))
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    return bad, good


def quarantine_unusable_rows(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write quarantined rows to ``out/quarantine`` and kept rows to ``out/<table>``.

    Returns the stored quarantine table. Each table is scanned once per
    output; both outputs are filters of the same typed read.
    """
    bads = []
    for name in USER_COLUMN:
        bad, good = split_unusable(read_table(spark, root, name), name)
        good.write.mode("overwrite").parquet(f"{out}/{name}")
        bads.append(bad)
    reduce(DataFrame.unionByName, bads).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows, repeats and the largest copy count of one table.

    Grouping by every column treats NULL as equal to NULL and compares text
    exactly. Partial counts are combined map-side, so a row repeated a
    million times costs one row per task before the shuffle.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                      F.max("copies").alias("max_copies")).select(
        F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.coalesce("max_copies", F.lit(0)).cast("long").alias("max_copies"))


def duplicate_row_audit(spark: SparkSession, root: str,
                        names: tuple[str, ...] = REPORT_SOURCES + ("report_feed",)) -> DataFrame:
    """Exact repeated rows in each raw table, one row per table."""
    return reduce(DataFrame.unionByName,
                  [duplicate_rows(read_table(spark, root, n), n) for n in names])


def _duplicate_sql(name: str) -> str:
    cols = ", ".join(f.name for f in SCHEMAS[name].fields)
    return (f"SELECT '{name}' AS table_name, CAST(sum(c) AS BIGINT) AS rows, "
            f"count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows, "
            f"max(c) AS max_copies FROM (SELECT count(*) AS c FROM {name} GROUP BY {cols})")


# Exact repeats per table, as a test oracle.
DUPLICATE_ROW_AUDIT_SQL = " UNION ALL ".join(
    _duplicate_sql(n) for n in REPORT_SOURCES + ("report_feed",))


# Rows and NULL first columns per source table, as a test oracle.
LOAD_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE {SCHEMAS[n].fields[0].name} IS NULL) AS rows_null_key FROM {n}"
    for n in REPORT_SOURCES)

# Quarantined rows per table and reason, as a test oracle.
QUARANTINE_COUNTS_SQL = """
SELECT 'store_transaction' AS table_name,
       CASE WHEN userid IS NULL THEN 'no_user' WHEN datecreated IS NULL THEN 'no_time'
            WHEN amountdollars IS NULL AND exttransactionid IS NULL THEN 'no_value' END AS reason,
       count(*) AS n
FROM store_transaction GROUP BY 1, 2
UNION ALL
SELECT 'diamond_transactions_est',
       CASE WHEN userid IS NULL THEN 'no_user' WHEN datecreated IS NULL THEN 'no_time' END,
       count(*)
FROM diamond_transactions_est GROUP BY 1, 2
UNION ALL
SELECT 'goodie_transaction',
       CASE WHEN fromuserid IS NULL THEN 'no_user' WHEN datecreated IS NULL THEN 'no_time' END,
       count(*)
FROM goodie_transaction GROUP BY 1, 2
"""
