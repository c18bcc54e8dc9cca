"""Streaming jobs that keep daily revenue, first pay days and feed values current.

Each job reads its source table as a stream (new Parquet files are new
data), aggregates with Spark's state store, and appends the changed keys of
each micro-batch to a keyed table that reads as the newest value per key. No watermark is set: late rows, however late, still
update their day, and the state is bounded by the number of keys (days x
regions, users, or feed metrics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import day_of
from ..functions.money import is_settled
from ..functions.numbers import text_to_double
from ..operators.ledger import DIAMOND_ID_PREFIX
from ..operators.paydays import active_users
from ..sources.tables import SCHEMAS
from . import sink


def daily_cash_updates(store_stream: DataFrame, users: DataFrame) -> DataFrame:
    """Settled cash purchases of open accounts summed per day and region."""
    rows = store_stream.filter(F.col("datecreated").isNotNull() & is_settled("status")
                               & (F.col("amountdollars") > 0))
    joined = rows.join(active_users(users).select("userid", "locale"), "userid")
    return (joined.groupBy(day_of("datecreated").alias("dt"), F.col("locale").alias("region"))
            .agg(F.sum("amountdollars").cast(T.DecimalType(28, 2)).alias("cash"),
                 F.count(F.lit(1)).alias("purchases")))


def first_pay_day_updates(store_stream: DataFrame) -> DataFrame:
    """Per user: first and last settled pay day and the number of paying rows."""
    pays = ((F.col("amountdollars") > 0)
            | F.col("exttransactionid").startswith(DIAMOND_ID_PREFIX))
    rows = store_stream.filter(F.col("userid").isNotNull() & F.col("datecreated").isNotNull()
                               & is_settled("status") & F.coalesce(pays, F.lit(False)))
    day = day_of("datecreated")
    return (rows.groupBy("userid")
            .agg(F.min(day).alias("first_pay_day"), F.max(day).alias("last_pay_day"),
                 F.count(F.lit(1)).alias("pay_rows")))


def feed_latest_updates(feed_stream: DataFrame) -> DataFrame:
    """Latest value per report metric, day and region (larger value on equal load times)."""
    values = (feed_stream
              .select("report", F.to_date("dt").alias("dt"), "region", "metric",
                      text_to_double("value_text").alias("value"), "loaded_at")
              .filter(F.col("dt").isNotNull()))
    keys = ["report", "dt", "region", "metric"]
    return (values.groupBy(*keys).agg(F.max(F.struct("loaded_at", "value")).alias("best"))
            .select(*keys, F.col("best.value").alias("value"),
                    F.col("best.loaded_at").alias("loaded_at")))


DAILY_REVENUE_KEYS = ["dt", "region"]
FIRST_PAY_DAY_KEYS = ["userid"]
FEED_KEYS = ["report", "dt", "region", "metric"]


def keep_current(spark: SparkSession, updates: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Bring the table under ``out`` up to date with a stream's updates and return it."""
    sink.run_to_table(updates, f"{out}/table", f"{out}/checkpoint")
    return sink.read_table(spark, f"{out}/table", keys, updates)


def run_daily_revenue(spark: SparkSession, store_path: str, users: DataFrame,
                      out: str) -> DataFrame:
    """Keep the daily cash table under ``out`` current with the store stream."""
    source = sink.stream_source(spark, store_path, SCHEMAS["store_transaction"])
    return keep_current(spark, daily_cash_updates(source, users), DAILY_REVENUE_KEYS, out)


def run_first_pay_day(spark: SparkSession, store_path: str, out: str) -> DataFrame:
    """Keep each user's first and last pay day under ``out`` current with the store stream."""
    source = sink.stream_source(spark, store_path, SCHEMAS["store_transaction"])
    return keep_current(spark, first_pay_day_updates(source), FIRST_PAY_DAY_KEYS, out)


def run_feed_latest(spark: SparkSession, feed_path: str, out: str) -> DataFrame:
    """Keep the latest value of each fed metric under ``out`` current with the feed stream."""
    source = sink.stream_source(spark, feed_path, SCHEMAS["report_feed"])
    return keep_current(spark, feed_latest_updates(source), FEED_KEYS, out)


def merge_streams(spark: SparkSession, store_path: str, feed_path: str, users: DataFrame, out: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Bring the three streamed tables under ``out`` up to date and merge their batches.

    Returns ``table_name, base_rows, pending_batches``: the rows of each base
    table and the batches still to be read besides it.
    """
    store, feed = (sink.stream_source(spark, path, SCHEMAS[name], files_per_batch)
                   for path, name in ((store_path, "store_transaction"), (feed_path, "report_feed")))
    counts = []
    for name, updates, keys in (
            ("stream_daily_revenue", daily_cash_updates(store, users), DAILY_REVENUE_KEYS),
            ("stream_first_pay_day", first_pay_day_updates(store), FIRST_PAY_DAY_KEYS),
            ("stream_feed_latest", feed_latest_updates(feed), FEED_KEYS)):
        keep_current(spark, updates, keys, f"{out}/{name}")
        table = f"{out}/{name}/table"
        base = sink.merge_batches(spark, table, keys, updates)
        pending = len(sink.pending_batches(spark, table, sink.merged_up_to(spark, table)))
        counts.append((name, base.count(), pending))
    return spark.createDataFrame(counts, "table_name string, base_rows long, pending_batches long")


# Final state of each stream after the whole table arrived, in SQL, as test oracles.
STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(st.datecreated AS DATE) AS dt, u.locale AS region,
       CAST(sum(st.amountdollars) AS DECIMAL(28, 2)) AS cash, count(*) AS purchases
FROM store_transaction st JOIN users_data u ON st.userid = u.userid
WHERE st.datecreated IS NOT NULL AND st.status IN ('COMPLETED', 'AUTHORIZED')
  AND st.amountdollars > 0 AND u.terminated = 0
GROUP BY 1, 2
"""

STREAM_FIRST_PAY_DAY_SQL = """
SELECT userid, min(CAST(datecreated AS DATE)) AS first_pay_day,
       max(CAST(datecreated AS DATE)) AS last_pay_day, count(*) AS pay_rows
FROM store_transaction
WHERE userid IS NOT NULL AND datecreated IS NOT NULL AND status IN ('COMPLETED', 'AUTHORIZED')
  AND (amountdollars > 0 OR starts_with(exttransactionid, 'diamond'))
GROUP BY 1
"""
