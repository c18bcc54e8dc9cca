"""A keyed table kept up to date by a streaming query.

Each micro-batch of an ``update``-mode aggregation carries the full current
value of every key it touched. The sink appends those rows as one folder per
batch; a replayed batch overwrites its own folder with the same rows, so a
restart never double counts. A batch costs only what it changed, however
large the table grows.

So that reading stays cheap, finished batches are merged into a base table
from time to time. A base is a folder of its own, named for the last batch in
it, and counts once its write has committed. Readers take the newest base and
the batches after it, so they see the same rows before, during and after a
merge, and a batch that ends meanwhile is simply not in the base yet. The
stream itself never looks at the base and goes on as before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import files

BATCH_COLUMN = "batch"
# A new stream's state has at most this many parts, or one for each core of a larger cluster.
STATE_PARTS = 12


def upsert_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store the batch's changed keys as batch ``batch_id`` of the table."""
    batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id:012d}")


def _numbered(spark: SparkSession, folder: str, kind: str) -> list[int]:
    """Numbers of the finished writes of one kind in ``folder``, rising."""
    names = [n for n in files.child_names(spark, folder) if n.startswith(f"{kind}=")]
    return sorted(int(n.split("=")[1]) for n in names)


def merged_up_to(spark: SparkSession, table: str) -> int | None:
    """Number of the last batch in the newest committed base; None without a base."""
    for number in reversed(_numbered(spark, f"{table}-base", "upto")):
        if files.committed(spark, _base(table, number)):
            return number
    return None


def pending_batches(spark: SparkSession, table: str, merged: int | None) -> list[int]:
    """Batches that a reader must go through besides the base that ends with batch ``merged``."""
    return [n for n in _numbered(spark, table, BATCH_COLUMN) if merged is None or n > merged]


def _base(table: str, number: int) -> str:
    return f"{table}-base/upto={number:012d}"


def _newest(spark: SparkSession, table: str, keys: list[str], schema: T.StructType,
            merged: int | None, batches: list[int]) -> DataFrame:
    """The newest value of every key in the base up to ``merged`` and the given batches after it.

    Batches are read by their names, so the merged ones cost nothing. With
    none pending the base is the table, and nothing is grouped.
    """
    base = (spark.createDataFrame([], schema) if merged is None
            else spark.read.schema(schema).parquet(_base(table, merged)))
    if not batches:
        return base
    # The known schema (plus the batch number) also reads batches that were empty.
    numbered = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    changes = spark.read.schema(numbered).option("basePath", table).parquet(
        *[f"{table}/{BATCH_COLUMN}={n:012d}" for n in batches])
    changes = base.withColumn(BATCH_COLUMN, F.lit(-1).cast("long")).unionByName(changes)
    values = [c for c in schema.names if c not in keys]
    latest = (changes.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("latest")))
    return latest.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in values]).select(*schema.names)


def read_table(spark: SparkSession, table: str, keys: list[str], schema_df: DataFrame) -> DataFrame:
    """The newest value of every key; an empty frame shaped like ``schema_df`` if none."""
    merged = merged_up_to(spark, table)
    return _newest(spark, table, keys, schema_df.schema, merged, pending_batches(spark, table, merged))


def merge_batches(spark: SparkSession, table: str, keys: list[str], schema_df: DataFrame) -> DataFrame:
    """Merge the finished batches into a new base table and return it.

    A stopped merge leaves a folder without a commit marker, which nobody reads
    and the next merge writes anew. Without new batches nothing is written.
    """
    merged = merged_up_to(spark, table)
    finished = list(takewhile(lambda n: files.committed(spark, f"{table}/{BATCH_COLUMN}={n:012d}"),
                              pending_batches(spark, table, merged)))
    if finished:
        rows = _newest(spark, table, keys, schema_df.schema, merged, finished)
        merged = finished[-1]
        rows.write.mode("overwrite").parquet(_base(table, merged))
    return _newest(spark, table, keys, schema_df.schema, merged, [])


@contextmanager
def _few_state_parts(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in few parts, whatever the session's shuffles use.

    Every batch loads and stores every part of the state, however few rows it
    brings, so a number meant for shuffles of whole tables would make each
    small batch pay for the size of the tables.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    most = max(STATE_PARTS, spark.sparkContext.defaultParallelism)
    spark.conf.set(setting, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_to_table(aggregated: DataFrame, table: str, checkpoint: str) -> None:
    """Run an update-mode aggregation over everything available into the keyed table.

    The checkpoint folder holds the source offsets and the aggregation state,
    so a later run continues from the last committed batch, with as many parts
    of state as the first run had.
    """
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: upsert_batch(df, table, batch_id))
              .trigger(availableNow=True))
    with _few_state_parts(aggregated.sparkSession):  # a stream keeps the settings it starts with
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_source(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table read as a stream with a fixed schema.

    New files anywhere under ``path`` are picked up, whatever folders they
    land in and however old they are: late deliveries keep their own dates.
    ``files_per_batch`` limits how many files one batch takes; the rest follow.
    """
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)
