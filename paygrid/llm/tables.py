"""Reading the corpus and keeping intermediate tables on the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root

# One or more ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let jobs remove their shuffle files as they end, instead of whenever the driver next cleans up.

    Only for jobs whose result is written: nothing reads their shuffles again.
    """
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation,
    and the planner sees the table's true size.
    """
    return stored_for_now(df, label)[0]


def stored_for_now(df: DataFrame, label: str) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`stored`, with a function that removes the folder once nothing reads it any more."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/paygrid-llm/{label}-{uuid4().hex}"
    with _dropping_shuffles(spark):
        df.write.parquet(path)

    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty) and the named columns, nothing else."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *columns)
