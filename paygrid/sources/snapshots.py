"""Numbered snapshot folders of a table.

A table folder holds ``snapshot-<n>`` subfolders, each a complete copy of the
table written by one DataFrame job. A snapshot counts once its write
committed (its _SUCCESS marker exists); readers take the highest committed
number. Writing a new snapshot never touches the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from . import files

SNAPSHOT_PREFIX = "snapshot-"


def snapshot_ids(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed snapshots of ``table``, ascending."""
    ids = []
    for name in files.child_names(spark, table):
        if name.startswith(SNAPSHOT_PREFIX) and files.committed(spark, f"{table}/{name}"):
            ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def snapshot_path(table: str, number: int) -> str:
    return f"{table}/{SNAPSHOT_PREFIX}{number:012d}"


def latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Path of the newest committed snapshot (numbered below ``before`` when given)."""
    ids = [i for i in snapshot_ids(spark, table) if before is None or i < before]
    return snapshot_path(table, ids[-1]) if ids else None


def next_snapshot(spark: SparkSession, table: str) -> str:
    """Path for a new snapshot numbered after every committed one."""
    ids = snapshot_ids(spark, table)
    return snapshot_path(table, (ids[-1] + 1) if ids else 0)


def whole_table(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """A writer for a snapshot split into folders by column, which marks it as committed.

    A session may replace single partitions by default; such writes leave no
    marker, so a snapshot always replaces its whole folder.
    """
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by)
