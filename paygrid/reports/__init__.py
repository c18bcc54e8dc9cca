"""Reports written in SQL that come with the library, one file for each.

Those in ``database`` run in an external database, those in ``daily`` in Spark.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).resolve().parent
# The scheme keeps a cluster from looking for the folder in its own file system.
DAILY_REPORTS = f"file:{FOLDER}/daily"


def report_sql(name: str) -> str:
    """Text of the report ``name``, as in ``database/gift_ops``."""
    return (FOLDER / f"{name}.sql").read_text(encoding="utf-8")
