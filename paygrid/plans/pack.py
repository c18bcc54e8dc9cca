"""Report pack: run named reports for one as_of and store them as one long metrics table.

Each report is a function of the sources and ``as_of`` returning ``dt``,
``region`` and numeric metric columns. The pack unpivots every report to
``(report, dt, region, metric, value)`` so grids can address any metric by
name. Built-in reports are listed in :data:`REPORTS`; more can be added as
SQL files (``<name>.sql`` returning ``dt``, ``region`` and numeric columns,
with ``:as_of`` as a parameter) in a folder passed to
:func:`report_pack_with_sql`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from .. import DEFAULT_AS_OF
from ..functions.dates import as_date, period_start
from ..functions.numbers import text_to_double
from ..operators.ledger import purchase_ledger
from ..operators.segments import daily_crown_levels
from ..sources import files, jdbc
from ..sources.snapshots import next_snapshot, whole_table
from ..sources.tables import Sources
from .payers import PAYERS_METRICS, payers_report
from .revenue import REVENUE_METRICS, revenue_report

METRICS_SCHEMA = "report string, dt date, region string, metric string, value double"

ReportFn = Callable[[Sources, str], DataFrame]

# Report name -> (builder, metric columns in output order).
REPORTS: dict[str, tuple[ReportFn, tuple[str, ...]]] = {
    "payers": (payers_report, PAYERS_METRICS),
    "revenue": (revenue_report, REVENUE_METRICS),
}


def build_report(src: Sources, name: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One named report; an unknown name fails the run."""
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; known: {sorted(REPORTS)}")
    fn, _ = REPORTS[name]
    return fn(src, as_of)


def to_metrics(report: DataFrame, name: str, metrics: Iterable[str]) -> DataFrame:
    """A wide report as long metric rows; every metric a double, NULL as 0.0."""
    metrics = list(metrics)
    if not metrics:
        return report.sparkSession.createDataFrame([], METRICS_SCHEMA)
    wide = report.select(
        "dt", F.col("region").cast("string").alias("region"),
        *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in metrics])
    long = wide.unpivot(["dt", "region"], metrics, "metric", "value")
    return long.select(F.lit(name).alias("report"), "dt", "region", "metric", "value")


def report_pack(src: Sources, as_of: str = DEFAULT_AS_OF,
                names: Iterable[str] | None = None) -> DataFrame:
    """All named reports (default: every registered one) as one long metrics table."""
    frames = []
    for name in (list(names) if names is not None else list(REPORTS)):
        report = build_report(src, name, as_of)
        frames.append(to_metrics(report, name, REPORTS[name][1]))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_sql_reports(spark: SparkSession, directory: str) -> dict[str, str]:
    """SQL texts of the reports in ``directory``: every ``*.sql`` file, keyed by file stem.

    Only the folder itself is read (not subfolders) and the suffix is
    case-sensitive. A missing folder fails the run rather than producing an
    empty pack.
    """
    if not files.exists(spark, directory):
        raise FileNotFoundError(f"report folder {directory} does not exist")
    names = [n for n in files.child_names(spark, directory) if n.endswith(".sql")]
    texts = {n.removesuffix(".sql"): files.read_text(spark, f"{directory.rstrip('/')}/{n}") for n in names}
    return {name: text for name, text in texts.items() if text is not None}


def sql_report(spark: SparkSession, src: Sources, text: str, as_of: str) -> DataFrame:
    """Run one SQL report over the source tables (as views) with ``:as_of`` bound.

    Two more views save a report from restating the rules behind them:
    ``purchase_ledger`` and ``daily_crown_levels``.
    """
    for name, df in (("store_transaction", src.store), ("diamond_transactions", src.diamonds),
                     ("diamond_transactions_est", src.gifts), ("goodie_transaction", src.goodies),
                     ("users_data", src.users),
                     ("purchase_ledger", purchase_ledger(src.store, src.diamonds, src.gifts)),
                     ("daily_crown_levels", daily_crown_levels(src.goodies))):
        df.createOrReplaceTempView(name)
    return spark.sql(text, args={"as_of": as_date(as_of)})


def sql_report_metrics(report: DataFrame, name: str) -> DataFrame:
    """A SQL report (``dt``, ``region`` and metric columns) as long metric rows.

    Numbers and text are metrics, text read as delivered values are; columns
    of other types are left out, and so are rows without a day.
    """
    missing = {"dt", "region"} - set(report.columns)
    if missing:
        raise ValueError(f"report {name} lacks columns {sorted(missing)}")
    metrics = {f.name: text_to_double(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
               for f in report.schema.fields
               if f.name not in ("dt", "region") and isinstance(f.dataType, NumericType | StringType)}
    dated = report.withColumn("dt", F.to_date("dt")).filter(F.col("dt").isNotNull())
    return to_metrics(dated.withColumns(metrics), name, metrics)


def sql_pack(spark: SparkSession, src: Sources, as_of: str, directory: str) -> DataFrame:
    """The SQL reports found in ``directory``, and no others, as one long metrics table."""
    found = read_sql_reports(spark, directory)
    packs = [sql_report_metrics(sql_report(spark, src, text, as_of), name) for name, text in found.items()]
    return reduce(DataFrame.unionByName, packs, spark.createDataFrame([], METRICS_SCHEMA))


def database_pack(spark: SparkSession, env_var: str, reports: dict[str, str], as_of: str,
                  driver: str | None = None) -> DataFrame:
    """Reports whose SQL an external database runs, as one long metrics table.

    ``reports`` maps names to SQL, which may use ``:period_start`` and
    ``:as_of``. ``env_var`` names the variable with the connection string.
    """
    values = {"period_start": period_start(as_of), "as_of": as_date(as_of)}
    return reduce(DataFrame.unionByName, [
        sql_report_metrics(jdbc.run_report(spark, env_var, sql, values, driver), name)
        for name, sql in reports.items()])


def report_pack_with_sql(spark: SparkSession, src: Sources, as_of: str, directory: str) -> DataFrame:
    """The registered reports plus every SQL report found in ``directory``."""
    pack = report_pack(src, as_of)
    for name, text in read_sql_reports(spark, directory).items():
        if name in REPORTS:
            raise ValueError(f"SQL report {name} would shadow a built-in report")
        pack = pack.unionByName(sql_report_metrics(sql_report(spark, src, text, as_of), name))
    return pack


def store_report(spark: SparkSession, report: DataFrame, base: str, name: str) -> DataFrame:
    """Write a report under ``<base>/report=<name>`` and return the stored rows.

    Each run writes a new snapshot, so earlier results stay readable.
    """
    path = next_snapshot(spark, f"{base}/report={name}")
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def store_pack(spark: SparkSession, pack: DataFrame, path: str) -> DataFrame:
    """Persist the metrics table as a new snapshot by report and return the stored rows."""
    path = next_snapshot(spark, path)
    whole_table(pack, "report").parquet(path)
    columns = ("report", "dt", "region", "metric", "value")
    return spark.read.schema(pack.select(*columns).schema).parquet(path).select(*columns)
