"""The stored defects table, keyed by (sid, area, cob).

Each report run is conformed to the 26-column text schema (NULL key fields
fail the write) and appended; of a key's rows, the latest run's counts.  Rows are
never deleted, so the table means "was reported at least once".  It is a layered
table, as a nightly report is small beside all that a plant ever reported.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import production_lookback
from ..operators.relational import latest_per_key
from ..session import new_workspace
from ..sinks.files import read_back, text_schema
from ..sinks.layered import LAYER, LayeredTable
from ..sources.tables import Tables
from .defects import (DEFAULT_AS_OF, DEFECT_COLS, DEFECT_KEY, JoinReadyLookups,
                      conform_defects, defect_rows, defect_rows_by_run, flagged_serials,
                      prepare_lookups, report_linked)
from .link import DEFAULT_PLANT


def defects_table(spark: SparkSession, path: str) -> LayeredTable:
    """The defects table at ``path``: one row per key, from the last run that reported it."""
    return LayeredTable(spark, path, lambda rows: latest_per_key(rows, DEFECT_KEY, [LAYER]))


def read_defects(spark: SparkSession, path: str) -> DataFrame:
    """The stored defects, in column order; none before the first run."""
    table = defects_table(spark, path)
    if not table.exists():
        return spark.createDataFrame([], text_schema(DEFECT_COLS))
    return table.read().select(*DEFECT_COLS)


def store_defects(spark: SparkSession, report: DataFrame, target: str) -> None:
    """Conform report rows and add them to the defects table."""
    defects_table(spark, target).append(conform_defects(report))


def run_report(spark: SparkSession, tables: Tables, plant: str, as_of: str,
               target: str, lookups: JoinReadyLookups | None = None) -> None:
    """One plant's report at ``as_of``, stored by key."""
    lo, _ = production_lookback(as_of)
    report = defect_rows(report_linked(tables, [plant], as_of, after=lo),
                         lookups or tables.lookups(), [plant], as_of)
    store_defects(spark, report, target)


def daily_times(first_day: str, last_day: str, at: str = "12:00:00") -> list[str]:
    """One run time per day from ``first_day`` to ``last_day`` inclusive."""
    d = datetime.strptime(first_day, "%Y-%m-%d")
    end = datetime.strptime(last_day, "%Y-%m-%d")
    out = []
    while d <= end:
        out.append(f"{d:%Y-%m-%d} {at}")
        d += timedelta(days=1)
    return out


def defect_report_stored_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                             as_of: str = DEFAULT_AS_OF,
                             workspace: str | None = None) -> DataFrame:
    """One report run stored into an empty defects table, read back."""
    ws = workspace or new_workspace(spark, "defects")
    run_report(spark, Tables(spark, data_dir), plant, as_of, f"{ws}/defects")
    return read_defects(spark, f"{ws}/defects")


def store_history(spark: SparkSession, tables: Tables, plant: str, runs: list[str],
                  workspace: str) -> None:
    """Upsert the report of each run into ``<workspace>/defects``, in run order.

    The reports of all runs are computed in one pass (``defect_rows_by_run``) and kept by
    run, so that each upsert reads only its own.
    """
    by_run = defect_rows_by_run(tables, plant, runs, prepare_lookups(tables.lookups()))
    reports = f"{workspace}/reports"
    by_run.hint("rebalance", "run").write.mode("overwrite").partitionBy("run").parquet(reports)
    stored = read_back(spark, reports, schema=by_run.schema)
    for as_of in sorted(runs):
        report = stored.where(F.col("run") == as_of)
        store_defects(spark, report.select(*DEFECT_COLS), f"{workspace}/defects")


def defect_history_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                       runs: list[str] | None = None,
                       workspace: str | None = None) -> DataFrame:
    """Daily runs (default: every day of May 2024 at noon) accumulated by key.

    Stored rows are never deleted, so a module that later passes stays.
    """
    ws = workspace or new_workspace(spark, "defect-history")
    store_history(spark, Tables(spark, data_dir), plant, runs or DEFAULT_RUNS, ws)
    return read_defects(spark, f"{ws}/defects")


DEFAULT_RUNS = daily_times("2024-05-01", "2024-05-31")


def follow_up(defects: DataFrame, linked: DataFrame, flagged: DataFrame) -> DataFrame:
    """Whether each stored defect has passed since, by its module's latest tests.

    ``linked`` holds the plant's valid tests and ``flagged`` the modules with a checked
    serial.  Tests are first counted by module and time, so a module that is tested all
    the time joins with one row per time.
    """
    ng, ok = F.col("result") == "NG", F.col("result") == "OK"
    times = linked.groupBy(F.col("sid").alias("tested"), F.col("testtime").alias("time")).agg(
        F.count("*").alias("tests"), F.max(ng).alias("any_ng"), F.max(ok).alias("any_ok"),
        F.min(ok).alias("all_ok"))
    modules = flagged.select(F.col("moduleid").alias("flagged")).distinct()
    stored = defects.select("sid", "area", "cob", F.col("testtime").alias("reported_testtime")) \
                    .join(modules, F.col("sid") == F.col("flagged"), "left")
    latest = F.max(F.struct("time", "any_ng", "any_ok", "all_ok")).alias("latest")
    since = F.sum(F.when(F.col("time") > F.col("reported_testtime"), F.col("tests")).otherwise(0))
    found = stored.join(times, F.col("sid") == F.col("tested"), "left") \
                  .groupBy("sid", "area", "cob", "reported_testtime", "flagged") \
                  .agg(latest, since.alias("tests_since"))
    defective = F.col("latest.any_ng") | (F.col("latest.any_ok") & F.col("flagged").isNotNull())
    state = F.when(defective, "open").when(F.col("latest.all_ok"), "passed").otherwise("unclear")
    return found.select("sid", "area", "cob", "reported_testtime",
                        F.col("latest.time").alias("latest_testtime"), "tests_since",
                        state.alias("state"))


def defect_followup_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                        runs: list[str] | None = None, workspace: str | None = None) -> DataFrame:
    """The defects table after all runs, each module marked open, passed or unclear."""
    runs = runs or DEFAULT_RUNS
    t = Tables(spark, data_dir)
    defects = defect_history_job(spark, data_dir, plant, runs, workspace)
    linked = report_linked(t, [plant], max(runs)).where((F.col("is_valid") == 1) & (F.col("area") == plant))
    return follow_up(defects, linked, flagged_serials(t("module_serials"), t("serial_checks")))


def defect_history_by_runs(spark: SparkSession, data_dir: str, plant: str, runs: list[str],
                           target: str) -> None:
    """The same history as one report and upsert per run, in run order."""
    tables = Tables(spark, data_dir)
    lookups = prepare_lookups(tables.lookups())
    for as_of in runs:
        run_report(spark, tables, plant, as_of, target, lookups)
