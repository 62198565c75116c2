"""Test-to-assembly link.

Every test record (from the final-performance and the module test logs) is
attached to the *latest* assembly attempt of its module at a plant.  The
latest attempt wins even when it started after the test; tests whose
module has no assembly row at the plant drop out.

Plan shape (no window):

1. Valid tests in ``[start, end)`` from both logs, ids tagged ``FP_``/``MOD_``.
2. The plant's assembly rows, narrowed by a broadcast left-semi join to
   modules that have a test in the window when those ids are few (daily
   and incremental runs; checked by a bounded count), otherwise not
   narrowed at all.
3. The latest attempt per (plant, module) by grouped ``max(struct)``, which
   combines map-side; a module re-run at every plant all the time costs one
   row per map task, not one task for all its rows.
4. Inner join of tests to latest attempts on the exact module id.  Both sides
   are shuffled for it, so adaptive execution can split a hot module's tests
   across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import previous_day, text_in
from ..functions.text import COB_RECODE, recode
from ..operators.normalize import clean_by_type
from ..operators.relational import distinct_rows, latest_per_key, union_tagged
from ..session import new_workspace
from ..sources.tables import Tables
from .sqlparts import (ASSEMBLY_COLS, LINKED_COLS, TEST_TEXT_COLS,
                       latest_assembly_cte, linked_sql, tagged_tests_cte)

PLANTS = ["NorthPlant", "EastPlant", "RiverPlant"]
DEFAULT_PLANT = "NorthPlant"
DEFAULT_WINDOW = ("2024-04-01 00:00:00", "2024-05-01 00:00:00")

# Ranking of assembly attempts of one module: newest start first, then the
# other stored columns, NULL lowest everywhere.
ATTEMPT_ORDER = ["main_aa_start", "area", "cob", "eid", "device_num", "station",
                 "gripperopen_cnt", "pathdate"]

TEST_COLS = ["id", "moduleid"] + TEST_TEXT_COLS + ["is_valid", "wo"]


def tagged_tests(logs: dict[str, DataFrame], start: str | None, end: str | None) -> DataFrame:
    """Valid tests with ``start <= testtime < end`` from every log, ids tagged.

    No deduplication: a test logged twice under two ids stays twice.
    """
    cond = F.col("is_valid") == 1
    cond = cond & text_in("testtime", start, end)
    filtered = {tag: df.where(cond).select(
                    *[F.col(c) for c in TEST_COLS if c != "is_valid"],
                    F.col("is_valid").cast("tinyint").alias("is_valid"))
                for tag, df in logs.items()}
    return union_tagged(filtered).select(*TEST_COLS)


def latest_assembly(assembly: DataFrame, plants: list[str], recode_cob: bool = True,
                    modules: DataFrame | None = None) -> DataFrame:
    """Latest assembly attempt per (plant, module), whole history.

    ``modules`` (one column, ``moduleid``) optionally restricts the ranking
    to modules of interest; the restriction cannot change a module's latest
    attempt, it only skips work.
    """
    rows = assembly.where(F.col("area").isin(*plants)).select(*ASSEMBLY_COLS)
    if modules is not None:
        rows = rows.join(modules, rows["sid"] == modules["moduleid"], "left_semi")
    # Ranked by plant and module also for one plant: the join on the module then shuffles
    # the ranked attempts (one row each) anew, and only a join whose both sides come
    # straight from a shuffle can have its hot module split.
    best = latest_per_key(rows, ["area", "sid"], [c for c in ATTEMPT_ORDER if c not in ("area", "sid")])
    if recode_cob:
        best = best.withColumn("cob", recode("cob", COB_RECODE))
    return best.select(*ASSEMBLY_COLS)


# Module-id sets up to this many rows are broadcast to narrow the assembly
# scan; larger sets skip the narrowing (see ``tested_modules``).
NARROW_MAX_MODULES = 1_000_000


def tested_modules(tests: DataFrame, max_rows: int = NARROW_MAX_MODULES) -> DataFrame | None:
    """The distinct tested module ids, broadcast, if there are at most ``max_rows``.

    A broadcast left-semi join filters assembly rows inside the scan stage,
    before any shuffle.  Beyond the bound the narrowing is skipped: a
    shuffled semi join would move full assembly rows, which costs more than
    ranking every module after map-side partial aggregation.
    """
    ids = tests.select("moduleid").where(F.col("moduleid").isNotNull()).distinct()
    if ids.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(ids)
    return None


def link(assembly: DataFrame, tests: DataFrame, plants: list[str],
         recode_cob: bool = True, narrow: bool = True) -> DataFrame:
    """Attach to each tagged test its module's latest attempt at each plant."""
    modules = tested_modules(tests) if narrow else None
    latest = latest_assembly(assembly, plants, recode_cob, modules)
    joined = tests.join(latest, tests["moduleid"] == latest["sid"], "inner")
    return joined.select(*LINKED_COLS)


def link_tests(assembly: DataFrame, logs: dict[str, DataFrame], plants: list[str],
               start: str | None, end: str | None, recode_cob: bool = True) -> DataFrame:
    """Valid tests in ``[start, end)`` linked to latest attempts at ``plants``."""
    return link(assembly, tagged_tests(logs, start, end), plants, recode_cob)


def linked_table_rows(assembly: DataFrame, logs: dict[str, DataFrame], plants: list[str],
                      start: str | None, end: str | None) -> DataFrame:
    """Linked rows as the keyed linked table stores them: cleaned by type."""
    return clean_by_type(link_tests(assembly, logs, plants, start, end))


# -- jobs over a data folder ---------------------------------------------------

def link_tests_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                   start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    """Link one plant's tests in a window (22 columns, key ``id``)."""
    t = Tables(spark, data_dir)
    return link_tests(t.assembly, t.test_logs(), [plant], start, end)


def latest_assembly_job(spark: SparkSession, data_dir: str,
                        plant: str = DEFAULT_PLANT) -> DataFrame:
    """Latest assembly attempt per module at one plant, line code recoded."""
    return latest_assembly(Tables(spark, data_dir).assembly, [plant])


def tagged_tests_job(spark: SparkSession, data_dir: str, start: str = DEFAULT_WINDOW[0],
                     end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    """Valid tests of both logs in a window with source-tagged ids."""
    return tagged_tests(Tables(spark, data_dir).test_logs(), start, end)


def link_daily_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                   as_of: str = "2024-04-15 06:00:00", recode_cob: bool = True) -> DataFrame:
    """Link the previous calendar day's tests of one plant."""
    start, end = previous_day(as_of)
    t = Tables(spark, data_dir)
    return link_tests(t.assembly, t.test_logs(), [plant], start, end, recode_cob)


def link_all_sites_job(spark: SparkSession, data_dir: str, start: str = DEFAULT_WINDOW[0],
                       end: str = DEFAULT_WINDOW[1], workspace: str | None = None) -> DataFrame:
    """All three plants linked in one pass into one table partitioned by plant.

    Ranking by (plant, module) in a single aggregation reads the assembly
    history once instead of once per plant; the result is keyed by ``id``
    and ``area`` (a golden-sample test links once per plant).
    """
    t = Tables(spark, data_dir)
    rows = link_tests(t.assembly, t.test_logs(), PLANTS, start, end)
    target = f"{workspace or new_workspace(spark, 'link-all')}/linked"
    rows.hint("rebalance", "area").write.mode("overwrite").partitionBy("area").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*LINKED_COLS)


def recode_cob_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assembly row's line code with COB5 merged into COB2."""
    a = Tables(spark, data_dir).assembly
    return a.select("sid", "main_aa_start", recode("cob", COB_RECODE).alias("cob"))


def dedupe_assembly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembly rows without exact repeats (re-ingested source files)."""
    return distinct_rows(Tables(spark, data_dir).assembly)


# -- reference SQL (DuckDB) ----------------------------------------------------

LINK_TESTS_SQL = linked_sql([DEFAULT_PLANT], *DEFAULT_WINDOW)

LATEST_ASSEMBLY_SQL = latest_assembly_cte([DEFAULT_PLANT])

TAGGED_TESTS_SQL = tagged_tests_cte(*DEFAULT_WINDOW)

LINK_DAILY_SQL = linked_sql([DEFAULT_PLANT], *previous_day("2024-04-15 06:00:00"))

LINK_ALL_SITES_SQL = linked_sql(PLANTS, *DEFAULT_WINDOW)

RECODE_COB_SQL = ("SELECT sid, main_aa_start, CASE WHEN cob = 'COB5' THEN 'COB2' ELSE cob END "
                  "AS cob FROM assembly_runs")

DEDUPE_ASSEMBLY_SQL = "SELECT DISTINCT * FROM assembly_runs"
