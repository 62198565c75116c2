"""Incremental link that never loses a test: late assembly rows are waited for.

The plain incremental link drops a test whose module has no assembly row yet.  Here such
a test is kept on a waiting list, and each run tries it again together with the new tests,
however late the row arrives.  A test is linked once and then left as it is.

A run goes through these steps, and repeating any of them is harmless:

1. the plant's assembly rows loaded since the last run go to the attempt index;
2. new tests, and waiting ones whose module is among these rows, are joined to it.  All others wait
   on.  The outcome is written, parted into linked and waiting rows.  It takes the place of
   the outcome before the last, which nobody needs any more;
3. linked rows are appended to the linked table, where the first link of a test stands;
4. the cursor is stored.  Until then a restart finds the old cursor and the old waiting list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import shift, ts_literal
from ..operators.normalize import clean_by_type
from ..operators.relational import latest_per_key
from ..session import new_workspace
from ..sinks.layered import LAYER, LayeredTable
from ..sources.tables import Tables
from .attempt_index import MOST_HASHES, add_attempts, latest_of_tested, module_hashes
from .cursors import CursorStore
from .incremental import LINKED_SCHEMA
from .link import DEFAULT_PLANT, TEST_COLS, tagged_tests
from .sqlparts import LINKED_COLS, cleaned_linked_sql
from .stored import daily_times

FIRST_CURSOR = "2024-03-01 00:00:00"
WEEKLY_RUNS = daily_times("2024-03-08", "2024-06-14")[::7]
LAG_DAYS = 1.0
OUTCOME_SCHEMA = T.StructType([*[f for f in LINKED_SCHEMA.fields if f.name != "test_day"],
                               T.StructField("moduleid", T.StringType()), T.StructField("waits", T.BooleanType())])


def linked_once(spark: SparkSession, workspace: str) -> LayeredTable:
    """The linked table, in which the first link of a test stands."""
    return LayeredTable(spark, f"{workspace}/linked", lambda rows: latest_per_key(
        rows.withColumn("_first", -F.col(LAYER)), ["id"], ["_first"]).drop("_first"))


def link_with_waiting(spark: SparkSession, tables: Tables, plant: str, run_time: str, workspace: str,
                      first_cursor: str = FIRST_CURSOR, after: Callable[[str], None] = lambda step: None) -> None:
    """One run at ``run_time``, which sees the assembly rows loaded before it.

    ``workspace`` belongs to one plant.  ``after`` is called with the name of each step that is done: ``attempts``, ``outcome``, ``linked``.
    """
    cursors, index = CursorStore(spark, f"{workspace}/cursors"), f"{workspace}/attempts"
    cursor, runs = cursors.snapshot(plant)
    end = shift(run_time, -LAG_DAYS)
    if (cursor or first_cursor) >= end:
        return
    loaded = tables.assembly.where((F.col("parse_time") < ts_literal(run_time)) & (F.col("area") == plant))
    if cursor:
        loaded = loaded.where(F.col("parse_time") >= ts_literal(shift(cursor, LAG_DAYS)))
    added = add_attempts(spark, loaded, index)
    after("attempts")
    tests = tagged_tests(tables.test_logs(), cursor or first_cursor, end)
    waiting = None
    if cursor:
        before = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{workspace}/outcome-{runs % 2}").where("waits")
        # Each module once, instead of all assembly rows anew.
        arrived = module_hashes(added, "sid")
        if arrived.count() <= MOST_HASHES:
            arrived = F.broadcast(arrived)
        has_arrived = F.xxhash64("moduleid") == arrived["module_hash"]
        tests = tests.unionByName(before.join(arrived, has_arrived, "left_semi").select(*TEST_COLS))
        waiting = before.join(arrived, has_arrived, "left_anti")
    latest = latest_of_tested(spark, tests, index, [plant])
    joined = tests.join(latest, tests["moduleid"] == latest["sid"], "left").select(
        *LINKED_COLS, "moduleid", F.col("sid").isNull().alias("waits"))
    outcome = f"{workspace}/outcome-{(runs + 1) % 2}"
    (joined.unionByName(waiting) if waiting else joined).write.mode("overwrite").partitionBy("waits").parquet(outcome)
    after("outcome")
    linked = spark.read.schema(OUTCOME_SCHEMA).parquet(outcome).where("NOT waits").select(*LINKED_COLS)
    linked_once(spark, workspace).append(
        clean_by_type(linked).withColumn("linked_at", F.lit(run_time).cast("timestamp_ntz")))
    after("linked")
    cursors.record(plant, end, "advance", run_time, runs)


def link_waiting_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                     first_cursor: str = FIRST_CURSOR, runs: list[str] | None = None,
                     workspace: str | None = None) -> DataFrame:
    """Weekly runs with a waiting list; the linked table after the last one."""
    ws = workspace or new_workspace(spark, "link-waiting")
    for run_time in runs or WEEKLY_RUNS:
        link_with_waiting(spark, Tables(spark, data_dir), plant, run_time, ws, first_cursor)
    return linked_once(spark, ws).read().select(*LINKED_COLS, "linked_at")


# -- reference SQL (DuckDB) ----------------------------------------------------

def waiting_sql(plant: str, first_cursor: str, runs: list[str]) -> str:
    """What each run would link on its own, and of that each test's first link."""
    seen = " UNION ALL ".join(
        f"SELECT *, TIMESTAMP '{run}' AS linked_at FROM (WITH assembly_runs AS (SELECT * FROM main.assembly_runs "
        f"WHERE parse_time < TIMESTAMP '{run}') {cleaned_linked_sql([plant], first_cursor, shift(run, -LAG_DAYS))})"
        for run in runs)
    return f"SELECT * FROM ({seen}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY linked_at) = 1"


LINK_WAITING_SQL = waiting_sql(DEFAULT_PLANT, FIRST_CURSOR, WEEKLY_RUNS)
