"""Resumable, per-plant incremental link.

Each run links the tests of one window ``[cursor, run_time - lag)`` to their
modules' latest assembly attempts, cleans the rows as the linked table
stores them, upserts them by ``id`` and only then records the window end as
the plant's new cursor.  The guarantees:

* **Write first, cursor second.**  A crash between the two replays the same
  window on restart; the keyed upsert absorbs the replay, so no id appears
  twice and no row is lost.
* **Append-only cursor history.**  Every advance and every explicit rewind
  is a new row (plant, sequence, cursor, action, run time); the current
  cursor is the plant's latest row.  Nothing is overwritten in place.
* **Empty windows change nothing.**  A cursor at or after the window end
  writes neither rows nor cursor.
* **Optional overlap.**  Re-reading ``overlap`` days before the cursor picks
  up tests whose assembly rows arrived late; re-read tests overwrite their
  earlier rows by key.

The linked table is partitioned by test day, a function of the key (a
test's time never changes), so each run rewrites only the days it touches.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import shift
from ..operators.normalize import clean_by_type
from ..session import new_workspace, path_exists
from ..sinks.keyed import upsert_table
from ..sources.tables import Tables
from .attempt_index import link_with_index, refresh_attempt_index
from .cursors import CursorStore
from .link import DEFAULT_PLANT, linked_table_rows, tagged_tests
from .sqlparts import LINKED_COLS, cleaned_linked_sql

LINKED_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "gripperopen_cnt" else
                   T.ByteType() if c == "is_valid" else T.StringType()) for c in LINKED_COLS]
    + [T.StructField("test_day", T.DateType())])

DEFAULT_START = "2024-04-01 00:00:00"
DEFAULT_RUNS = ("2024-04-08 06:00:00", "2024-04-15 06:00:00", "2024-04-15 06:00:00",
                "2024-04-22 06:00:00")


def test_day(column: str) -> Column:
    """The day partition of a test time; NULL for text that is no date."""
    return F.try_to_date(F.substring(column, 1, 10), "yyyy-MM-dd")


def read_linked(spark: SparkSession, path: str, since: str | None = None) -> DataFrame:
    """The stored linked table (22 columns), empty before the first write.

    With ``since`` only the day partitions from that time on are read, and the one of tests
    without a valid day.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], LINKED_SCHEMA).select(*LINKED_COLS)
    rows = spark.read.schema(LINKED_SCHEMA).parquet(path)
    if since is not None:
        first = datetime.strptime(since[:10], "%Y-%m-%d").date()
        rows = rows.where((F.col("test_day") >= F.lit(first)) | F.col("test_day").isNull())
    return rows.select(*LINKED_COLS)


def link_increment(spark: SparkSession, tables: Tables, plant: str, run_time: str,
                   linked_path: str, cursors: CursorStore, initial_cursor: str,
                   lag_days: float = 1.0, overlap_days: float = 0.0,
                   after_write: Callable[[], None] | None = None,
                   index_path: str | None = None) -> tuple[str, str] | None:
    """One run of the incremental link; returns the window read, or None.

    With ``index_path`` the latest attempts come from the maintained
    latest-attempt index (refreshed first from newly loaded assembly rows)
    instead of a pass over the whole assembly history.  ``after_write`` runs
    between the upsert and the cursor update (a hook for monitoring; an
    exception there leaves the cursor where it was).
    """
    latest, last_seq = cursors.snapshot_all()
    cursor = latest.get(plant) or initial_cursor
    end = shift(run_time, -lag_days)
    if cursor >= end:
        return None
    start = shift(cursor, -overlap_days) if overlap_days else cursor
    if index_path is not None:
        refresh_attempt_index(spark, tables.assembly, index_path)
        tests = tagged_tests(tables.test_logs(), start, end)
        rows = clean_by_type(link_with_index(spark, tests, index_path, [plant]))
    else:
        rows = linked_table_rows(tables.assembly, tables.test_logs(), [plant], start, end)
    rows = rows.withColumn("test_day", test_day("testtime"))
    upsert_table(spark, linked_path, rows, ["id"], partition_by=["test_day"],
                 partitions=[(None,), *((d,) for d in days_between(start, end))], unique_keys=True)
    if after_write is not None:
        after_write()
    cursors.record(plant, end, "advance", run_time, last_seq)
    return start, end


def days_between(start: str, end: str) -> list[date]:
    """Calendar days that times in ``[start, end)`` can fall on."""
    first = datetime.strptime(start[:10], "%Y-%m-%d").date()
    last = (datetime.strptime(end, "%Y-%m-%d %H:%M:%S") - timedelta(microseconds=1)).date()
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


class Interrupted(RuntimeError):
    """Raised to stop a run between its write and its cursor update."""


def run_schedule(spark: SparkSession, tables: Tables, plant: str, runs: list[str],
                 linked_path: str, cursors: CursorStore, initial_cursor: str,
                 overlap_days: float = 0.0, stop_after_write_of: int | None = None,
                 index_path: str | None = None) -> None:
    """Run the incremental link at each run time in order.

    With ``stop_after_write_of = k`` the k-th run (0-based) stops after its
    write, before storing its cursor, and the schedule restarts from that
    run: the restart reads the last stored cursor and replays the window.
    """
    i = 0
    while i < len(runs):
        # each run sees the tables as they are when it starts
        tables = Tables(tables.spark, tables.folder)
        hook = None
        if stop_after_write_of == i:
            stop_after_write_of = None

            def hook():
                raise Interrupted(f"stopped after the write of run {runs[i]}")
        try:
            link_increment(spark, tables, plant, runs[i], linked_path, cursors,
                           initial_cursor, overlap_days=overlap_days, after_write=hook,
                           index_path=index_path)
        except Interrupted:
            continue  # restart: the same run again, from the stored cursor
        i += 1


# -- jobs over a data folder ---------------------------------------------------

def _paths(spark: SparkSession, label: str,
           workspace: str | None) -> tuple[str, CursorStore, str]:
    ws = workspace or new_workspace(spark, label)
    return f"{ws}/linked", CursorStore(spark, f"{ws}/cursors"), f"{ws}/attempt_index"


def link_incremental_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                         initial_cursor: str = DEFAULT_START,
                         runs: tuple[str, ...] = DEFAULT_RUNS,
                         workspace: str | None = None) -> DataFrame:
    """Runs of the incremental link; the linked table after the last run."""
    linked, cursors, index = _paths(spark, "link-incr", workspace)
    run_schedule(spark, Tables(spark, data_dir), plant, list(runs), linked, cursors,
                 initial_cursor, index_path=index)
    return read_linked(spark, linked)


def link_restart_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                     initial_cursor: str = DEFAULT_START,
                     runs: tuple[str, ...] = DEFAULT_RUNS, stopped_run: int = 1,
                     workspace: str | None = None) -> DataFrame:
    """The schedule with one run stopped between write and cursor, then restarted."""
    linked, cursors, index = _paths(spark, "link-restart", workspace)
    run_schedule(spark, Tables(spark, data_dir), plant, list(runs), linked, cursors,
                 initial_cursor, stop_after_write_of=stopped_run, index_path=index)
    return read_linked(spark, linked)


def link_rewind_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                    initial_cursor: str = DEFAULT_START,
                    runs: tuple[str, ...] = DEFAULT_RUNS,
                    rewind_to: str = "2024-04-10 00:00:00",
                    replay_at: str = "2024-04-25 06:00:00",
                    workspace: str | None = None) -> DataFrame:
    """The schedule, then an explicit rewind and one replaying run."""
    linked, cursors, index = _paths(spark, "link-rewind", workspace)
    tables = Tables(spark, data_dir)
    run_schedule(spark, tables, plant, list(runs), linked, cursors, initial_cursor,
                 index_path=index)
    cursors.rewind(plant, rewind_to)
    link_increment(spark, tables, plant, replay_at, linked, cursors, initial_cursor,
                   index_path=index)
    return read_linked(spark, linked)


def link_late_overlap_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                          initial_cursor: str = DEFAULT_START,
                          runs: tuple[str, ...] = DEFAULT_RUNS, overlap_days: float = 1.0,
                          workspace: str | None = None) -> DataFrame:
    """The schedule with every run re-reading ``overlap_days`` before its cursor."""
    linked, cursors, index = _paths(spark, "link-overlap", workspace)
    run_schedule(spark, Tables(spark, data_dir), plant, list(runs), linked, cursors,
                 initial_cursor, overlap_days=overlap_days, index_path=index)
    return read_linked(spark, linked)


# -- reference SQL (DuckDB) ----------------------------------------------------

def _final_end() -> str:
    return shift(max(DEFAULT_RUNS), -1)


def cleaned_link_window_sql(start: str, end: str | None, plant: str = DEFAULT_PLANT) -> str:
    return cleaned_linked_sql([plant], start, end)


LINK_INCREMENTAL_SQL = cleaned_link_window_sql(DEFAULT_START, _final_end())

LINK_RESTART_SQL = LINK_INCREMENTAL_SQL

LINK_REWIND_SQL = cleaned_link_window_sql(DEFAULT_START, shift("2024-04-25 06:00:00", -1))

LINK_LATE_OVERLAP_SQL = cleaned_link_window_sql(shift(DEFAULT_START, -1), _final_end())
