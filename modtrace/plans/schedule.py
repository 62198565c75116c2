"""The nightly schedule and the operational-database scans.

Nightly: for each plant the incremental link brings the plant's linked
table up to one day before the run, reading latest attempts from the
maintained latest-attempt index; then each plant's defect report reads
that *stored* linked table and is upserted into the defects table; last,
yesterday's reject rows are exported.  Each step is restartable on its own:
the link by its cursor, the report by its keyed upsert, the export by
rerunning the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import production_lookback
from ..session import new_workspace
from ..sources.external import SourceSpec, read_source
from ..sources.tables import Tables
from .defects import DEFAULT_AS_OF, defect_rows, prepare_lookups
from .incremental import CursorStore, link_increment, read_linked
from .link import PLANTS
from .rejects import export_rejects_for_day
from .stored import read_defects, store_defects

FIRST_CURSOR = "2024-03-01 00:00:00"


def nightly_run(spark: SparkSession, tables: Tables, as_of: str, workspace: str,
                plants: list[str] = PLANTS, initial_cursor: str = FIRST_CURSOR) -> None:
    """Link every plant, report every plant's defects, export the day's rejects."""
    cursors = CursorStore(spark, f"{workspace}/cursors")
    for plant in plants:
        link_increment(spark, tables, plant, as_of, f"{workspace}/linked/{plant}", cursors,
                       initial_cursor, index_path=f"{workspace}/attempt_index")
    lo, _ = production_lookback(as_of)
    lookups = prepare_lookups(tables.lookups())
    for plant in plants:
        linked = read_linked(spark, f"{workspace}/linked/{plant}", since=lo) \
            .where(F.col("testtime") > F.lit(lo))
        store_defects(spark, defect_rows(linked, lookups, [plant], as_of),
                      f"{workspace}/defects")
    export_rejects_for_day(spark, tables.assembly, as_of, f"{workspace}/rejects",
                           f"{workspace}/reject_quarantine")


def daily_quality_run_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          workspace: str | None = None) -> DataFrame:
    """One nightly run into fresh tables; returns the stored defects table."""
    ws = workspace or new_workspace(spark, "nightly")
    nightly_run(spark, Tables(spark, data_dir), as_of, ws)
    return read_defects(spark, f"{ws}/defects")


SCAN_COLUMNS = ["eq_id", "eq_code", "eq_name", "workshop_code", "model", "capacity",
                "utilization", "active", "installed", "updated_at"]


def db_scan_job(spark: SparkSession, data_dir: str,
                condition: str = "updated_at < '2024-01-01 00:00:00'",
                is_all: bool = False) -> DataFrame:
    """Equipment rows under a source-side condition, native types kept."""
    spec = SourceSpec(table="equipment", columns=SCAN_COLUMNS, condition=condition,
                      is_all=is_all, path=f"{data_dir.rstrip('/')}/equipment.parquet")
    return read_source(spark, spec)


def db_subquery_scan_job(spark: SparkSession, data_dir: str,
                         columns: tuple[str, ...] = ("eq_id", "eq_code", "workshop_code",
                                                     "updated_at"),
                         condition: str = "workshop_code = 'WS03'") -> DataFrame:
    """A projection and filter evaluated by the source."""
    spec = SourceSpec(table="equipment", columns=list(columns), condition=condition,
                      path=f"{data_dir.rstrip('/')}/equipment.parquet")
    return read_source(spark, spec)


# -- reference SQL (DuckDB) ----------------------------------------------------

DB_SCAN_SQL = (f"SELECT {', '.join(SCAN_COLUMNS)} FROM equipment "
               "WHERE updated_at < TIMESTAMP '2024-01-01 00:00:00'")

DB_SUBQUERY_SCAN_SQL = ("SELECT eq_id, eq_code, workshop_code, updated_at FROM equipment "
                        "WHERE workshop_code = 'WS03'")
