"""Every version of each equipment row with the time it applied.

The mirror holds the latest values only.  The history keeps a row per equipment and time of
change in a layered table, so a load adds its rows without rewriting earlier ones, and loading
an extract twice, late or out of order gives the same history.  What follows from a row's
neighbours (its end, number and changes) is worked out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import latest_per_key
from ..session import new_workspace
from ..sinks.layered import LayeredTable
from ..sources.tables import Tables

VERSION_KEY = ["eq_id", "updated_at"]
#: The values that make a version; of rows with equal keys the greatest by these stands.
TRACKED = ["eq_code", "eq_name", "workshop_code", "model", "capacity", "utilization", "active", "installed"]


def version_table(spark: SparkSession, path: str) -> LayeredTable:
    """The stored versions at ``path``: one row per equipment and time of change."""
    return LayeredTable(spark, path, lambda rows: latest_per_key(rows, VERSION_KEY, TRACKED))


def load_versions(table: LayeredTable, extract: DataFrame) -> None:
    """Add an extract of equipment rows to the history."""
    table.append(extract.select(*VERSION_KEY, *TRACKED))


def with_validity(versions: DataFrame) -> DataFrame:
    """Number each equipment's versions and give their span and what changed since the last."""
    life = Window.partitionBy("eq_id").orderBy("updated_at")
    ordered = versions.select(
        "eq_id", F.row_number().over(life).cast("bigint").alias("version"), F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(life).alias("valid_to"), *TRACKED, F.lag(F.struct(*TRACKED)).over(life).alias("before"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in TRACKED]))
    return ordered.withColumn("changed", F.when(F.col("version") > 1, differing)).drop("before")


def equipment_history_job(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Store the equipment table, then the later extract, and return the whole history."""
    t = Tables(spark, data_dir)
    table = version_table(spark, f"{workspace or new_workspace(spark, 'versions')}/equipment_versions")
    for extract in ("equipment", "equipment_delta"):
        load_versions(table, t(extract))
    return with_validity(table.read())


# -- reference SQL (DuckDB) ----------------------------------------------------

_DIFFERING = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in TRACKED)
EQUIPMENT_HISTORY_SQL = f"""
WITH v AS (
  SELECT eq_id, updated_at, {', '.join(TRACKED)}
  FROM (SELECT * FROM equipment UNION ALL SELECT * FROM equipment_delta)
  QUALIFY row_number() OVER (PARTITION BY eq_id, updated_at
                             ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in TRACKED)}) = 1)
SELECT eq_id, row_number() OVER w AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       {', '.join(TRACKED)},
       CASE WHEN row_number() OVER w > 1 THEN list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS changed
FROM v WINDOW w AS (PARTITION BY eq_id ORDER BY updated_at)"""
