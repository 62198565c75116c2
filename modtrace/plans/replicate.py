"""Replication of operational tables into keyed text mirrors.

A mirror holds the configured columns of a source table as cleaned text,
stamped with the run's load time (``from_mysql_time``), keyed by the
source's key.  Every value is rendered as text (decimals with their scale,
doubles in Java form, ``true``/``false``, ``yyyy-MM-dd``,
``yyyy-MM-dd HH:mm:ss``) and then cleaned (NULL spellings to ``''``, outer
control characters trimmed).  Rows are upserted by key, so a rerun with
the same load time changes nothing.

Job settings come from the session (``spark.replicate.*``), as the
replication jobs are configured per deployment; every setting has a
default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.normalize import fold_names, stamp, to_clean_text
from ..session import new_workspace
from ..sinks.keyed import read_keyed, upsert_table, write_keyed
from ..sources.external import SourceSpec, read_source, settings_from_conf
from ..sources.tables import Tables
from .cleaning import equipment_text_sql

EQUIPMENT_COLUMNS = ["eq_id", "eq_code", "eq_name", "workshop_code", "model", "capacity",
                     "utilization", "active", "installed", "updated_at"]
STAMP = "from_mysql_time"
FIRST_LOAD = "2024-04-01 00:00:00"
SECOND_LOAD = "2024-06-01 00:00:00"
DEFAULT_CONDITION = "updated_at >= '2024-01-01 00:00:00'"

SETTINGS_PREFIX = "spark.replicate."
DEFAULT_SETTINGS = {
    "table": "equipment",
    "columns": ",".join(EQUIPMENT_COLUMNS),
    "key": "eq_id",
    "condition": DEFAULT_CONDITION,
    "isAll": "1",
    "format": "parquet",
    "target": "",
    "url": "",
    "user": "",
    "password": "",
    "driver": "",
    "splitColumn": "",
    "lowerBound": "",
    "upperBound": "",
    "numPartitions": "",
}


def mirror_rows(source: DataFrame, as_of: str, lower_names: bool = True) -> DataFrame:
    """Source rows as cleaned text plus the load stamp."""
    rows = stamp(to_clean_text(source), STAMP, as_of)
    return fold_names(rows, upper=False) if lower_names else rows


def replicate(spark: SparkSession, spec: SourceSpec, key: str, as_of: str, target: str,
              order_by: list[str] | None = None) -> None:
    """Copy ``spec`` into the keyed text mirror at ``target``."""
    rows = mirror_rows(read_source(spark, spec), as_of)
    upsert_table(spark, target, rows, [key.lower()], order_by=order_by)


def spec_from_settings(spark: SparkSession, data_dir: str | None,
                       overrides: dict[str, str] | None = None) -> tuple[SourceSpec, str]:
    """The source and key configured in the session (``spark.replicate.*``).

    ``format=jdbc`` reads over a database connection (``url``, ``user``,
    ``password``, ``driver``), in parallel when ``splitColumn`` and its
    bounds are set; other formats read ``<data_dir>/<table>.parquet`` or the
    catalog table.
    """
    s = settings_from_conf(spark, SETTINGS_PREFIX, {**DEFAULT_SETTINGS, **(overrides or {})})
    options = {k: s[k] for k in ("url", "user", "password", "driver") if s[k]}
    path = None
    if s["format"] != "jdbc" and data_dir:
        path = f"{data_dir.rstrip('/')}/{s['table']}.parquet"
    spec = SourceSpec(table=s["table"], columns=s["columns"].split(","),
                      condition=s["condition"] or None, is_all=s["isAll"] == "1",
                      format=s["format"], path=path, options=options,
                      split_column=s["splitColumn"] or None,
                      lower_bound=int(s["lowerBound"]) if s["lowerBound"] else None,
                      upper_bound=int(s["upperBound"]) if s["upperBound"] else None,
                      num_partitions=int(s["numPartitions"]) if s["numPartitions"] else None)
    return spec, s["key"]


def target_from_settings(spark: SparkSession, default: str) -> str:
    """The mirror's location: ``spark.replicate.target`` when set."""
    return spark.conf.get(f"{SETTINGS_PREFIX}target", None) or default


# -- jobs over a data folder ---------------------------------------------------

def replicate_full_job(spark: SparkSession, data_dir: str, as_of: str = FIRST_LOAD,
                       workspace: str | None = None) -> DataFrame:
    """Full copy of the configured equipment columns into an empty mirror."""
    ws = workspace or new_workspace(spark, "mirror")
    spec, key = spec_from_settings(spark, data_dir)
    target = target_from_settings(spark, f"{ws}/mirror")
    replicate(spark, spec, key, as_of, target)
    return read_keyed(spark, target).select(*[c.lower() for c in spec.columns] + [STAMP])


def replicate_conditional_job(spark: SparkSession, data_dir: str, as_of: str = FIRST_LOAD,
                              condition: str = DEFAULT_CONDITION,
                              workspace: str | None = None) -> DataFrame:
    """Copy only the rows meeting a source-side condition."""
    ws = workspace or new_workspace(spark, "mirror-cond")
    spec, key = spec_from_settings(spark, data_dir, {"condition": condition, "isAll": "0"})
    target = target_from_settings(spark, f"{ws}/mirror")
    replicate(spark, spec, key, as_of, target)
    return read_keyed(spark, target).select(*[c.lower() for c in spec.columns] + [STAMP])


def replicate_delta_merge_job(spark: SparkSession, data_dir: str, first: str = FIRST_LOAD,
                              second: str = SECOND_LOAD,
                              workspace: str | None = None) -> DataFrame:
    """Full copy at ``first``, then the change extract upserted at ``second``.

    Within the extract the newest ``updated_at`` per key applies; its text
    form sorts like the timestamp itself.
    """
    ws = workspace or new_workspace(spark, "mirror-delta")
    spec, key = spec_from_settings(spark, data_dir)
    replicate(spark, spec, key, first, f"{ws}/mirror")
    delta, _ = spec_from_settings(spark, data_dir, {"table": "equipment_delta"})
    replicate(spark, delta, key, second, f"{ws}/mirror", order_by=["updated_at"])
    return read_keyed(spark, f"{ws}/mirror").select(*[c.lower() for c in spec.columns] + [STAMP])


def replicate_work_orders_job(spark: SparkSession, data_dir: str, as_of: str = FIRST_LOAD,
                              workspace: str | None = None) -> DataFrame:
    """The work-order lookup mirrored as cleaned text keyed by work-order code."""
    ws = workspace or new_workspace(spark, "mirror-wo")
    spec = SourceSpec(table="work_orders", columns=["wo_code", "sales_order"],
                      path=f"{data_dir.rstrip('/')}/work_orders.parquet")
    replicate(spark, spec, "wo_code", as_of, f"{ws}/mirror")
    return read_keyed(spark, f"{ws}/mirror").select("wo_code", "sales_order", STAMP)


def _equipment_target(spark: SparkSession, data_dir: str, ws: str, drop: list[str]) -> str:
    """Load the equipment table as the keyed target table of a merge."""
    target = f"{ws}/equipment"
    write_keyed(Tables(spark, data_dir)("equipment").drop(*drop), target, ["eq_id"])
    return target


def upsert_job(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Merge the change extract into the equipment table (native types)."""
    ws = workspace or new_workspace(spark, "upsert")
    target = _equipment_target(spark, data_dir, ws, [])
    delta = Tables(spark, data_dir)("equipment_delta")
    upsert_table(spark, target, delta, ["eq_id"], order_by=["updated_at"])
    return read_keyed(spark, target)


def upsert_partial_columns_job(spark: SparkSession, data_dir: str,
                               workspace: str | None = None) -> DataFrame:
    """Merge updates that carry only eq_name, active and updated_at."""
    ws = workspace or new_workspace(spark, "upsert-partial")
    target = _equipment_target(spark, data_dir, ws, [])
    delta = Tables(spark, data_dir)("equipment_delta").select(
        "eq_id", "eq_name", "active", "updated_at")
    upsert_table(spark, target, delta, ["eq_id"], order_by=["updated_at"])
    return read_keyed(spark, target)


def upsert_add_columns_job(spark: SparkSession, data_dir: str,
                           workspace: str | None = None) -> DataFrame:
    """Merge full-width updates into a narrower table, widening it."""
    ws = workspace or new_workspace(spark, "upsert-widen")
    target = _equipment_target(spark, data_dir, ws, ["tags", "location"])
    delta = Tables(spark, data_dir)("equipment_delta")
    upsert_table(spark, target, delta, ["eq_id"], order_by=["updated_at"])
    return read_keyed(spark, target)


# -- reference SQL (DuckDB) ----------------------------------------------------

def _mirror_sql(table: str, as_of: str, where: str = "") -> str:
    inner = equipment_text_sql(table, cleaned=True, columns=EQUIPMENT_COLUMNS)
    return f"SELECT *, '{as_of}' AS {STAMP} FROM ({inner}{where})"


REPLICATE_FULL_SQL = _mirror_sql("equipment", FIRST_LOAD)

REPLICATE_CONDITIONAL_SQL = _mirror_sql(
    "equipment", FIRST_LOAD, " WHERE updated_at >= TIMESTAMP '2024-01-01 00:00:00'")
