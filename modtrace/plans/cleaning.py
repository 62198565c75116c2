"""Whole-table normalisation jobs.

Each is a single projection over one table: no shuffle, no Python, fully
inside whole-stage code generation.  They prepare tables for keyed text
targets (cleaned text, defaulted integers), for text-only report tables
(plain casts that keep NULLs), and for targets with upper-case names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.normalize import clean_by_type, clean_strings, fold_names, stringify
from ..sources.tables import Tables
from .sqlparts import clean

TEST_LOG_ORDER = ["id", "moduleid", "mac", "testtime", "part_spec", "barcode", "opcode",
                  "equipmentnumber", "programver", "result", "deviceid", "ngtype", "wo",
                  "is_valid"]


def clean_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final-performance test log with every text column cleaned."""
    return clean_strings(Tables(spark, data_dir).fp_tests).select(*TEST_LOG_ORDER)


def clean_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembly rows normalised by column type before a keyed write."""
    return clean_by_type(Tables(spark, data_dir).assembly)


def stringify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment's scalar columns cast to text, NULLs and blanks kept."""
    return stringify(Tables(spark, data_dir)("equipment"))


def fold_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders with upper-case column names."""
    return fold_names(Tables(spark, data_dir)("work_orders"))


# -- reference SQL (DuckDB) ----------------------------------------------------

CLEAN_STRINGS_SQL = "SELECT " + ", ".join(
    c if c in ("id", "is_valid") else f"{clean(c)} AS {c}" for c in TEST_LOG_ORDER
) + " FROM fp_tests"

_ASSEMBLY_TEXT = ["area", "cob", "eid", "device_num", "station", "sid", "main_aa_start"]

CLEAN_BY_TYPE_SQL = (
    "SELECT " + ", ".join(f"{clean(c)} AS {c}" for c in _ASSEMBLY_TEXT)
    + ", COALESCE(gripperopen_cnt, 0) AS gripperopen_cnt, " + clean("pathdate")
    + " AS pathdate, parse_time, " + clean("uv_mtf_check2_fail_cnt")
    + " AS uv_mtf_check2_fail_cnt, " + clean("saveoc_fail_cnt")
    + " AS saveoc_fail_cnt FROM assembly_runs")


def java_double_text(x: str) -> str:
    """DuckDB SQL rendering a double the way the JVM does (``1.0E7`` form)."""
    mantissa = f"({x} / pow(10, floor(log10(abs({x})))))"
    sci = (f"(CASE WHEN {mantissa} = floor({mantissa}) THEN CAST(CAST({mantissa} AS BIGINT) "
           f"AS VARCHAR) || '.0' ELSE CAST({mantissa} AS VARCHAR) END) || 'E' || "
           f"CAST(CAST(floor(log10(abs({x}))) AS BIGINT) AS VARCHAR)")
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) >= 1e7 OR ({x} <> 0 AND "
            f"abs({x}) < 1e-3) THEN {sci} ELSE CAST({x} AS VARCHAR) END)")


def equipment_text_sql(table: str, cleaned: bool, columns: list[str] | None = None) -> str:
    """Equipment scalar columns rendered as text (optionally cleaned)."""
    forms = {
        "eq_id": "CAST(eq_id AS VARCHAR)", "eq_code": "eq_code", "eq_name": "eq_name",
        "workshop_code": "workshop_code", "model": "model",
        "capacity": "CAST(capacity AS VARCHAR)", "utilization": java_double_text("utilization"),
        "active": "CAST(active AS VARCHAR)", "installed": "CAST(installed AS VARCHAR)",
        "updated_at": "strftime(updated_at, '%Y-%m-%d %H:%M:%S')", "notes": "notes",
    }
    cols = columns or list(forms)
    parts = [f"{clean(forms[c]) if cleaned else forms[c]} AS {c}" for c in cols]
    return f"SELECT {', '.join(parts)} FROM {table}"


STRINGIFY_SQL = equipment_text_sql("equipment", cleaned=False)

FOLD_NAMES_SQL = "SELECT wo_code AS WO_CODE, sales_order AS SALES_ORDER FROM work_orders"
