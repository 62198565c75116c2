"""Reject export: assembly failure counters turned into labelled reject rows.

Each assembly row carries two failure counters as raw text.  A row whose
counters are both well formed yields one reject row per counter above 0,
labelled with the counter's name without ``_fail_cnt``; a row with a
malformed counter yields nothing and goes to quarantine with the reason.
Rows are selected by *load* time (``parse_time``), so late-loaded rows
count on their load day.

The whole job is one narrow stage per output: a pushed-down time filter on
the scan, a projection that parses and cleans, and a generator for the
unpivot.  No shuffle is needed anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import previous_day, shift, timestamp_in
from ..functions.text import clean_text
from ..operators.normalize import parse_counters, split_valid
from ..operators.relational import unpivot_positive
from ..session import new_workspace
from ..sinks.files import append_table, overwrite_partition, read_back
from ..sources.tables import Tables
from .sqlparts import clean, counter_sign, strict_int

COUNTERS = ["uv_mtf_check2_fail_cnt", "saveoc_fail_cnt"]
COUNTER_SUFFIX = "_fail_cnt"
REJECT_COLS = ["workshop_code", "eqid", "part_spec", "moduleid", "ngtype", "mdate"]
DEFAULT_AS_OF = "2024-04-15 06:00:00"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIME_FORM = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def label_of(counter: str) -> str:
    """The reject label of a counter column: its name without ``_fail_cnt``."""
    return counter[: -len(COUNTER_SUFFIX)] if counter.endswith(COUNTER_SUFFIX) else counter


def split_counters(assembly: DataFrame, bits: int | None = None, observation: Observation | None = None,
                   fault: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(good rows with parsed ``<counter>_value`` columns, quarantined rows with ``reason``).

    Rejects only depend on whether a counter is above 0, so by default its sign is read;
    ``bits`` asks for the value, which must then fit.  ``fault`` is another reason for quarantine,
    or NULL for a sound row.
    """
    parsed = parse_counters(assembly, COUNTERS, bits)
    if fault is not None:
        parsed = parsed.withColumn("reason", F.coalesce("reason", fault))
    good, bad = split_valid(parsed, F.col("reason").isNotNull(), observation)
    value_cols = [c + "_value" for c in COUNTERS]
    return good.drop("reason"), bad.drop(*value_cols)


def counters_to_labels(assembly: DataFrame, keep: list[str]) -> DataFrame:
    """One row per positive, well-formed counter: ``keep`` columns, ngtype, fail_cnt."""
    good, _ = split_counters(assembly, bits=32)
    return unpivot_positive(good, keep, {label_of(c): c + "_value" for c in COUNTERS},
                            "ngtype", "fail_cnt")


def reject_rows(assembly: DataFrame, extra: list | None = None,
                observation: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(reject rows, quarantined source rows) for the given assembly rows."""
    start = F.col("main_aa_start")
    sound = start.rlike(TIME_FORM) & start.try_cast("timestamp_ntz").isNotNull()
    good, bad = split_counters(assembly, observation=observation,
                               fault=F.when(start.isNotNull() & ~sound, "main_aa_start: not a time"))
    shaped = good.select(
        clean_text("cob").alias("workshop_code"), clean_text("eid").alias("eqid"),
        clean_text("device_num").alias("part_spec"), clean_text("sid").alias("moduleid"),
        F.to_timestamp_ntz(F.col("main_aa_start"), F.lit(TIME_PATTERN)).alias("mdate"),
        *(extra or []), *[c + "_value" for c in COUNTERS])
    extra_names = [c for c in shaped.columns
                   if c not in REJECT_COLS and not c.endswith("_value")]
    keep = ["workshop_code", "eqid", "part_spec", "moduleid", "mdate"] + extra_names
    labelled = unpivot_positive(shaped, keep, {label_of(c): c + "_value" for c in COUNTERS},
                                "ngtype", "_count").drop("_count")
    return labelled.select(*REJECT_COLS, *extra_names), bad


def previous_day_rows(assembly: DataFrame, as_of: str) -> DataFrame:
    """Assembly rows of every plant loaded on the calendar day before ``as_of``."""
    start, end = previous_day(as_of)
    return assembly.where(timestamp_in("parse_time", start, end))


# -- jobs over a data folder ---------------------------------------------------

def previous_day_assembly_job(spark: SparkSession, data_dir: str,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The seven exported columns of yesterday's assembly rows, all plants."""
    rows = previous_day_rows(Tables(spark, data_dir).assembly, as_of)
    return rows.select("cob", "eid", "device_num", "sid", *COUNTERS, "main_aa_start")


def counters_to_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assembly row's positive counters as labelled rows."""
    return counters_to_labels(Tables(spark, data_dir).assembly, ["sid", "main_aa_start"])


def counter_quarantine_job(spark: SparkSession, data_dir: str,
                           counts: Observation | None = None) -> DataFrame:
    """Assembly rows with a malformed counter, with the reason.

    Pass an ``Observation`` to learn how many rows were good and bad: its ``get`` holds
    both counts once the result has been computed.
    """
    _, bad = split_counters(Tables(spark, data_dir).assembly, observation=counts)
    return bad


def clean_counters_job(spark: SparkSession, data_dir: str, bits: int = 32,
                       workspace: str | None = None) -> DataFrame:
    """Rows whose counters are both well formed, counters read as integers.

    Rows with a malformed counter are written to a quarantine table with
    the reason, so nothing is silently lost.
    """
    good, bad = split_counters(Tables(spark, data_dir).assembly, bits)
    ws = workspace or new_workspace(spark, "counters")
    append_table(bad, f"{ws}/counter_quarantine")
    return good.select("sid", "parse_time",
                       *[F.col(c + "_value").alias(c) for c in COUNTERS])


def clean_integers_job(spark: SparkSession, data_dir: str,
                       workspace: str | None = None) -> DataFrame:
    """Failure counters read strictly as 32-bit integers."""
    return clean_counters_job(spark, data_dir, 32, workspace)


def clean_longs_job(spark: SparkSession, data_dir: str,
                    workspace: str | None = None) -> DataFrame:
    """Failure counters read strictly as 64-bit integers."""
    return clean_counters_job(spark, data_dir, 64, workspace)


def export_rejects(spark: SparkSession, assembly: DataFrame, as_of: str, target: str,
                   quarantine: str) -> None:
    """Append yesterday's reject rows to ``target``; malformed rows to ``quarantine``."""
    rejects, bad = reject_rows(previous_day_rows(assembly, as_of))
    append_table(rejects, target)
    append_table(bad, quarantine)


def export_rejects_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       workspace: str | None = None) -> DataFrame:
    """Run the daily export into a reject table and return the rows it added."""
    ws = workspace or new_workspace(spark, "rejects")
    export_rejects(spark, Tables(spark, data_dir).assembly, as_of, f"{ws}/rejects",
                   f"{ws}/reject_quarantine")
    return read_back(spark, f"{ws}/rejects", REJECT_COLS)


def export_rejects_for_day(spark: SparkSession, assembly: DataFrame, as_of: str,
                           target: str, quarantine: str) -> None:
    """Replace the run's load day in ``target`` (partitioned by ``load_day``).

    A rerun for the same day rewrites that day's partition only, so the
    table never holds a day twice; quarantine is replaced the same way.
    """
    day = previous_day(as_of)[0][:10]
    rejects, bad = reject_rows(previous_day_rows(assembly, as_of))
    overwrite_partition(rejects, target, "load_day", day)
    overwrite_partition(bad, quarantine, "load_day", day)


def export_rejects_rerunnable_job(spark: SparkSession, data_dir: str,
                                  runs: tuple[str, ...] = (DEFAULT_AS_OF, DEFAULT_AS_OF,
                                                           "2024-04-16 06:00:00"),
                                  workspace: str | None = None) -> DataFrame:
    """Several daily runs (one repeated) into a day-partitioned reject table."""
    ws = workspace or new_workspace(spark, "rejects-rerun")
    assembly = Tables(spark, data_dir).assembly
    for as_of in runs:
        export_rejects_for_day(spark, assembly, as_of, f"{ws}/rejects", f"{ws}/quarantine")
    return read_back(spark, f"{ws}/rejects", REJECT_COLS + ["load_day"])


def export_rejects_span(assembly: DataFrame, first_day: str,
                        last_day: str) -> tuple[DataFrame, DataFrame]:
    """Reject rows for every load day in ``[first_day, last_day]`` in one pass."""
    start = f"{first_day} 00:00:00"
    end = shift(f"{last_day} 00:00:00", 1)
    rows = assembly.where(timestamp_in("parse_time", start, end))
    return reject_rows(rows, extra=[F.to_date("parse_time").alias("load_day")])


def export_rejects_backfill_job(spark: SparkSession, data_dir: str,
                                first_day: str = "2024-03-01", last_day: str = "2024-06-10",
                                workspace: str | None = None) -> DataFrame:
    """Catch up on a span of days at once; one write partitioned by load day."""
    ws = workspace or new_workspace(spark, "rejects-backfill")
    rejects, bad = export_rejects_span(Tables(spark, data_dir).assembly, first_day, last_day)
    rejects.hint("rebalance", "load_day").write.mode("overwrite") \
        .partitionBy("load_day").parquet(f"{ws}/rejects")
    bad.write.mode("overwrite").parquet(f"{ws}/quarantine")
    return read_back(spark, f"{ws}/rejects", REJECT_COLS + ["load_day"], rejects.schema)


# -- reference SQL (DuckDB) ----------------------------------------------------

def _rejects_sql(where: str, extra: str = "") -> str:
    uv = counter_sign("uv_mtf_check2_fail_cnt")
    sv = counter_sign("saveoc_fail_cnt")
    base = (f"SELECT {clean('cob')} AS workshop_code, {clean('eid')} AS eqid, "
            f"{clean('device_num')} AS part_spec, {clean('sid')} AS moduleid, "
            f"strptime(main_aa_start, '%Y-%m-%d %H:%M:%S') AS mdate{extra}, {uv} AS uv, "
            f"{sv} AS sv FROM assembly_runs WHERE {where}")
    extra_cols = ", load_day" if extra else ""
    return (f"WITH G AS ({base}) "
            f"SELECT workshop_code, eqid, part_spec, moduleid, 'uv_mtf_check2' AS ngtype, mdate"
            f"{extra_cols} FROM G WHERE uv IS NOT NULL AND sv IS NOT NULL AND uv > 0 "
            f"UNION ALL SELECT workshop_code, eqid, part_spec, moduleid, 'saveoc' AS ngtype, "
            f"mdate{extra_cols} FROM G WHERE uv IS NOT NULL AND sv IS NOT NULL AND sv > 0")


def _day_where(as_of: str) -> str:
    start, end = previous_day(as_of)
    return f"parse_time >= TIMESTAMP '{start}' AND parse_time < TIMESTAMP '{end}'"


EXPORT_REJECTS_SQL = _rejects_sql(_day_where(DEFAULT_AS_OF))

EXPORT_REJECTS_RERUNNABLE_SQL = " UNION ALL ".join(
    f"({_rejects_sql(_day_where(a), ', CAST(parse_time AS DATE) AS load_day')})"
    for a in sorted(set((DEFAULT_AS_OF, "2024-04-16 06:00:00"))))

EXPORT_REJECTS_BACKFILL_SQL = _rejects_sql(
    "parse_time >= TIMESTAMP '2024-03-01 00:00:00' AND parse_time < TIMESTAMP "
    "'2024-06-11 00:00:00'", ", CAST(parse_time AS DATE) AS load_day")

REJECT_STREAM_SQL = _rejects_sql("TRUE")

PREVIOUS_DAY_ASSEMBLY_SQL = (
    "SELECT cob, eid, device_num, sid, uv_mtf_check2_fail_cnt, saveoc_fail_cnt, "
    f"main_aa_start FROM assembly_runs WHERE {_day_where(DEFAULT_AS_OF)}")

COUNTERS_TO_LABELS_SQL = (
    f"WITH G AS (SELECT sid, main_aa_start, {strict_int('uv_mtf_check2_fail_cnt')} AS uv, "
    f"{strict_int('saveoc_fail_cnt')} AS sv FROM assembly_runs) "
    "SELECT sid, main_aa_start, 'uv_mtf_check2' AS ngtype, uv AS fail_cnt FROM G "
    "WHERE uv IS NOT NULL AND sv IS NOT NULL AND uv > 0 UNION ALL "
    "SELECT sid, main_aa_start, 'saveoc' AS ngtype, sv AS fail_cnt FROM G "
    "WHERE uv IS NOT NULL AND sv IS NOT NULL AND sv > 0")

COUNTER_QUARANTINE_SQL = (
    f"SELECT * FROM (SELECT *, CASE WHEN {counter_sign('uv_mtf_check2_fail_cnt')} IS NULL "
    f"AND {counter_sign('saveoc_fail_cnt')} IS NULL THEN 'uv_mtf_check2_fail_cnt,saveoc_fail_cnt' "
    f"WHEN {counter_sign('uv_mtf_check2_fail_cnt')} IS NULL THEN 'uv_mtf_check2_fail_cnt' "
    f"WHEN {counter_sign('saveoc_fail_cnt')} IS NULL THEN 'saveoc_fail_cnt' END AS reason "
    "FROM assembly_runs) WHERE reason IS NOT NULL")


def clean_counters_sql(sql_type: str) -> str:
    uv = strict_int("uv_mtf_check2_fail_cnt", sql_type)
    sv = strict_int("saveoc_fail_cnt", sql_type)
    return (f"SELECT sid, parse_time, {uv} AS uv_mtf_check2_fail_cnt, {sv} AS saveoc_fail_cnt "
            f"FROM assembly_runs WHERE {uv} IS NOT NULL AND {sv} IS NOT NULL")


CLEAN_INTEGERS_SQL = clean_counters_sql("INTEGER")

CLEAN_LONGS_SQL = clean_counters_sql("BIGINT")
