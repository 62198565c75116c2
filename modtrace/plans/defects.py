"""Defect report: modules whose latest valid test failed, or passed with a
flagged serial number, within the last three production days.

Input is the linked table ``L`` (tests with their assembly context, cleaned
as the keyed linked table stores them).  Per module, ``T`` is the latest
test time among the plant's valid rows; every row of that module at ``T``
is kept (ties included, exact duplicates removed), then enriched with five
lookups by left joins in which every match adds a row:

=================  ======================================
work order         ``work_orders.wo_code = wo``
workshop           ``workshops.workshop_code = sales_order``
error name         valid ``error_codes.ec_code = ngtype``
module serial      ``module_serials.moduleid = sid``
serial check       valid ``serial_checks.sncode`` = that serial
=================  ======================================

A row is a defect when it is valid and either failed (``NG``) or passed
(``OK``) with a non-empty checked serial, and its time lies strictly
between 08:00 three dates before the run and the run time.  Because the
latest test decides, a later pass hides an earlier failure.

Scale notes:

* The latest time per module is a grouped max (map-side combine), joined
  back on (module, time) over one shared exchange of the linked rows; no
  window holds a module's whole history.
* Rows at or before the window's lower bound can never be reported, and
  dropping them cannot change a qualifying module's latest time, so the
  report filters tests by the lower bound *before* linking.
* The two fixed-size lookups (workshops, error codes) are broadcast behind
  a row-count check; the others are joined by key and left to Spark's
  size-checked broadcast decisions.  The module-serial join may meet a
  module that owns a large share of all serials, so it is built from an
  inner join plus an anti join, both of which can be split when skewed.
* Many report runs (a month of daily runs) are computed in one pass by
  tagging each test with the few runs whose window holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import production_lookback, shift, text_between_open
from ..operators.normalize import clean_by_type, conform
from ..operators.relational import broadcast_if_small, left_join_hot_right
from ..sources.tables import Lookups, Tables
from .link import DEFAULT_PLANT, PLANTS, link, tagged_tests
from .sqlparts import LINKED_COLS, cleaned_linked_sql

LINK_START = "2024-03-01 00:00:00"
DEFAULT_AS_OF = "2024-05-20 12:00:00"

# Column order of the stored defects table (26 text columns).
DEFECT_COLS = ["sid", "area", "cob", "id", "testtime", "eid", "device_num", "station",
               "main_aa_start", "gripperopen_cnt", "pathdate", "mac", "part_spec",
               "barcode", "opcode", "equipmentnumber", "programver", "result",
               "deviceid", "ngtype", "is_valid", "wo", "sales_order", "eattribute1",
               "ec_name", "status"]
DEFECT_KEY = ["sid", "area", "cob"]

# Lookups with a documented fixed size may be broadcast up to this many rows.
SMALL_LOOKUP_ROWS = 100_000


def report_linked(tables: Tables, plants: list[str], as_of: str,
                  link_start: str = LINK_START, after: str | None = None) -> DataFrame:
    """The linked table ``L`` for a run: cleaned link over ``[link_start, as_of - 1 day)``.

    ``after`` drops tests whose raw time is not later than it.  Cleaning
    only trims a valid time's trailing characters, so a raw time at or
    before ``after`` never cleans to a later one; the cut is exact for any
    consumer that later keeps only times after ``after``.
    """
    tests = tagged_tests(tables.test_logs(), link_start, shift(as_of, -1))
    if after is not None:
        tests = tests.where(F.col("testtime") > F.lit(after))
    return clean_by_type(link(tables.assembly, tests, plants))


def latest_rows(linked: DataFrame, plants: list[str], by: list[str] | None = None) -> DataFrame:
    """Rows at each module's latest valid test time per plant, ties kept.

    The latest time per (plant, sid) is taken over rows with ``is_valid = 1``
    and ``area`` equal to the plant.  For one plant, every row sharing that
    sid and time is kept, whatever its own area or validity.  For several
    plants, ``linked`` is the union of the plants' own linked tables, so a
    plant only takes rows of its own area.  ``by`` adds grouping columns
    (a report run, say) that separate otherwise equal keys.  Adds ``plant``.

    The linked rows are shuffled once, by the join keys including the time:
    the grouped max and the join back read the same exchange, the join needs
    no second shuffle of the big side, the distinct rides on the same
    partitioning, and a hot module's rows spread over its distinct times.
    """
    by = by or []
    keys = by + (["sid", "testtime"] if len(plants) == 1 else ["area", "sid", "testtime"])
    keyed = linked.repartition(*keys)
    latest = (keyed.where((F.col("is_valid") == 1) & F.col("area").isin(*plants))
                   .groupBy(*by, F.col("area").alias("plant"), "sid")
                   .agg(F.max("testtime").alias("testtime")))
    if len(plants) > 1:
        latest = latest.withColumn("area", F.col("plant"))
    joined = keyed.join(latest, on=keys, how="inner").select(*linked.columns, "plant")
    return joined.distinct()


@dataclass(frozen=True)
class JoinReadyLookups:
    """The five lookups projected, filtered and (where bounded) broadcast."""

    work_orders: DataFrame
    workshops: DataFrame
    error_codes: DataFrame
    module_serials: DataFrame
    serial_checks: DataFrame


def prepare_lookups(lookups: Lookups | JoinReadyLookups) -> JoinReadyLookups:
    """Project and filter the lookups once; broadcast the fixed-size ones.

    Jobs that report several times (daily history, several plants) prepare
    once, so the bounded row-count checks run once per job.
    """
    if isinstance(lookups, JoinReadyLookups):
        return lookups
    return JoinReadyLookups(
        lookups.work_orders.select("wo_code", "sales_order"),
        broadcast_if_small(lookups.workshops.select("workshop_code", "eattribute1"),
                           SMALL_LOOKUP_ROWS),
        broadcast_if_small(lookups.error_codes.where(F.col("is_valid") == 1)
                           .select("ec_code", "ec_name"), SMALL_LOOKUP_ROWS),
        lookups.module_serials.select(F.col("moduleid").alias("_serial_module"),
                                      F.col("sncode").alias("serial")),
        lookups.serial_checks.where(F.col("is_valid") == 1)
                             .select(F.col("sncode").alias("checked_sncode")))


def enrich(rows: DataFrame, lookups: Lookups | JoinReadyLookups) -> DataFrame:
    """Left-join the five lookups; adds sales_order, eattribute1, ec_name,
    serial and checked_sncode."""
    lk = prepare_lookups(lookups)
    out = rows.join(lk.work_orders, rows["wo"] == lk.work_orders["wo_code"], "left") \
              .drop("wo_code")
    out = out.join(lk.workshops, out["sales_order"] == lk.workshops["workshop_code"], "left") \
             .drop("workshop_code")
    out = out.join(lk.error_codes, out["ngtype"] == lk.error_codes["ec_code"], "left") \
             .drop("ec_code")
    # A module may own a large share of all serials (a golden sample), so
    # this left join is built to split hot keys on the serial side too.
    out = left_join_hot_right(out, lk.module_serials, "sid", "_serial_module") \
        .drop("_serial_module")
    return out.join(lk.serial_checks, out["serial"] == lk.serial_checks["checked_sncode"],
                    "left")


def _report_columns(df: DataFrame, status) -> DataFrame:
    cols = [F.col("run")] if "run" in df.columns else []
    for c in DEFECT_COLS:
        if c == "area":
            cols.append(F.col("plant").alias("area"))
        elif c == "status":
            cols.append(status.alias("status"))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    out = df.select(*cols)
    return out.select(*DEFECT_COLS, "run") if "run" in df.columns else out


def classify(linked: DataFrame, lookups: Lookups | JoinReadyLookups, plants: list[str], as_of: str) -> DataFrame:
    """Every latest valid row in the window with status '1' (defect) or '0'."""
    lo, hi = production_lookback(as_of)
    rows = latest_rows(linked, plants)
    rows = rows.where((F.col("is_valid") == 1) & text_between_open("testtime", lo, hi))
    enriched = enrich(rows, lookups)
    status = F.when((F.col("result") == "NG") | F.col("checked_sncode").isNotNull(),
                    F.lit("1")).otherwise(F.lit("0"))
    return _report_columns(enriched, status)


def defect_rows(linked: DataFrame, lookups: Lookups | JoinReadyLookups, plants: list[str], as_of: str) -> DataFrame:
    """The defect report: latest rows that failed or passed with a checked serial."""
    lo, hi = production_lookback(as_of)
    rows = latest_rows(linked, plants)
    rows = rows.where((F.col("is_valid") == 1) & text_between_open("testtime", lo, hi))
    enriched = enrich(rows, lookups)
    defect = (F.col("result") == "NG") | (
        (F.col("result") == "OK") & F.col("checked_sncode").isNotNull()
        & (F.col("checked_sncode") != ""))
    return _report_columns(enriched.where(defect), F.lit("1"))


def run_windows(runs: list[str]) -> list[tuple[str, str, str]]:
    """(run time, lookback lower bound, link window end) for each run."""
    return [(a, production_lookback(a)[0], shift(a, -1)) for a in runs]


def defect_rows_by_run(tables: Tables, plant: str, runs: list[str],
                       lookups: Lookups | JoinReadyLookups,
                       link_start: str = LINK_START) -> DataFrame:
    """Defect reports of many runs of one plant in one pass, with a ``run`` column.

    Every run links against the whole assembly history, so one link over the
    union of the runs' windows serves all of them.  Each linked row is tagged
    with the runs whose window ``(lookback bound, run - 1 day)`` holds its
    test time -- a handful per row, from a literal list of run windows -- and
    the latest-test logic is grouped by (run, module).  Equal, row for row,
    to running the report once per run.
    """
    windows = run_windows(runs)
    first_lo = min(w[1] for w in windows)
    last_end = max(w[2] for w in windows)
    tests = tagged_tests(tables.test_logs(), link_start, last_end) \
        .where(F.col("testtime") > F.lit(first_lo))
    linked = clean_by_type(link(tables.assembly, tests, [plant]))
    spans = F.array(*[F.struct(F.lit(a).alias("run"), F.lit(lo).alias("lo"),
                               F.lit(end).alias("end")) for a, lo, end in windows])
    holding = F.filter(spans, lambda w: (w["lo"] < F.col("testtime"))
                       & (F.col("testtime") < w["end"]))
    per_run = linked.select("*", F.inline(holding)).drop("end")
    rows = latest_rows(per_run, [plant], by=["run"])
    rows = rows.where((F.col("is_valid") == 1) & (F.col("testtime") > F.col("lo"))
                      & (F.col("testtime") < F.col("run")))
    enriched = enrich(rows, lookups)
    defect = (F.col("result") == "NG") | (
        (F.col("result") == "OK") & F.col("checked_sncode").isNotNull()
        & (F.col("checked_sncode") != ""))
    return _report_columns(enriched.where(defect), F.lit("1"))


def conform_defects(df: DataFrame) -> DataFrame:
    """Rename to the 26 stored names by position; NULL sid, area or cob fails."""
    return conform(df, DEFECT_COLS, DEFECT_KEY, label="defects")


# -- jobs over a data folder ---------------------------------------------------

def defect_report_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Defect report of one plant (26 text columns, a bag)."""
    t = Tables(spark, data_dir)
    lo, _ = production_lookback(as_of)
    return defect_rows(report_linked(t, [plant], as_of, after=lo), t.lookups(), [plant], as_of)


def defect_report_all_sites_job(spark: SparkSession, data_dir: str,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Defect report of all three plants in one pass, rows labelled by plant."""
    t = Tables(spark, data_dir)
    lo, _ = production_lookback(as_of)
    return defect_rows(report_linked(t, PLANTS, as_of, after=lo), t.lookups(), PLANTS, as_of)


def classify_modules_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest valid rows in the window, each classified defective or not."""
    t = Tables(spark, data_dir)
    lo, _ = production_lookback(as_of)
    return classify(report_linked(t, [plant], as_of, after=lo), t.lookups(), [plant], as_of)


def conform_defects_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Classified rows checked against the stored defects schema."""
    return conform_defects(classify_modules_job(spark, data_dir, plant, as_of))


def latest_test_time_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest valid test time per module in the plant's linked table."""
    linked = report_linked(Tables(spark, data_dir), [plant], as_of)
    return (linked.where((F.col("is_valid") == 1) & (F.col("area") == plant))
                  .groupBy("sid").agg(F.max("testtime").alias("testtime")))


def latest_tests_with_ties_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All linked rows at each module's latest valid test time."""
    linked = report_linked(Tables(spark, data_dir), [plant], as_of)
    return latest_rows(linked, [plant]).select(*LINKED_COLS)


def enrich_lookups_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest rows with their work-order, workshop, error and serial context."""
    t = Tables(spark, data_dir)
    rows = latest_rows(report_linked(t, [plant], as_of), [plant])
    return enrich(rows, t.lookups()).select(
        "id", "sid", "wo", "ngtype", "sales_order", "eattribute1", "ec_name", "serial",
        "checked_sncode")


def production_lookback_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Linked rows tested within the last three production days."""
    lo, hi = production_lookback(as_of)
    linked = report_linked(Tables(spark, data_dir), [plant], as_of, after=lo)
    return linked.where(text_between_open("testtime", lo, hi))


def flagged_serials(module_serials: DataFrame, serial_checks: DataFrame) -> DataFrame:
    """Distinct (module, serial) pairs whose serial has a valid check."""
    pairs = module_serials.where(F.col("moduleid").isNotNull() & F.col("sncode").isNotNull()
                                 & (F.col("sncode") != ""))
    valid = serial_checks.where(F.col("is_valid") == 1).select("sncode")
    return pairs.join(valid, on="sncode", how="left_semi").select("moduleid", "sncode").distinct()


def flagged_serials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return flagged_serials(t("module_serials"), t("serial_checks"))


# -- reference SQL (DuckDB) ----------------------------------------------------

def _report_sql(plant: str, as_of: str, status_rule: str, keep_rule: str) -> str:
    lo, hi = production_lookback(as_of)
    linked = cleaned_linked_sql([plant], LINK_START, shift(as_of, -1))
    cols = []
    for c in DEFECT_COLS:
        if c == "area":
            cols.append(f"'{plant}' AS area")
        elif c == "status":
            cols.append(f"{status_rule} AS status")
        elif c in ("gripperopen_cnt", "is_valid"):
            cols.append(f"CAST({c} AS VARCHAR) AS {c}")
        else:
            cols.append(c)
    return (
        f"WITH L AS ({linked}), "
        f"T AS (SELECT sid, max(testtime) AS t FROM L WHERE is_valid = 1 AND area = '{plant}' "
        f"GROUP BY sid), "
        f"R AS (SELECT DISTINCT L.* FROM L JOIN T ON L.sid = T.sid AND L.testtime = T.t), "
        f"E AS (SELECT R.*, wo.sales_order, ws.eattribute1, ec.ec_name, ms.sncode AS serial, "
        f"sc.sncode AS checked_sncode FROM R "
        f"LEFT JOIN work_orders wo ON wo.wo_code = R.wo "
        f"LEFT JOIN workshops ws ON ws.workshop_code = wo.sales_order "
        f"LEFT JOIN (SELECT * FROM error_codes WHERE is_valid = 1) ec ON ec.ec_code = R.ngtype "
        f"LEFT JOIN module_serials ms ON ms.moduleid = R.sid "
        f"LEFT JOIN (SELECT * FROM serial_checks WHERE is_valid = 1) sc ON sc.sncode = ms.sncode) "
        f"SELECT {', '.join(cols)} FROM E WHERE is_valid = 1 AND testtime > '{lo}' "
        f"AND testtime < '{hi}' AND ({keep_rule})")


_DEFECT_RULE = ("result = 'NG' OR (result = 'OK' AND checked_sncode IS NOT NULL "
                "AND checked_sncode <> '')")
_STATUS_RULE = ("CASE WHEN result = 'NG' OR checked_sncode IS NOT NULL THEN '1' "
                "ELSE '0' END")


def defect_report_sql(plant: str = DEFAULT_PLANT, as_of: str = DEFAULT_AS_OF) -> str:
    return _report_sql(plant, as_of, "'1'", _DEFECT_RULE)


DEFECT_REPORT_SQL = defect_report_sql()

DEFECT_REPORT_ALL_SITES_SQL = " UNION ALL ".join(
    f"({defect_report_sql(p)})" for p in PLANTS)

CLASSIFY_MODULES_SQL = _report_sql(DEFAULT_PLANT, DEFAULT_AS_OF, _STATUS_RULE, "TRUE")

CONFORM_DEFECTS_SQL = CLASSIFY_MODULES_SQL

_DEFAULT_L = cleaned_linked_sql([DEFAULT_PLANT], LINK_START, shift(DEFAULT_AS_OF, -1))

LATEST_TEST_TIME_SQL = (
    f"SELECT sid, max(testtime) AS testtime FROM ({_DEFAULT_L}) "
    f"WHERE is_valid = 1 AND area = '{DEFAULT_PLANT}' GROUP BY sid")

_LATEST_ROWS = (
    f"WITH L AS ({_DEFAULT_L}), "
    f"T AS (SELECT sid, max(testtime) AS t FROM L WHERE is_valid = 1 "
    f"AND area = '{DEFAULT_PLANT}' GROUP BY sid) "
    f"SELECT DISTINCT L.* FROM L JOIN T ON L.sid = T.sid AND L.testtime = T.t")

LATEST_TESTS_WITH_TIES_SQL = _LATEST_ROWS

ENRICH_LOOKUPS_SQL = (
    f"WITH R AS ({_LATEST_ROWS}) "
    f"SELECT R.id, R.sid, R.wo, R.ngtype, wo.sales_order, ws.eattribute1, ec.ec_name, "
    f"ms.sncode AS serial, sc.sncode AS checked_sncode FROM R "
    f"LEFT JOIN work_orders wo ON wo.wo_code = R.wo "
    f"LEFT JOIN workshops ws ON ws.workshop_code = wo.sales_order "
    f"LEFT JOIN (SELECT * FROM error_codes WHERE is_valid = 1) ec ON ec.ec_code = R.ngtype "
    f"LEFT JOIN module_serials ms ON ms.moduleid = R.sid "
    f"LEFT JOIN (SELECT * FROM serial_checks WHERE is_valid = 1) sc ON sc.sncode = ms.sncode")

_LO, _HI = production_lookback(DEFAULT_AS_OF)
PRODUCTION_LOOKBACK_SQL = (
    f"SELECT * FROM ({_DEFAULT_L}) WHERE testtime > '{_LO}' AND testtime < '{_HI}'")

FLAGGED_SERIALS_SQL = (
    "SELECT DISTINCT ms.moduleid, ms.sncode FROM module_serials ms "
    "WHERE ms.moduleid IS NOT NULL AND ms.sncode IS NOT NULL AND ms.sncode <> '' "
    "AND EXISTS (SELECT 1 FROM serial_checks sc WHERE sc.is_valid = 1 AND sc.sncode = ms.sncode)")
