"""Audits: what the jobs leave out, quarantine or have not brought up to date.

* ``unlinked_tests``: valid tests that no plant's assembly rows account for, and why.
* ``reject_load_audit``: per load day and plant, what the reject export reads and rejects.
* ``mirror_audit``: values of the text mirror that a later extract contradicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_controls
from ..operators.normalize import parse_counters, to_clean_text
from ..operators.relational import latest_with_ties
from ..session import new_workspace
from ..sinks.keyed import read_keyed
from ..sources.tables import Tables
from .cleaning import equipment_text_sql
from .link import DEFAULT_WINDOW, PLANTS, tagged_tests
from .rejects import COUNTERS, split_counters
from .replicate import EQUIPMENT_COLUMNS, FIRST_LOAD, replicate_full_job, target_from_settings
from .sqlparts import TRIM_SET, counter_sign, tagged_tests_cte

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AUDITED_COLUMNS = [c for c in EQUIPMENT_COLUMNS if c != "eq_id"]


def _spelling(c: str) -> Column:
    """What module ids that differ only in outer blanks or in case have in common."""
    return F.translate(trim_controls(c), UPPER, LOWER)


def unlinked_tests(assembly: DataFrame, tests: DataFrame, plants: list[str]) -> DataFrame:
    """Tagged tests whose exact module id no plant knows, with reason and suggestion."""
    known = (assembly.where(F.col("area").isin(*plants) & F.col("sid").isNotNull())
                     .groupBy("sid").agg(F.count("*").alias("runs")))
    lost = tests.join(known, tests["moduleid"] == known["sid"], "left_anti") \
                .select("id", "moduleid", "testtime", "wo", _spelling("moduleid").alias("spelling"))
    # The smallest (-runs, sid) is the id on most rows, ties to the smallest id.
    usual = (known.groupBy(_spelling("sid").alias("known_spelling"))
                  .agg(F.min(F.struct(-F.col("runs"), F.col("sid"))).alias("best"))
                  .where(F.col("known_spelling") != "")
                  .select("known_spelling", F.col("best.sid").alias("suggested_sid")))
    reason = (F.when(F.coalesce("spelling", F.lit("")) == "", "no module")
               .when(F.col("suggested_sid").isNotNull(), "misspelt").otherwise("not assembled"))
    return lost.join(usual, lost["spelling"] == usual["known_spelling"], "left").select(
        "id", "moduleid", "testtime", "wo", reason.alias("reason"), "suggested_sid")


def reject_load_counts(assembly: DataFrame) -> DataFrame:
    """Rows read, good and bad, faults per counter and rejects due, by load day and plant."""
    rows = parse_counters(assembly, COUNTERS, bits=None)
    uv, saveoc = [F.col(c + "_value") for c in COUNTERS]
    good = F.col("reason").isNull()
    return rows.groupBy(F.to_date("parse_time").alias("load_day"), "area").agg(
        F.count("*").alias("rows_read"), F.count(F.when(good, 1)).alias("rows_good"),
        F.count("reason").alias("rows_bad"),
        F.count(F.when(uv.isNull(), 1)).alias("bad_uv_mtf_check2"),
        F.count(F.when(saveoc.isNull(), 1)).alias("bad_saveoc"),
        (F.count(F.when(good & (uv > 0), 1)) + F.count(F.when(good & (saveoc > 0), 1)))
        .alias("rejects_due"))


def stale_values(mirror: DataFrame, extract: DataFrame) -> DataFrame:
    """Values of the newest extract rows that the mirror lacks or has otherwise.

    Both hold cleaned text.  A key without a mirror row gives one row naming ``eq_id``.
    """
    newest = latest_with_ties(extract, ["eq_id"], "updated_at")
    stored = mirror.select(F.col("eq_id").alias("mirror_key"),
                           *[F.col(c).alias(f"mirror_{c}") for c in AUDITED_COLUMNS])
    pairs = newest.join(stored, newest["eq_id"] == stored["mirror_key"], "left")

    def entry(name: str, source: Column, mirrored: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), source.alias("source_value"),
                        mirrored.alias("mirror_value"))

    missing = F.array(entry("eq_id", F.col("eq_id"), F.lit(None).cast("string")))
    compared = F.array(*[entry(c, F.col(c), F.col(f"mirror_{c}")) for c in AUDITED_COLUMNS])
    differing = F.filter(compared, lambda e: ~e["source_value"].eqNullSafe(e["mirror_value"]))
    return pairs.select("eq_id", F.inline(
        F.when(F.col("mirror_key").isNull(), missing).otherwise(differing))).distinct()


# -- jobs over a data folder ---------------------------------------------------

def unlinked_tests_job(spark: SparkSession, data_dir: str, start: str = DEFAULT_WINDOW[0],
                       end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    """Valid tests in a window that the all-plant link drops."""
    t = Tables(spark, data_dir)
    return unlinked_tests(t.assembly, tagged_tests(t.test_logs(), start, end), PLANTS)


def reject_load_audit_job(spark: SparkSession, data_dir: str,
                          workspace: str | None = None) -> DataFrame:
    """Quarantine malformed rows and store the counts of every load; returns the counts."""
    ws = workspace or new_workspace(spark, "load-audit")
    assembly = Tables(spark, data_dir).assembly
    _, bad = split_counters(assembly)
    bad.write.mode("overwrite").parquet(f"{ws}/quarantine")
    counts = reject_load_counts(assembly)
    counts.write.mode("overwrite").parquet(f"{ws}/load_counts")
    return spark.read.schema(counts.schema).parquet(f"{ws}/load_counts")


def mirror_audit_job(spark: SparkSession, data_dir: str, as_of: str = FIRST_LOAD,
                     workspace: str | None = None) -> DataFrame:
    """Check the text mirror against the change extract, without changing it.

    The mirror is the one that ``spark.replicate.target`` names.  Where that is unset, the
    equipment table is mirrored into a folder of this run first.
    """
    stored = target_from_settings(spark, "")
    mirror = read_keyed(spark, stored) if stored else replicate_full_job(spark, data_dir, as_of, workspace)
    extract = Tables(spark, data_dir)("equipment_delta").select(*EQUIPMENT_COLUMNS)
    return stale_values(mirror, to_clean_text(extract))


# -- reference SQL (DuckDB) ----------------------------------------------------

_PLANT_LIST = ", ".join(f"'{p}'" for p in PLANTS)

UNLINKED_TESTS_SQL = f"""
WITH known AS (SELECT sid, count(*) AS n, translate(trim(sid, {TRIM_SET}), '{UPPER}', '{LOWER}') AS k
               FROM assembly_runs WHERE area IN ({_PLANT_LIST}) AND sid IS NOT NULL GROUP BY sid),
t AS (SELECT id, moduleid, testtime, wo, translate(trim(moduleid, {TRIM_SET}), '{UPPER}', '{LOWER}') AS k
      FROM ({tagged_tests_cte(*DEFAULT_WINDOW)})
      WHERE moduleid IS NULL OR moduleid NOT IN (SELECT sid FROM known)),
s AS (SELECT *, (SELECT sid FROM known WHERE known.k = t.k AND t.k <> ''
                 ORDER BY n DESC, sid LIMIT 1) AS suggested_sid FROM t)
SELECT id, moduleid, testtime, wo, CASE WHEN k IS NULL OR k = '' THEN 'no module'
       WHEN suggested_sid IS NOT NULL THEN 'misspelt' ELSE 'not assembled' END AS reason, suggested_sid
FROM s"""

REJECT_LOAD_AUDIT_SQL = f"""
WITH c AS (SELECT CAST(parse_time AS DATE) AS load_day, area,
                  {counter_sign('uv_mtf_check2_fail_cnt')} AS u, {counter_sign('saveoc_fail_cnt')} AS s
           FROM assembly_runs)
SELECT load_day, area, count(*) AS rows_read,
       count(*) FILTER (WHERE u IS NOT NULL AND s IS NOT NULL) AS rows_good,
       count(*) FILTER (WHERE u IS NULL OR s IS NULL) AS rows_bad,
       count(*) FILTER (WHERE u IS NULL) AS bad_uv_mtf_check2,
       count(*) FILTER (WHERE s IS NULL) AS bad_saveoc,
       count(*) FILTER (WHERE u > 0 AND s IS NOT NULL)
         + count(*) FILTER (WHERE s > 0 AND u IS NOT NULL) AS rejects_due
FROM c GROUP BY load_day, area"""

_PAIRS = " UNION ALL ".join(
    f"SELECT x.eq_id, '{c}' AS column_name, x.{c} AS source_value, m.{c} AS mirror_value "
    f"FROM x JOIN m USING (eq_id) WHERE x.{c} <> m.{c}" for c in AUDITED_COLUMNS)

MIRROR_AUDIT_SQL = f"""
WITH m AS ({equipment_text_sql('equipment', cleaned=True, columns=EQUIPMENT_COLUMNS)}),
x AS (SELECT * FROM ({equipment_text_sql('equipment_delta', cleaned=True, columns=EQUIPMENT_COLUMNS)})
      QUALIFY rank() OVER (PARTITION BY eq_id ORDER BY updated_at DESC) = 1)
SELECT DISTINCT * FROM ({_PAIRS} UNION ALL
  SELECT eq_id, 'eq_id', eq_id, NULL FROM x WHERE eq_id NOT IN (SELECT eq_id FROM m))"""
