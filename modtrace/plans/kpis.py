"""Quality indicators built on the report and the reject export.

* Defect rate by line: for each plant, production line and test day, the
  number of modules whose latest valid test falls in the report window,
  how many of them are defective (status '1'), and the share.
* Rejects by machine: for each assembly machine, load day and failure
  label, the number of reject rows.

Both are grouped aggregations with map-side partial aggregation; the
distinct module counts group by (line, day, module) first, which spreads a
hot module over the shuffle instead of collecting its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import production_lookback
from ..sources.tables import Tables
from .defects import CLASSIFY_MODULES_SQL, DEFAULT_AS_OF, classify, report_linked
from .link import DEFAULT_PLANT
from .rejects import EXPORT_REJECTS_BACKFILL_SQL, export_rejects_span


def defect_rate_by_line(classified: DataFrame) -> DataFrame:
    """Modules, defective modules and defect rate per plant, line and test day."""
    per_module = (classified.withColumn("test_day", F.substring("testtime", 1, 10))
                  .groupBy("area", "cob", "test_day", "sid")
                  .agg(F.max(F.col("status") == "1").alias("defective")))
    return (per_module.groupBy("area", "cob", "test_day")
            .agg(F.count("*").alias("modules"),
                 F.count(F.when(F.col("defective"), 1)).alias("defective_modules"))
            .withColumn("defect_rate",
                        F.col("defective_modules").cast("double") / F.col("modules")))


def rejects_by_machine(rejects: DataFrame) -> DataFrame:
    """Reject rows per machine, load day and failure label."""
    return rejects.groupBy("eqid", "load_day", "ngtype").agg(F.count("*").alias("rejects"))


def defect_rate_by_line_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Defect rate per line and test day over one report window."""
    t = Tables(spark, data_dir)
    lo, _ = production_lookback(as_of)
    classified = classify(report_linked(t, [plant], as_of, after=lo), t.lookups(), [plant],
                          as_of)
    return defect_rate_by_line(classified)


def rejects_by_machine_job(spark: SparkSession, data_dir: str, first_day: str = "2024-03-01",
                           last_day: str = "2024-06-10") -> DataFrame:
    """Reject counts per machine, load day and label over a span of load days."""
    rejects, _ = export_rejects_span(Tables(spark, data_dir).assembly, first_day, last_day)
    return rejects_by_machine(rejects)


# -- reference SQL (DuckDB) ----------------------------------------------------

DEFECT_RATE_BY_LINE_SQL = (
    f"WITH C AS ({CLASSIFY_MODULES_SQL}), "
    "M AS (SELECT area, cob, substr(testtime, 1, 10) AS test_day, sid, "
    "bool_or(status = '1') AS defective FROM C GROUP BY area, cob, test_day, sid) "
    "SELECT area, cob, test_day, count(*) AS modules, "
    "count(*) FILTER (WHERE defective) AS defective_modules, "
    "CAST(count(*) FILTER (WHERE defective) AS DOUBLE) / count(*) AS defect_rate "
    "FROM M GROUP BY area, cob, test_day")

REJECTS_BY_MACHINE_SQL = (
    f"SELECT eqid, load_day, ngtype, count(*) AS rejects FROM ({EXPORT_REJECTS_BACKFILL_SQL}) "
    "GROUP BY eqid, load_day, ngtype")
