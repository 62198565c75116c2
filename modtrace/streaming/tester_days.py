"""Live counts of tests and failures per tester and production day.

Both test logs are streamed into one grouped count that Spark keeps in its state, and
each batch upserts the totals it changed.  Totals replace totals, so a replayed batch
changes nothing.  There is no watermark: a test counts however late it arrives, and the
state holds one row per tester and day, not per test.

Valid tests whose time is no real date and time go to a table of their own, by a second
stream that keeps no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators.relational import union_tagged
from ..plans.sqlparts import clean
from ..session import new_workspace
from ..sinks.keyed import read_keyed, upsert_table
from .jobs import FILES_PER_BATCH, run_streams
from .sources import stream_table

TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_START = "08:00:00"
KEY = ["production_day", "stage", "equipmentnumber"]
COUNT_COLS = KEY + ["tests", "fails", "fail_share", "last_testtime"]


def is_real_time(c: str) -> Column:
    """True for text that is an existing date and time as ``yyyy-MM-dd HH:mm:ss``."""
    return F.coalesce(F.col(c).rlike(TIME_SHAPE) & F.col(c).try_cast("timestamp_ntz").isNotNull(),
                      F.lit(False))


def production_day(c: str) -> Column:
    """The date on which the production day of a valid time starts."""
    day = F.substring(c, 1, 10).try_cast("date")
    return F.when(F.substring(c, 12, 8) < DAY_START, F.date_sub(day, 1)).otherwise(day)


def tester_days(tests: DataFrame) -> DataFrame:
    """Tests, failures and latest time per production day, stage and tester."""
    counts = tests.where(is_real_time("testtime")).groupBy(
        production_day("testtime").alias("production_day"), "stage", "equipmentnumber").agg(
        F.count("*").alias("tests"), F.count(F.when(clean_text("result") == "NG", 1)).alias("fails"),
        F.max("testtime").alias("last_testtime"))
    return counts.withColumn("fail_share", F.col("fails") / F.col("tests")).select(*COUNT_COLS)


def valid_tests(logs: dict[str, DataFrame]) -> DataFrame:
    """Valid tests of all logs with their stage and tagged ids."""
    return union_tagged({stage: log.where(F.col("is_valid") == 1).select(
        "id", F.lit(stage).alias("stage"), "equipmentnumber", "testtime", "result")
        for stage, log in logs.items()})


def run_tester_days(spark: SparkSession, folder: str, workspace: str,
                    processing_time: str | None = None,
                    files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Bring ``<workspace>/tester_days`` and ``<workspace>/set_aside`` up to date."""
    def tests() -> DataFrame:
        return valid_tests({stage: stream_table(spark, folder, name, files_per_batch)
                            for stage, name in (("FP", "fp_tests"), ("MOD", "mod_tests"))})

    def store(batch: DataFrame, batch_id: int) -> None:
        upsert_table(spark, f"{workspace}/tester_days", batch, KEY,
                     partition_by=["production_day"], unique_keys=True)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{workspace}/set_aside/batch={batch_id}")

    malformed = tests().where(~is_real_time("testtime"))
    counts = tester_days(tests()).writeStream.outputMode("update")
    run_streams({f"{workspace}/checkpoints/tester_days": counts.foreachBatch(store),
                 f"{workspace}/checkpoints/set_aside": malformed.writeStream.foreachBatch(set_aside)},
                processing_time)


def tester_day_stream_job(spark: SparkSession, data_dir: str,
                          workspace: str | None = None) -> DataFrame:
    """Count everything that has arrived and return the table."""
    ws = workspace or new_workspace(spark, "tester-days")
    run_tester_days(spark, data_dir, ws)
    return read_keyed(spark, f"{ws}/tester_days").select(*COUNT_COLS)


# -- reference SQL (DuckDB) ----------------------------------------------------

_TESTS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, equipmentnumber, testtime, {clean('result')} AS result, "
    f"try_strptime(testtime, '%Y-%m-%d %H:%M:%S') AS t FROM {table} WHERE is_valid = 1 "
    "AND regexp_full_match(testtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
    for stage, table in (("FP", "fp_tests"), ("MOD", "mod_tests")))

TESTER_DAY_STREAM_SQL = f"""
SELECT CAST(t - INTERVAL 8 HOUR AS DATE) AS production_day, stage, equipmentnumber, count(*) AS tests,
       count(*) FILTER (WHERE result = 'NG') AS fails,
       count(*) FILTER (WHERE result = 'NG') / count(*) AS fail_share, max(testtime) AS last_testtime
FROM ({_TESTS}) WHERE t IS NOT NULL GROUP BY ALL"""
