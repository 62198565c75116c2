"""Stored tables over several runs: widening, empty results, bad days, failed reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from modtrace.plans import incremental, link, rejects, replicate
from modtrace.session import new_workspace
from modtrace.sinks.files import overwrite_partition
from modtrace.sinks.keyed import read_keyed, upsert_table
from modtrace.sources.tables import Tables

from .conftest import explain_text


def test_widened_columns_survive_later_upserts_without_them(spark):
    path = f"{new_workspace(spark, 'widen')}/t"
    upsert_table(spark, path, spark.createDataFrame([(i, "a") for i in range(40)], "id long, v string"), ["id"])
    upsert_table(spark, path, spark.createDataFrame([(3, "b", "new")], "id long, v string, extra string"), ["id"])
    upsert_table(spark, path, spark.createDataFrame([(3, "c"), (50, "d")], "id long, v string"), ["id"])
    rows = {r["id"]: (r["v"], r["extra"]) for r in read_keyed(spark, path).collect()}
    assert len(rows) == 41
    assert rows[3] == ("c", "new") and rows[50] == ("d", None) and rows[4] == ("a", None)


def test_added_columns_are_complete_on_the_smallest_tables(spark, small):
    assert len(replicate.upsert_add_columns_job(spark, small).columns) == 13


def test_empty_results_read_as_empty(spark, small):
    assert replicate.replicate_conditional_job(spark, small, condition="eq_id < 0").count() == 0
    assert link.link_all_sites_job(spark, small, "1999-01-01 00:00:00", "1999-01-02 00:00:00").count() == 0
    assert rejects.export_rejects_backfill_job(spark, small, "1999-01-01", "1999-01-02").count() == 0


def test_long_windows_and_tests_without_a_valid_day(spark):
    path = f"{new_workspace(spark, 'days')}/t"
    days = [(d,) for d in incremental.days_between("2020-01-01 00:00:00", "2024-02-09 00:00:00")]
    assert len(days) > 1490

    def store(rows):
        df = spark.createDataFrame(rows, "id string, testtime string")
        upsert_table(spark, path, df.withColumn("test_day", incremental.test_day("testtime")), ["id"],
                     partition_by=["test_day"], partitions=[(None,), *days])

    # 'null' stands for the text that a broken tester writes; it is made up for the test
    store([("a", "2020-01-05 01:00:00"), ("b", "null")])
    store([("c", "null"), ("d", "2023-12-31 23:00:00")])
    assert sorted(r["id"] for r in read_keyed(spark, path).collect()) == ["a", "b", "c", "d"]


def test_nightly_report_reads_only_recent_day_partitions(spark, small):
    ws = new_workspace(spark, "prune")
    tables = Tables(spark, small)
    incremental.link_increment(spark, tables, "NorthPlant", "2024-04-10 00:00:00", f"{ws}/linked",
                               incremental.CursorStore(spark, f"{ws}/cursors"), "2024-04-01 00:00:00")
    every = incremental.read_linked(spark, f"{ws}/linked")
    recent = incremental.read_linked(spark, f"{ws}/linked", since="2024-04-06 08:00:00")
    scan = next(x for x in explain_text(recent, "formatted").splitlines() if "PartitionFilters" in x)
    assert "test_day" in scan
    assert 0 < recent.where("testtime > '2024-04-06 08:00:00'").count() \
        == every.where("testtime > '2024-04-06 08:00:00'").count() < every.count()


def test_failed_rerun_keeps_the_stored_day(spark):
    path = f"{new_workspace(spark, 'rerun')}/t"
    rows = spark.range(5)
    overwrite_partition(rows, path, "day", "2024-04-01")
    overwrite_partition(rows, path, "day", "2024-04-02")
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        overwrite_partition(broken, path, "day", "2024-04-01")
    assert spark.read.parquet(path).groupBy("day").count().count() == 2
    assert spark.read.parquet(path).count() == 10
    overwrite_partition(rows.where("id < 0"), path, "day", "2024-04-01")
    assert spark.read.parquet(path).count() == 5


def test_quarantine_counts_add_up(spark, small):
    counts = Observation("counters")
    bad = rejects.counter_quarantine_job(spark, small, counts).collect()
    seen = counts.get
    assert sum(seen.values()) == Tables(spark, small).assembly.count()
    assert len(bad) in seen.values()


def test_one_plant_link_splits_its_hot_module(spark, small):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = Tables(spark, small)
        tests = link.tagged_tests(t.test_logs(), None, None)
        hot = tests.where("moduleid = 'GS0000000001'").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(100))))
        tests = tests.union(hot.drop("n")).repartition(8)
        linked = link.link(t.assembly, tests, ["NorthPlant"], narrow=False)
        linked.collect()
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
