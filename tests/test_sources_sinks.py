"""Source readers, JDBC statement building, keyed merge laws and file round trips."""

from __future__ import annotations

import os

import pytest

from modtrace.session import new_workspace
from modtrace.sinks.jdbc import merge_statement, quote
from modtrace.sinks.keyed import merge_rows, upsert_table
from modtrace.sources.external import (SourceSpec, jdbc_options, jdbc_query,
                                       read_csv_strict, read_source)


def test_jdbc_derived_table_and_parallel_options():
    spec = SourceSpec(table="equipment", columns=["eq_id", "eq_code"],
                      condition="workshop_code = 'WS03'", format="jdbc",
                      options={"url": "jdbc:example://db"}, split_column="eq_id",
                      lower_bound=1, upper_bound=1000, num_partitions=8)
    assert jdbc_query(spec) == \
        "(SELECT eq_id, eq_code FROM equipment WHERE workshop_code = 'WS03') src"
    opts = jdbc_options(spec)
    assert opts["partitionColumn"] == "eq_id" and opts["numPartitions"] == "8"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "1000"
    full = spec.with_condition("workshop_code = 'WS03'", is_all=True)
    assert jdbc_query(full) == "(SELECT eq_id, eq_code FROM equipment) src"
    with pytest.raises(ValueError):
        jdbc_options(SourceSpec(table="t", format="jdbc", split_column="id", num_partitions=4))


def test_merge_statement_keeps_name_case():
    sql = merge_statement("MIRROR", "MIRROR_STAGING", ["EQ_ID"], ["EQ_ID", "eq_Name"])
    assert 'ON (t."EQ_ID" = s."EQ_ID")' in sql
    assert 'UPDATE SET "eq_Name" = s."eq_Name"' in sql
    assert 'INSERT ("EQ_ID", "eq_Name") VALUES (s."EQ_ID", s."eq_Name")' in sql
    assert quote('a"b') == '"a""b"'


def test_read_source_applies_condition_and_projection(spark, medium):
    spec = SourceSpec(table="equipment", columns=["eq_id", "workshop_code"],
                      condition="workshop_code = 'WS03'",
                      path=os.path.join(medium, "equipment.parquet"))
    rows = read_source(spark, spec).collect()
    assert rows and all(r["workshop_code"] == "WS03" for r in rows)
    everything = read_source(spark, spec.with_condition(spec.condition, is_all=True)).count()
    assert everything > len(rows)


def test_merge_laws(spark):
    target = spark.createDataFrame([(1, "a", "p"), (2, "b", "q")], "k int, v string, w string")
    updates = spark.createDataFrame([(2, "x"), (3, "c"), (3, "c"), (None, "n")],
                                    "k int, v string")
    once = merge_rows(target, updates, ["k"])
    twice = merge_rows(once, updates, ["k"])
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted([(1, "a", "p"), (2, "x", "q"), (3, "c", None), (None, "n", None)],
                          key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == rows
    assert sorted(map(tuple, merge_rows(target.repartition(3), updates.repartition(2), ["k"])
                      .collect()), key=str) == rows


def test_null_update_overwrites_and_new_columns_widen(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    updates = spark.createDataFrame([(1, None, 5)], "k int, v string, extra int")
    assert [tuple(r) for r in merge_rows(target, updates, ["k"]).collect()] == [(1, None, 5)]


def test_upsert_table_round_trip_and_rerun(spark):
    ws = new_workspace(spark, "upsert-test")
    path = f"{ws}/t"
    rows = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2")], "k int, v string, day string")
    upsert_table(spark, path, rows, ["k"], partition_by=["day"])
    updates = spark.createDataFrame([(2, "x", "d2"), (3, "o'x", "d3")],
                                    "k int, v string, day string")
    upsert_table(spark, path, updates, ["k"], partition_by=["day"])
    upsert_table(spark, path, updates, ["k"], partition_by=["day"])
    got = sorted((r["k"], r["v"], r["day"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a", "d1"), (2, "x", "d2"), (3, "o'x", "d3")]


def test_csv_strict_fails_on_malformed_rows(spark):
    ws = new_workspace(spark, "csv-test")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    good.write.option("header", "true").csv(f"{ws}/good")
    df = read_csv_strict(spark, f"{ws}/good")
    assert dict(df.dtypes) == {"n": "int", "s": "string"}
    assert sorted(map(tuple, df.collect())) == [(1, "a"), (2, "b")]
    # a made-up corrupt export: one row with an extra field
    spark.createDataFrame([("n,s",), ("1,a",), ("2,b,extra",)], "value string") \
        .coalesce(1).write.text(f"{ws}/bad")
    with pytest.raises(Exception):
        read_csv_strict(spark, f"{ws}/bad").collect()


def test_replication_settings_come_from_the_session(spark, small):
    from modtrace.plans import replicate
    spark.conf.set("spark.replicate.columns", "eq_id,eq_name")
    try:
        df = replicate.replicate_full_job(spark, small)
    finally:
        spark.conf.unset("spark.replicate.columns")
    assert df.columns == ["eq_id", "eq_name", "from_mysql_time"]
    assert df.count() == spark.read.parquet(f"{small}/equipment.parquet").count()


def test_tables_as_sql_views(spark, small):
    from modtrace.sources.tables import register_views
    register_views(spark, small, ["work_orders", "workshops"])
    n = spark.sql("SELECT count(*) FROM work_orders w LEFT JOIN workshops s "
                  "ON s.workshop_code = w.sales_order").collect()[0][0]
    assert n >= spark.read.parquet(f"{small}/work_orders.parquet").count()


def test_jdbc_source_from_session_settings(spark):
    from modtrace.plans import replicate
    conf = {"format": "jdbc", "url": "jdbc:example://db/plant", "user": "reader",
            "splitColumn": "eq_id", "lowerBound": "1", "upperBound": "90000",
            "numPartitions": "16", "isAll": "0", "condition": "active = 1"}
    for k, v in conf.items():
        spark.conf.set(f"spark.replicate.{k}", v)
    try:
        spec, key = replicate.spec_from_settings(spark, None)
    finally:
        for k in conf:
            spark.conf.unset(f"spark.replicate.{k}")
    opts = jdbc_options(spec)
    assert key == "eq_id" and spec.path is None
    assert opts["url"] == "jdbc:example://db/plant" and opts["user"] == "reader"
    assert opts["numPartitions"] == "16" and opts["partitionColumn"] == "eq_id"
    assert opts["dbtable"].endswith("FROM equipment WHERE active = 1) src")


def test_counter_readers_quarantine_malformed_rows(spark, small):
    from modtrace.plans import rejects
    ws = new_workspace(spark, "counter-quarantine")
    good = rejects.clean_integers_job(spark, small, workspace=ws)
    bad = spark.read.parquet(f"{ws}/counter_quarantine")
    total = spark.read.parquet(f"{small}/assembly_runs.parquet").count()
    assert good.count() + bad.count() == total
    assert bad.where("reason IS NULL").count() == 0


def test_failed_upsert_leaves_the_table_unchanged(spark):
    from pyspark.sql import functions as F

    from modtrace.sinks.keyed import read_keyed
    ws = new_workspace(spark, "upsert-fail")
    path = f"{ws}/t"
    upsert_table(spark, path, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"),
                 ["k"])
    before = sorted(map(tuple, read_keyed(spark, path).collect()))
    # made-up failure: evaluating one update row raises
    bad = spark.createDataFrame([(2, "x"), (3, "y")], "k int, v string").withColumn(
        "v", F.when(F.col("k") == 3, F.raise_error(F.lit("made-up failure")).cast("string"))
               .otherwise(F.col("v")))
    with pytest.raises(Exception, match="made-up failure"):
        upsert_table(spark, path, bad, ["k"])
    assert sorted(map(tuple, read_keyed(spark, path).collect())) == before
    upsert_table(spark, path, spark.createDataFrame([(2, "x")], "k int, v string"), ["k"])
    assert sorted(map(tuple, read_keyed(spark, path).collect())) == [(1, "a"), (2, "x")]


def test_latest_update_with_map_columns(spark):
    from modtrace.sinks.keyed import latest_update
    rows = [("HOT", 1, {"a": 1.5}), ("HOT", 3, {"b": 2.25}), ("HOT", 2, None),
            ("k", 1, {"z": -1.0}), ("k", 1, {"z": -1.0})]
    df = spark.createDataFrame(rows, "k string, t int, m map<string,double>")
    got = sorted((r["k"], r["t"], r["m"]) for r in latest_update(df, ["k"], ["t"]).collect())
    assert got == [("HOT", 3, {"b": 2.25}), ("k", 1, {"z": -1.0})]
    assert dict(latest_update(df, ["k"], ["t"]).dtypes)["m"] == "map<string,double>"
