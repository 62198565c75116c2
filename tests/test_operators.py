"""Ranking operators against Python brute force on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from modtrace.operators import latest_per_key, latest_with_ties
from modtrace.operators.relational import distinct_rows

KEYS = st.sampled_from(["HOT", "HOT", "HOT", "a", "b", None])
TIMES = st.sampled_from([None, "2024-01-01", "2024-01-02", "2024-01-03"])
TAGS = st.sampled_from([None, "x", "y"])
ROWS = st.lists(st.tuples(KEYS, TIMES, TAGS, st.sampled_from([0, 1])), min_size=1,
                max_size=30)
SCHEMA = "k string, t string, tag string, ok int"


def _rank(v):
    # NULL lowest, then natural order
    return (v is not None, v if v is not None else "")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_per_key_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["t", "tag"]).collect()), key=str)
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        cand = (_rank(r[1]), _rank(r[2]), r[3])
        if r[0] not in best or cand > best[r[0]][0]:
            best[r[0]] = (cand, r)
    assert got == sorted((v[1] for v in best.values()), key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_with_ties_brute_force(spark, rows):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, latest_with_ties(df, ["k"], "t", F.col("ok") == 1).collect()),
                 key=str)
    top = {}
    for k, t, _, ok in rows:
        if ok == 1 and t is not None and k is not None:
            top[k] = max(top.get(k, t), t)
    want = sorted({r for r in rows if r[0] in top and r[1] == top[r[0]]}, key=str)
    assert got == want


def test_build_session_applies_settings(spark):
    from modtrace.session import build_session
    s = build_session()
    assert s.conf.get("spark.sql.adaptive.enabled") == "true"
    assert s.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_distinct_rows_takes_more_tasks_for_more_rows(spark):
    rows = [(i % 90 or None, None if i % 3 else "x") for i in range(180)]
    table = spark.createDataFrame(rows, "a int, b string").coalesce(1)
    found = distinct_rows(table, rows_per_task=20)
    assert found.rdd.getNumPartitions() == 10
    assert sorted(map(str, found.collect())) == sorted(map(str, table.distinct().collect()))
