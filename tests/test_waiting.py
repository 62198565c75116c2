"""The link with a waiting list: against reference SQL, and with stops between its steps."""

from __future__ import annotations

import shutil

import pytest

from modtrace.plans.attempt_index import latest_of_tested
from modtrace.plans.link import DEFAULT_PLANT
from modtrace.plans.waiting import (FIRST_CURSOR, LINK_WAITING_SQL, WEEKLY_RUNS, link_waiting_job, link_with_waiting,
                                    waiting_sql)
from modtrace.session import new_workspace
from modtrace.sources.tables import Tables
from tests.conftest import assert_same_bag

RUNS = ["2024-03-20 12:00:00", "2024-04-10 12:00:00", "2024-06-14 12:00:00"]


def test_matches_reference(spark, medium):
    assert WEEKLY_RUNS[0] == "2024-03-08 12:00:00" and WEEKLY_RUNS[-1] == "2024-06-14 12:00:00"
    assert assert_same_bag(link_waiting_job(spark, medium), LINK_WAITING_SQL, medium) > 0


@pytest.mark.parametrize("step", ["attempts", "outcome", "linked"])
def test_stopped_run_loses_and_repeats_nothing(spark, small, step):
    ws, tables = new_workspace(spark, "stopped"), Tables(spark, small)

    def stop(done):
        if done == step:
            raise RuntimeError("stopped")

    link_with_waiting(spark, tables, DEFAULT_PLANT, RUNS[0], ws)
    with pytest.raises(RuntimeError):
        link_with_waiting(spark, tables, DEFAULT_PLANT, RUNS[1], ws, after=stop)
    got = link_waiting_job(spark, small, runs=[RUNS[1], RUNS[2], RUNS[2]], workspace=ws)
    assert assert_same_bag(got, waiting_sql(DEFAULT_PLANT, FIRST_CURSOR, RUNS), small) > 0


def test_a_run_reads_assembly_rows_only_to_index_them(spark, small, tmp_path):
    for name in ("assembly_runs", "fp_tests", "mod_tests"):
        shutil.copy(f"{small}/{name}.parquet", tmp_path)
    ws, assembly = new_workspace(spark, "once"), tmp_path / "assembly_runs.parquet"

    def put_away(done):
        if done == "attempts":
            assembly.rename(tmp_path / "away")

    for run in RUNS:
        link_with_waiting(spark, Tables(spark, str(tmp_path)), DEFAULT_PLANT, run, ws, after=put_away)
        (tmp_path / "away").rename(assembly)
    got = link_waiting_job(spark, small, runs=RUNS[-1:], workspace=ws)
    assert assert_same_bag(got, waiting_sql(DEFAULT_PLANT, FIRST_CURSOR, RUNS), small) > 0


def test_a_run_keeps_and_reads_only_attempts_it_needs(spark, small):
    ws, tables = new_workspace(spark, "narrow"), Tables(spark, small)
    link_with_waiting(spark, tables, DEFAULT_PLANT, RUNS[0], ws)
    stored = spark.read.parquet(f"{ws}/attempts/attempts/size=0")
    assert {r["area"] for r in stored.select("area").distinct().collect()} == {DEFAULT_PLANT}
    sid = stored.first()["sid"]
    tests = spark.createDataFrame([(sid,), ("unknown",), (None,)], "moduleid string")
    latest = latest_of_tested(spark, tests, f"{ws}/attempts", [DEFAULT_PLANT])
    assert [r["sid"] for r in latest.collect()] == [sid]
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")
