"""Incremental link: reference SQL, cursor laws, restart and rewind."""

from __future__ import annotations

from pathlib import Path

import pytest

from modtrace.plans import incremental as inc
from modtrace.plans import stored
from modtrace.session import new_workspace
from modtrace.sources.tables import Tables
from tests.conftest import assert_same_bag

CASES = [
    ("link_incremental", inc.link_incremental_job, inc.LINK_INCREMENTAL_SQL),
    ("link_restart", inc.link_restart_job, inc.LINK_RESTART_SQL),
    ("link_rewind", inc.link_rewind_job, inc.LINK_REWIND_SQL),
    ("link_late_overlap", inc.link_late_overlap_job, inc.LINK_LATE_OVERLAP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, small, name, job, sql):
    assert assert_same_bag(job(spark, small), sql, small) > 0


def test_cursor_laws(spark, small):
    ws = new_workspace(spark, "cursor-laws")
    tables = Tables(spark, small)
    cursors = inc.CursorStore(spark, f"{ws}/cursors")
    linked = f"{ws}/linked"
    run = "2024-04-08 06:00:00"
    # a failing step between write and cursor leaves the cursor alone
    with pytest.raises(inc.Interrupted):
        def boom():
            raise inc.Interrupted("made-up failure for the test")
        inc.link_increment(spark, tables, "NorthPlant", run, linked, cursors,
                           "2024-04-01 00:00:00", after_write=boom)
    assert cursors.current("NorthPlant") is None
    first = inc.read_linked(spark, linked).collect()
    # the retry replays the window: same rows, one per id, cursor advanced
    window = inc.link_increment(spark, tables, "NorthPlant", run, linked, cursors,
                                "2024-04-01 00:00:00")
    assert window == ("2024-04-01 00:00:00", "2024-04-07 06:00:00")
    again = inc.read_linked(spark, linked).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert cursors.current("NorthPlant") == "2024-04-07 06:00:00"
    # an empty window writes nothing and keeps the cursor
    assert inc.link_increment(spark, tables, "NorthPlant", run, linked, cursors,
                              "2024-04-01 00:00:00") is None
    assert cursors.history().count() == 1
    cursors.rewind("NorthPlant", "2024-04-03 00:00:00")
    assert cursors.current("NorthPlant") == "2024-04-03 00:00:00"
    assert [r["action"] for r in cursors.history().orderBy("seq").collect()] == [
        "advance", "rewind"]


def test_split_runs_equal_one_run(spark, small):
    many = inc.link_incremental_job(spark, small)
    one = inc.link_incremental_job(spark, small, runs=("2024-04-22 06:00:00",))
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, one.collect()))


def test_defects_stored_one_row_per_key_and_rerun_stable(spark, medium):
    ws = new_workspace(spark, "stored")
    first = stored.defect_report_stored_job(spark, medium, workspace=ws)
    rows = first.collect()
    keys = [(r["sid"], r["area"], r["cob"]) for r in rows]
    assert len(keys) == len(set(keys)) > 0
    again = stored.defect_report_stored_job(spark, medium, workspace=ws).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_defect_history_equals_runs_one_by_one(spark, small):
    runs = stored.daily_times("2024-05-10", "2024-05-16")
    one_pass = stored.defect_history_job(spark, small, runs=runs)
    ws = new_workspace(spark, "history-loop")
    stored.defect_history_by_runs(spark, small, "NorthPlant", runs, f"{ws}/defects")
    loop = stored.read_defects(spark, f"{ws}/defects")
    a, b = one_pass.collect(), loop.collect()
    assert len(a) == len(b) > 0
    keys = lambda rows: sorted((r["sid"], r["area"], r["cob"]) for r in rows)
    assert keys(a) == keys(b)
    by_key = {(r["sid"], r["area"], r["cob"]): r for r in b}
    for r in a:  # same row, or an equally latest tie from the same run
        other = by_key[(r["sid"], r["area"], r["cob"])]
        assert r == other or r["testtime"] == other["testtime"]


def test_report_by_run_equals_single_runs(spark, small):
    from modtrace.plans import defects
    runs = stored.daily_times("2024-05-12", "2024-05-15")
    tables = Tables(spark, small)
    by_run = defects.defect_rows_by_run(tables, "NorthPlant", runs, tables.lookups())
    for as_of in runs:
        single = defects.defect_report_job(spark, small, as_of=as_of)
        part = by_run.where(by_run["run"] == as_of).drop("run")
        assert sorted(map(tuple, part.collect())) == sorted(map(tuple, single.collect()))


def _files(folder):
    return {f for f in Path(folder).rglob("*.parquet") if "/_" not in str(f)}


def test_attempt_index_folded_in_batches_equals_whole_history(spark, small):
    from pyspark.sql import functions as F

    from modtrace.plans import attempt_index, link
    ws = new_workspace(spark, "index")
    assembly = Tables(spark, small).assembly
    # rows become visible in three slices, the ones loaded last first
    late = F.col("parse_time") >= F.expr("TIMESTAMP_NTZ '2024-05-10 00:00:00'")
    early = F.col("parse_time") < F.expr("TIMESTAMP_NTZ '2024-04-01 00:00:00'")
    for part in (late, ~late & ~early, early):
        assembly.where(part).write.mode("append").parquet(f"{ws}/assembly")
        before = _files(f"{ws}/index/attempts")
        seen = spark.read.parquet(f"{ws}/assembly")
        assert attempt_index.refresh_attempt_index(spark, seen, f"{ws}/index") > 0
        assert before < _files(f"{ws}/index/attempts")  # stored files stay
    got = attempt_index.indexed_latest(spark, f"{ws}/index", link.PLANTS)
    want = link.latest_assembly(assembly, link.PLANTS)
    assert sorted(map(tuple, got.collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
    # nothing new: the refresh is a no-op
    before = _files(f"{ws}/index")
    assert attempt_index.refresh_attempt_index(spark, seen, f"{ws}/index") == 0
    assert _files(f"{ws}/index") == before


def test_nightly_run_stores_the_all_plant_report_keys(spark, small):
    from modtrace.plans import defects, schedule
    stored_rows = schedule.daily_quality_run_job(spark, small).collect()
    report = defects.defect_report_all_sites_job(spark, small).collect()
    key = lambda r: (r["sid"], r["area"], r["cob"])
    assert {key(r) for r in stored_rows} == {key(r) for r in report}
    assert len(stored_rows) == len({key(r) for r in stored_rows})
