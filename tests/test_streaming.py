"""Streaming jobs: final state equals the batch definition; restarts are no-ops."""

from __future__ import annotations

from modtrace.plans import rejects, replicate
from modtrace.streaming import jobs
from tests.conftest import assert_same_bag


def test_link_stream_matches_reference(spark, small):
    assert assert_same_bag(jobs.link_stream_job(spark, small), jobs.LINK_STREAM_SQL, small) > 0


def test_latest_test_stream_matches_reference(spark, small):
    df = jobs.latest_test_stream_job(spark, small)
    assert assert_same_bag(df, jobs.LATEST_TEST_STREAM_SQL, small) > 0


def test_reject_stream_matches_reference(spark, small):
    df = jobs.reject_stream_job(spark, small)
    assert assert_same_bag(df, rejects.REJECT_STREAM_SQL, small) > 0


def test_mirror_stream_applies_newest_change(spark, small):
    out = {r["eq_id"]: r.asDict() for r in jobs.mirror_stream_job(spark, small).collect()}
    merged = {r["eq_id"]: r.asDict() for r in
              replicate.replicate_delta_merge_job(spark, small).collect()}
    assert set(out) == set(merged)
    for k, row in out.items():
        a = {c: v for c, v in row.items() if c != "from_mysql_time"}
        b = {c: v for c, v in merged[k].items() if c != "from_mysql_time"}
        if a != b:  # ties on updated_at may settle differently; time must agree
            assert a["updated_at"] == b["updated_at"]


ASSEMBLY_SCHEMA = ("area string, cob string, eid string, device_num string, station string, "
                   "sid string, main_aa_start string, gripperopen_cnt int, pathdate string, "
                   "parse_time timestamp_ntz, uv_mtf_check2_fail_cnt string, "
                   "saveoc_fail_cnt string")
TEST_SCHEMA = ("id bigint, moduleid string, mac string, testtime string, part_spec string, "
               "barcode string, opcode string, equipmentnumber string, programver string, "
               "result string, deviceid string, ngtype string, is_valid int, wo string")


def _assembly_row(sid, start, eid, loaded):
    from datetime import datetime
    return ("NorthPlant", "COB1", eid, "D", "S", sid, start, 1, start[:10],
            datetime.strptime(loaded, "%Y-%m-%d %H:%M:%S"), "0", "0")


def _test_row(i, module, time):
    return (i, module, "m", time, "p", "b", "o", "e", "v", "OK", "d", None, 1, "w")


def test_stream_sees_assembly_rows_that_land_between_batches(spark):
    from modtrace.session import new_workspace
    ws = new_workspace(spark, "stream-arrivals")
    data = f"{ws}/tables"
    spark.createDataFrame([_assembly_row("M1", "2024-03-02 08:00:00", "EQ1",
                                         "2024-03-02 09:00:00")], ASSEMBLY_SCHEMA) \
        .write.parquet(f"{data}/assembly_runs.parquet")
    spark.createDataFrame([_test_row(1, "M1", "2024-03-03 10:00:00")], TEST_SCHEMA) \
        .write.parquet(f"{data}/fp_tests.parquet")
    spark.createDataFrame([], TEST_SCHEMA).write.parquet(f"{data}/mod_tests.parquet")
    jobs.run_link_stream(spark, data, "NorthPlant", "2024-03-01 00:00:00", ws)
    # a newer attempt of M1 and a new test arrive
    spark.createDataFrame([_assembly_row("M1", "2024-03-04 08:00:00", "EQ2",
                                         "2024-03-04 09:00:00")], ASSEMBLY_SCHEMA) \
        .write.mode("append").parquet(f"{data}/assembly_runs.parquet")
    spark.createDataFrame([_test_row(2, "M1", "2024-03-05 10:00:00")], TEST_SCHEMA) \
        .write.mode("append").parquet(f"{data}/fp_tests.parquet")
    jobs.run_link_stream(spark, data, "NorthPlant", "2024-03-01 00:00:00", ws)
    from modtrace.plans.incremental import read_linked
    got = {r["id"]: r["eid"] for r in read_linked(spark, f"{ws}/linked").collect()}
    assert got == {"FP_1": "EQ1", "FP_2": "EQ2"}
