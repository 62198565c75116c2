"""Link jobs against the DuckDB reference SQL, plus hand-built edge cases."""

from __future__ import annotations

from modtrace.plans import link
from tests.conftest import assert_same_bag, explain_text


def test_link_tests_matches_reference(spark, medium):
    n = assert_same_bag(link.link_tests_job(spark, medium), link.LINK_TESTS_SQL, medium)
    assert n > 0


def test_latest_assembly_matches_reference(spark, medium):
    assert_same_bag(link.latest_assembly_job(spark, medium), link.LATEST_ASSEMBLY_SQL, medium)


def test_tagged_tests_matches_reference(spark, medium):
    assert_same_bag(link.tagged_tests_job(spark, medium), link.TAGGED_TESTS_SQL, medium)


def test_link_daily_matches_reference(spark, medium):
    assert_same_bag(link.link_daily_job(spark, medium), link.LINK_DAILY_SQL, medium)


def test_link_all_sites_matches_reference(spark, medium):
    assert_same_bag(link.link_all_sites_job(spark, medium), link.LINK_ALL_SITES_SQL, medium)


def test_recode_and_dedupe(spark, medium):
    assert_same_bag(link.recode_cob_job(spark, medium), link.RECODE_COB_SQL, medium)
    assert_same_bag(link.dedupe_assembly_job(spark, medium), link.DEDUPE_ASSEMBLY_SQL, medium)


ASSEMBLY_SCHEMA = ("area string, cob string, eid string, device_num string, station string, "
                   "sid string, main_aa_start string, gripperopen_cnt int, pathdate string")
TEST_SCHEMA = ("id bigint, moduleid string, mac string, testtime string, part_spec string, "
               "barcode string, opcode string, equipmentnumber string, programver string, "
               "result string, deviceid string, ngtype string, is_valid int, wo string")


def _assembly(spark, rows):
    return spark.createDataFrame(
        [("P", cob, eid, None, None, sid, t, None, None) for sid, t, cob, eid in rows],
        ASSEMBLY_SCHEMA)


def _tests(spark, rows):
    return spark.createDataFrame(
        [(i, m, None, t, None, None, None, None, None, "OK", None, None, v, None)
         for i, m, t, v in rows], TEST_SCHEMA)


def test_link_edge_cases(spark):
    assembly = _assembly(spark, [
        ("M1", "2024-01-08 09:00:00", "COB1", "EQ1"),
        ("M1", "2024-01-09 09:00:00", "COB5", "EQ2"),
        ("M2", None, "COB1", "EQ3"),
        ("M2", "2024-01-12 09:00:00", "COB3", "EQ4"),
        ("M3", "2024-01-09 09:00:00", "COB1", "EQ5"),
        ("M3", "2024-01-09 09:00:00", "COB1", "EQ6"),
        ("M4", None, None, "EQ7"),
        (None, "2024-01-09 09:00:00", "COB1", "EQ8"),
    ])
    fp = _tests(spark, [
        (1, "M1", "2024-01-10 00:00:00", 1),   # start is inclusive
        (2, "M1", "2024-01-11 00:00:00", 1),   # end is exclusive
        (3, "M1", "2024-01-10 12:00:00", 0),   # invalid
        (4, "M2", "2024-01-10 12:00:00", 1),   # later attempt still wins
        (5, "M3", "2024-01-10 12:00:00", 1),   # tie broken by greatest eid
        (6, "M4", "2024-01-10 12:00:00", 1),   # lone NULL-time attempt kept
        (7, "M9", "2024-01-10 12:00:00", 1),   # no assembly row
        (8, None, "2024-01-10 12:00:00", 1),   # NULL never matches
        (9, " M1", "2024-01-10 12:00:00", 1),  # keys are not trimmed
    ])
    mod = _tests(spark, [(1, "M1", "2024-01-10 12:00:00", 1)])
    out = link.link_tests(assembly, {"FP": fp, "MOD": mod}, ["P"],
                          "2024-01-10 00:00:00", "2024-01-11 00:00:00")
    got = {r["id"]: (r["cob"], r["eid"]) for r in out.collect()}
    assert got == {
        "FP_1": ("COB2", "EQ2"), "MOD_1": ("COB2", "EQ2"), "FP_4": ("COB3", "EQ4"),
        "FP_5": ("COB1", "EQ6"), "FP_6": (None, "EQ7"),
    }
    assert out.schema["is_valid"].dataType.simpleString() == "tinyint"


def test_plan_pushes_filters_and_avoids_python(spark, medium):
    text = explain_text(link.link_tests_job(spark, medium))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "CartesianProduct" not in text
    assert "EqualTo(is_valid,1)" in text
    assert "EqualTo(area,NorthPlant)" in text


def test_left_join_hot_right_equals_left_join(spark):
    from modtrace.operators import left_join_hot_right
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (1, "e")],
                                 "k int, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, None), (4, "z"), (None, "n")],
                                  "rk int, w string")
    got = left_join_hot_right(left, right, "k", "rk")
    want = left.join(right, left["k"] == right["rk"], "left")
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
