"""Defect report family against the DuckDB reference SQL, plus edge cases."""

from __future__ import annotations

import pytest

from modtrace.plans import defects
from modtrace.sources.tables import Lookups
from tests.conftest import assert_same_bag

CASES = [
    ("defect_report", defects.defect_report_job, defects.DEFECT_REPORT_SQL),
    ("defect_report_all_sites", defects.defect_report_all_sites_job,
     defects.DEFECT_REPORT_ALL_SITES_SQL),
    ("classify_modules", defects.classify_modules_job, defects.CLASSIFY_MODULES_SQL),
    ("conform_defects", defects.conform_defects_job, defects.CONFORM_DEFECTS_SQL),
    ("latest_test_time", defects.latest_test_time_job, defects.LATEST_TEST_TIME_SQL),
    ("latest_tests_with_ties", defects.latest_tests_with_ties_job,
     defects.LATEST_TESTS_WITH_TIES_SQL),
    ("enrich_lookups", defects.enrich_lookups_job, defects.ENRICH_LOOKUPS_SQL),
    ("production_lookback", defects.production_lookback_job, defects.PRODUCTION_LOOKBACK_SQL),
    ("flagged_serials", defects.flagged_serials_job, defects.FLAGGED_SERIALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, medium, name, job, sql):
    n = assert_same_bag(job(spark, medium), sql, medium)
    assert n > 0, name


LINKED_SCHEMA = ("area string, cob string, eid string, device_num string, station string, "
                 "sid string, main_aa_start string, gripperopen_cnt int, pathdate string, "
                 "id string, mac string, testtime string, part_spec string, barcode string, "
                 "opcode string, equipmentnumber string, programver string, result string, "
                 "deviceid string, ngtype string, is_valid tinyint, wo string")


def _linked(spark, rows):
    return spark.createDataFrame(
        [(area, "COB1", None, None, None, sid, None, 0, None, i, None, t, None, None, None,
          None, None, res, None, None, v, None) for sid, i, area, t, res, v in rows],
        LINKED_SCHEMA)


def test_report_edge_cases(spark):
    linked = _linked(spark, [
        ("D1", "FP_1", "A", "2024-01-11 10:00:00", "NG", 1),   # plain failure
        ("D1", "FP_1", "A", "2024-01-11 10:00:00", "NG", 1),   # exact duplicate collapses
        ("D2", "FP_2", "A", "2024-01-11 10:00:00", "NG", 1),   # superseded by a retest
        ("D2", "FP_3", "A", "2024-01-12 10:00:00", "OK", 1),   # pass, no serial check
        ("D3", "FP_4", "A", "2024-01-11 10:00:00", "OK", 1),   # pass with a valid check
        ("D4", "FP_5", "A", "2024-01-11 10:00:00", "OK", 1),   # check is invalid
        ("D5", "FP_6", "A", "2024-01-11 10:00:00", "OK", 1),   # serial is blank
        ("D6", "FP_7", "A", "2024-01-11 10:00:00", "NG", 1),   # ties are all kept
        ("D6", "MOD_7", "A", "2024-01-11 10:00:00", "NG", 1),
        ("D7", "FP_8", "A", "2024-01-10 08:00:00", "NG", 1),   # lower bound exclusive
        ("D8", "FP_9", "A", "2024-01-11 10:00:00", "NG", 1),   # hidden by newer test
        ("D8", "FP_10", "A", "2024-01-13 12:00:00", "NG", 1),  # upper bound exclusive
        ("D9", "FP_11", "A", "2024-01-11 10:00:00", "NG", 1),  # invalid retest ignored
        ("D9", "FP_12", "A", "2024-01-12 10:00:00", "OK", 0),
        ("D10", "FP_13", "A", "2024-01-11 10:00:00", "NG", 1),  # two serials fan out
        ("D11", "FP_14", "A", "2024-01-11 10:00:00", "OK", 1),  # sets the latest time
        ("D11", "MOD_14", "B", "2024-01-11 10:00:00", "NG", 1),  # other area, relabelled
        ("D12", "FP_15", "A", "2024-01-11 10:00:00", "ng", 1),  # result case-sensitive
    ])
    ms = spark.createDataFrame([("D3", "SN3"), ("D4", "SN4"), ("D5", ""), ("D10", "SN10a"),
                                ("D10", "SN10b")], "moduleid string, sncode string")
    sc = spark.createDataFrame([("SN3", 1), ("SN4", 0), ("", 1)], "sncode string, is_valid int")
    lookups = Lookups(
        spark.createDataFrame([], "wo_code string, sales_order string"),
        spark.createDataFrame([], "workshop_code string, eattribute1 string"),
        spark.createDataFrame([], "ec_code string, ec_name string, is_valid int"),
        ms, sc)
    out = defects.defect_rows(linked, lookups, ["A"], "2024-01-13 12:00:00").collect()
    counts = {}
    for r in out:
        counts[r["id"]] = counts.get(r["id"], 0) + 1
        assert r["area"] == "A" and r["status"] == "1"
        assert r["sales_order"] is None and r["ec_name"] is None
    assert counts == {"FP_1": 1, "FP_4": 1, "FP_7": 1, "MOD_7": 1, "FP_11": 1, "FP_13": 2,
                      "MOD_14": 1}
    assert len(out) == 8


def test_conform_fails_on_null_key(spark):
    row = ["x"] * 26
    row[2] = None
    df = spark.createDataFrame([row], ", ".join(f"c{i} string" for i in range(26)))
    with pytest.raises(Exception, match="NULL in required field cob"):
        defects.conform_defects(df).collect()
