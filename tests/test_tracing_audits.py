"""Histories, yields, audits and follow-ups: reference SQL, and small made-up cases."""

from __future__ import annotations

import pytest

from modtrace.functions.numbers import integer_sign
from modtrace.plans import audits, stored
from modtrace.session import new_workspace
from modtrace.sinks.keyed import read_keyed
from modtrace.sources.tables import Tables
from modtrace.streaming import tester_days
from tests.test_streaming import TEST_SCHEMA, _test_row


def test_sign_of_integers_of_any_length(spark):
    signs = {"3000000000": 1, "9" * 40: 1, "-7": -1, "-0": 0, "+00": 0, "": 0, "null": 0, None: 0,
             "1.0": None, " 2": None, "+": None, "2\n": None}
    df = spark.createDataFrame([(k,) for k in signs], "c string")
    assert {r[0]: r[1] for r in df.select("c", integer_sign("c")).collect()} == signs


def test_follow_up_states(spark):
    defects = spark.createDataFrame(
        [(m, "P", "C", "2024-05-01 10:00:00") for m in ("still", "passed", "flagged", "mixed", "odd")],
        "sid string, area string, cob string, testtime string")
    first = [(m, "2024-05-01 10:00:00", "NG") for m in ("still", "passed", "flagged", "mixed", "odd")]
    later = [("passed", "OK"), ("passed", "OK"), ("flagged", "OK"), ("mixed", "OK"), ("mixed", "NG"), ("odd", "")]
    linked = spark.createDataFrame(first + [(m, "2024-05-02 10:00:00", r) for m, r in later],
                                   "sid string, testtime string, result string")
    flagged = spark.createDataFrame([("flagged", "a"), ("flagged", "b")], "moduleid string, sncode string")
    got = {r["sid"]: (r["tests_since"], r["state"])
           for r in stored.follow_up(defects, linked, flagged).collect()}
    assert got == {"still": (0, "open"), "passed": (2, "passed"), "flagged": (1, "open"),
                   "mixed": (2, "open"), "odd": (1, "unclear")}


def test_history_grows_run_by_run(spark, small):
    ws = new_workspace(spark, "runs")
    seen = set()
    for as_of in ("2024-05-10 12:00:00", "2024-05-20 12:00:00"):
        stored.store_history(spark, Tables(spark, small), "NorthPlant", [as_of], ws)
        keys = {(r["sid"], r["cob"]) for r in stored.read_defects(spark, f"{ws}/defects").collect()}
        assert seen <= keys
        seen = keys
    assert seen


def test_tester_days_over_batches_late_tests_and_restarts(spark):
    ws = new_workspace(spark, "tester-days")
    data = f"{ws}/tables"

    def land(rows, log="fp_tests"):
        spark.createDataFrame(rows, TEST_SCHEMA).coalesce(1).write.mode("append") \
             .parquet(f"{data}/{log}.parquet")

    def run():
        tester_days.run_tester_days(spark, data, ws, files_per_batch=1)
        return {(str(r["production_day"]), r["stage"]): (r["tests"], r["fails"], r["last_testtime"])
                for r in read_keyed(spark, f"{ws}/tester_days").collect()}

    # times that no tester should write, made up for the test
    land([_test_row(1, "M", "2024-03-02 07:59:59"), _test_row(2, "M", "2024-02-30 10:00:00"),
          _test_row(3, "M", None), _test_row(4, "M", "2024-03-02 9:00:00")])
    land([_test_row(5, "M", "2024-03-02 08:00:00")])
    land([_test_row(1, "M", "2024-03-02 12:00:00")], "mod_tests")
    first = run()
    assert first == {("2024-03-01", "FP"): (1, 0, "2024-03-02 07:59:59"),
                     ("2024-03-02", "FP"): (1, 0, "2024-03-02 08:00:00"),
                     ("2024-03-02", "MOD"): (1, 0, "2024-03-02 12:00:00")}
    assert run() == first
    land([_test_row(6, "M", "2024-03-01 09:00:00")])
    assert run() == first | {("2024-03-01", "FP"): (2, 0, "2024-03-02 07:59:59")}
    assert spark.read.parquet(f"{ws}/set_aside").count() == 3
