"""Containment, stalled modules, testers, checks and equipment versions."""

from __future__ import annotations

import os
import re

import pytest

from modtrace.plans import versions
from modtrace.session import new_workspace
RUNS = "area string, eid string, sid string, main_aa_start string"
TESTS = "moduleid string, testtime string, result string, equipmentnumber string, ngtype string, is_valid int, id long"


def _logs(spark, fp, mod=()):
    def log(rows):
        return spark.createDataFrame([(m, t, r, tester, None, 1, i) for i, (m, t, r, tester) in enumerate(rows)], TESTS)
    return {"FP": log(fp), "MOD": log(mod)}


def test_history_does_not_depend_on_the_order_of_loads(spark, small):
    t = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in ("equipment", "equipment_delta")}

    def history(*loads):
        table = versions.version_table(spark, new_workspace(spark, "versions"))
        for name in loads:
            versions.load_versions(table, t[name])
        return sorted(map(str, versions.with_validity(table.read()).collect()))

    once = history("equipment", "equipment_delta")
    assert history("equipment_delta", "equipment", "equipment_delta") == once
    assert any("version=2" in row for row in once)
