"""Plan properties of the pure jobs: JVM-only, no Cartesian products, pushdown."""

from __future__ import annotations

import re

import pytest

from modtrace.plans import cleaning, defects, link, rejects, schedule
from tests.conftest import explain_text

PURE_JOBS = {
    "link_tests": link.link_tests_job,
    "link_all_sites": link.link_all_sites_job,
    "latest_assembly": link.latest_assembly_job,
    "defect_report": defects.defect_report_job,
    "defect_report_all_sites": defects.defect_report_all_sites_job,
    "classify_modules": defects.classify_modules_job,
    "enrich_lookups": defects.enrich_lookups_job,
    "production_lookback": defects.production_lookback_job,
    "flagged_serials": defects.flagged_serials_job,
    "counters_to_labels": rejects.counters_to_labels_job,
    "previous_day_assembly": rejects.previous_day_assembly_job,
    "clean_by_type": cleaning.clean_by_type_job,
    "stringify": cleaning.stringify_job,
    "db_subquery_scan": schedule.db_subquery_scan_job,
}

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(PURE_JOBS))
def test_no_python_no_cartesian(spark, small, name):
    text = explain_text(PURE_JOBS[name](spark, small))
    for word in FORBIDDEN:
        assert word not in text, (name, word)


def test_time_window_reaches_the_scan(spark, small):
    text = explain_text(rejects.previous_day_assembly_job(spark, small))
    assert "GreaterThanOrEqual(parse_time,2024-04-14T00:00)" in text
    assert "LessThan(parse_time,2024-04-15T00:00)" in text
    # only the seven exported columns (and the filtered load time) are read
    assert "gripperopen_cnt" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_report_prunes_before_linking(spark, small):
    text = explain_text(defects.defect_report_job(spark, small))
    assert "GreaterThan(testtime,2024-05-17 08:00:00)" in text
    assert "EqualTo(is_valid,1)" in text


def test_source_condition_is_pushed(spark, small):
    text = explain_text(schedule.db_subquery_scan_job(spark, small))
    assert "EqualTo(workshop_code,WS03)" in text
    assert "ReadSchema: struct<eq_id:bigint,eq_code:string,workshop_code:string," \
           "updated_at:timestamp_ntz>" in text
