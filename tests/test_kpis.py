"""Quality indicators against the DuckDB reference SQL."""

from __future__ import annotations

from modtrace.plans import kpis
from tests.conftest import assert_same_bag


def test_defect_rate_by_line(spark, medium):
    df = kpis.defect_rate_by_line_job(spark, medium)
    assert assert_same_bag(df, kpis.DEFECT_RATE_BY_LINE_SQL, medium) > 0
    for r in df.collect():
        assert 0 <= r["defective_modules"] <= r["modules"]


def test_rejects_by_machine(spark, medium):
    df = kpis.rejects_by_machine_job(spark, medium)
    assert assert_same_bag(df, kpis.REJECTS_BY_MACHINE_SQL, medium) > 0
