"""Reject export and normalisation jobs against the DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation

from modtrace.functions import clean_text, parse_strict
from modtrace.operators import clean_by_type
from modtrace.plans import cleaning, rejects
from tests.conftest import assert_same_bag

CASES = [
    ("previous_day_assembly", rejects.previous_day_assembly_job,
     rejects.PREVIOUS_DAY_ASSEMBLY_SQL),
    ("counters_to_labels", rejects.counters_to_labels_job, rejects.COUNTERS_TO_LABELS_SQL),
    ("counter_quarantine", rejects.counter_quarantine_job, rejects.COUNTER_QUARANTINE_SQL),
    ("clean_integers", rejects.clean_integers_job, rejects.CLEAN_INTEGERS_SQL),
    ("clean_longs", rejects.clean_longs_job, rejects.CLEAN_LONGS_SQL),
    ("export_rejects", rejects.export_rejects_job, rejects.EXPORT_REJECTS_SQL),
    ("export_rejects_rerunnable", rejects.export_rejects_rerunnable_job,
     rejects.EXPORT_REJECTS_RERUNNABLE_SQL),
    ("export_rejects_backfill", rejects.export_rejects_backfill_job,
     rejects.EXPORT_REJECTS_BACKFILL_SQL),
    ("clean_strings", cleaning.clean_strings_job, cleaning.CLEAN_STRINGS_SQL),
    ("clean_by_type", cleaning.clean_by_type_job, cleaning.CLEAN_BY_TYPE_SQL),
    ("stringify", cleaning.stringify_job, cleaning.STRINGIFY_SQL),
    ("fold_names", cleaning.fold_names_job, cleaning.FOLD_NAMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, medium, name, job, sql):
    n = assert_same_bag(job(spark, medium), sql, medium)
    assert n > 0, name


def test_cleaning_truth_table(spark):
    values = [None, "", "null", "NULL", "Null", " null ", "\t a \n", " 7 ", "+7", "1.0",
              "2147483648", "\x00x\x1f", " x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", clean_text("v").alias("s"), parse_strict("v", 32).alias("i"),
                    parse_strict("v", 64).alias("l")).collect()
    table = {r["v"]: (r["s"], r["i"], r["l"]) for r in got}
    assert table[None] == ("", 0, 0)
    assert table[""] == ("", 0, 0)
    assert table["null"] == ("", 0, 0) and table["NULL"] == ("", 0, 0)
    assert table["Null"] == ("Null", None, None)
    assert table[" null "] == ("null", None, None)
    assert table["\t a \n"] == ("a", None, None)
    assert table[" 7 "] == ("7", None, None)
    assert table["+7"] == ("+7", 7, 7)
    assert table["1.0"] == ("1.0", None, None)
    assert table["2147483648"] == ("2147483648", None, 2147483648)
    assert table["\x00x\x1f"][0] == "x"
    assert table[" x"][0] == " x"  # beyond U+0020 is never trimmed


def test_clean_by_type_keeps_other_types(spark):
    df = spark.createDataFrame([(None, None, None, 1.5)], "s string, i int, b tinyint, d double")
    row = clean_by_type(df).collect()[0]
    assert tuple(row) == ("", 0, 0, 1.5)
    assert clean_by_type(df).schema["b"].dataType.simpleString() == "tinyint"


def test_reject_unpivot_and_quarantine(spark):
    rows = [("2", "0"), ("null", "1"), ("0", None), ("", "0"), ("-1", "0"), ("1", "1"),
            ("x", "0"), (" 2", "3")]
    df = spark.createDataFrame(
        [("COB5", " e ", "d", "m", "2024-01-01 10:00:00", uv, sv) for uv, sv in rows],
        "cob string, eid string, device_num string, sid string, main_aa_start string, "
        "uv_mtf_check2_fail_cnt string, saveoc_fail_cnt string")
    obs = Observation("split")
    out, bad = rejects.reject_rows(df, observation=obs)
    labels = sorted(r["ngtype"] for r in out.collect())
    assert labels == ["saveoc", "saveoc", "uv_mtf_check2", "uv_mtf_check2"]
    assert {r["workshop_code"] for r in out.collect()} == {"COB5"}  # no recode on export
    assert sorted(r["reason"] for r in bad.collect()) == [
        "uv_mtf_check2_fail_cnt", "uv_mtf_check2_fail_cnt"]
    assert obs.get == {"good_rows": 6, "bad_rows": 2}


def test_strict_or_fail(spark):
    from modtrace.functions import parse_strict_or_fail
    ok = spark.createDataFrame([("+3",), ("null",)], "v string")
    assert [r[0] for r in ok.select(parse_strict_or_fail("v")).collect()] == [3, 0]
    bad = spark.createDataFrame([("1.0",)], "v string")
    with pytest.raises(Exception, match="malformed"):
        bad.select(parse_strict_or_fail("v", label="counter")).collect()


def test_malformed_start_times_go_to_quarantine(spark):
    """Starts made up for the test; one bad row must not stop the export of the others."""
    starts = ["2024-04-01 10:00:00", "soon", "2024-13-01 10:00:00", "2024-04-01", None, ""]
    df = spark.createDataFrame([("COB1", "e", "d", str(i), s, "1", "0") for i, s in enumerate(starts)],
                               "cob string, eid string, device_num string, sid string, main_aa_start string, "
                               "uv_mtf_check2_fail_cnt string, saveoc_fail_cnt string")
    good, bad = rejects.reject_rows(df)
    assert {r["moduleid"] for r in good.collect()} == {"0", "4"}
    assert {(r["sid"], r["reason"]) for r in bad.collect()} == {(i, "main_aa_start: not a time") for i in "1235"}
