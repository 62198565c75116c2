"""Layered tables: small batches, merging, stops on the way, and what readers open."""

from __future__ import annotations

from pathlib import Path

import pytest

from modtrace.operators.relational import latest_per_key
from modtrace.plans import audits, replicate
from modtrace.session import new_workspace, write_text
from modtrace.sinks import layered
from modtrace.sinks.keyed import read_keyed
from modtrace.sinks.layered import FANOUT, LAYER, LayeredTable, bucket_of
from tests.conftest import explain_text


def local(folder):
    return Path(folder.removeprefix("file:"))


def files(folder):
    return {f for f in local(folder).rglob("*.parquet") if "/_" not in str(f)}


@pytest.fixture
def table(spark):
    return LayeredTable(spark, new_workspace(spark, "layered"), lambda r: latest_per_key(r, ["k"], [LAYER]), "k")


def add(table, rows):
    table.append(table.spark.createDataFrame(rows, "k string, v int"))


def content(table):
    return {r["k"]: r["v"] for r in table.read().collect()}


def test_later_batches_win_and_files_stay_few(table):
    want, most = {}, 0
    for n in range(3 * FANOUT + 2):
        batch = {f"k{n % 5}": n, f"own{n}": n}
        before = files(table.path)
        add(table, list(batch.items()))
        want |= batch
        live = {f for f in files(table.path) if "size=0" in str(f)}
        assert n % FANOUT == FANOUT - 1 or n >= FANOUT or before <= live  # a batch leaves stored files in place
        most = max(most, len(table._listed().layers))
    assert content(table) == want and most <= 2 * FANOUT


def test_stopped_merge_changes_nothing(table, monkeypatch):
    for n in range(FANOUT - 1):
        add(table, [("a", n), (f"b{n}", n)])
    write = LayeredTable._write

    def stop(self, rows, listed, size):
        layer = write(self, rows, listed, size)
        if size:
            raise RuntimeError("stopped after writing, before listing")
        return layer

    monkeypatch.setattr(LayeredTable, "_write", stop)
    with pytest.raises(RuntimeError):
        add(table, [("a", 99)])
    want = {"a": 99} | {f"b{n}": n for n in range(FANOUT - 1)}
    assert content(table) == want
    monkeypatch.undo()
    add(table, [("c", 1)])
    assert content(table) == want | {"c": 1} and len(table._listed().layers) == 1


def test_half_written_list_is_ignored(table):
    add(table, [("a", 1)])
    add(table, [("a", 2)])
    write_text(table.spark, f"{table.path}/layers-1.json", '{"version": 9, "lay')
    assert content(table) == {"a": 2}


def test_readers_skip_other_buckets(table):
    add(table, [(f"k{n}", n) for n in range(3000)])
    spark = table.spark
    wanted = spark.createDataFrame([("k7",)], "k string").select(bucket_of("k")).first()[0]
    some = table.read([wanted])
    assert "In(_bucket" in explain_text(some) or "EqualTo(_bucket" in explain_text(some)
    assert {"k7"} <= {r["k"] for r in some.collect()} and some.count() < 30
    assert layered.BUCKET not in some.columns


def test_new_columns_and_empty_batches(table):
    add(table, [])
    assert content(table) == {}
    add(table, [("a", 1)])
    table.append(table.spark.createDataFrame([("b", 2, "new")], "k string, v int, extra string"))
    assert {tuple(r) for r in table.read().select("k", "v", "extra").collect()} == {("a", 1, None), ("b", 2, "new")}


def test_audit_leaves_the_live_mirror_alone(spark, small):
    ws = new_workspace(spark, "live-mirror")
    replicate.replicate_delta_merge_job(spark, small, workspace=ws)
    before = sorted(map(tuple, read_keyed(spark, f"{ws}/mirror").collect()))
    stored = files(f"{ws}/mirror")
    spark.conf.set("spark.replicate.target", f"{ws}/mirror")
    try:
        found = audits.mirror_audit_job(spark, small).collect()
    finally:
        spark.conf.unset("spark.replicate.target")
    assert sorted(map(tuple, read_keyed(spark, f"{ws}/mirror").collect())) == before and files(f"{ws}/mirror") == stored
    # What is left are rows of the extract that tie with the one applied.
    assert all(r["mirror_value"] is not None for r in found)
