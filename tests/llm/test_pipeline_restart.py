"""A stopped pipeline goes on where it was and leaves no work tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from modtrace.llm.common import work_table
from modtrace.session import checkpoint_root, new_workspace


def test_goes_on_after_the_last_finished_stage(spark, small, monkeypatch):
    calls = []

    def stage(name, fails=()):
        def apply(spark, docs, data_dir):
            calls.append(name)
            if calls.count(name) in fails:
                raise RuntimeError("lost")
            return work_table(docs.where("doc_id % 5 != 0"), f"restart-{name}")
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c", fails={1}), stage("d")])
    workspace = new_workspace(spark, "restart")
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, small, workspace)
    result = corpus_pipeline.run(spark, small, workspace)
    assert calls == ["a", "b", "c", "c", "d"]
    want = spark.read.parquet(f"{small}/documents.parquet").where("doc_id % 5 != 0")
    assert result.columns == want.columns and result.count() == want.count()
    assert corpus_pipeline.run(spark, small, workspace).count() == want.count() and len(calls) == 5
    root = f"{checkpoint_root(spark)}/modtrace".removeprefix("file:")
    assert not [f for f in os.listdir(root) if f.startswith("restart-") and f[8] in "abcd" and f[9] == "-"]
    stages = [f for f in os.listdir(workspace.removeprefix("file:")) if f.startswith("stage-")]
    assert sorted(f[:7] for f in stages) == ["stage-2", "stage-4"]
