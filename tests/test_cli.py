"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

from modtrace import cli
from modtrace.plans import link
from modtrace.session import new_workspace


def test_cli_runs_a_job_with_typed_params(spark, small):
    out = f"{new_workspace(spark, 'cli')}/linked"
    code = cli.main(["run", "link_tests", "--data", small, "--out", out,
                     "--param", "plant=EastPlant",
                     "--param", "start=2024-04-10 00:00:00",
                     "--param", "end=2024-04-20 00:00:00"], spark=spark)
    assert code == 0
    got = spark.read.parquet(out)
    want = link.link_tests_job(spark, small, "EastPlant", "2024-04-10 00:00:00",
                               "2024-04-20 00:00:00")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_cli_param_types():
    params = cli.parse_params(["runs=2024-04-08 06:00:00, 2024-04-15 06:00:00"],
                              cli.JOBS["link_incremental"])
    assert params == {"runs": ("2024-04-08 06:00:00", "2024-04-15 06:00:00")}
