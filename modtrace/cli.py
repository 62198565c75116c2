"""Command-line runner for the jobs, for ``spark-submit`` or ``python -m modtrace``.

    python -m modtrace list
    python -m modtrace run defect_report --data /data/tables \\
        --param plant=NorthPlant --param "as_of=2024-05-20 12:00:00" \\
        --out /data/out/defect_report

``run`` builds a session with the recommended settings (the cluster's own
settings, such as ``spark.checkpoint.dir``, come from ``spark-submit``),
runs the job over the tables in ``--data`` and writes its result to
``--out`` (Parquet by default).  Jobs that keep state take ``--param
workspace=<shared folder>`` to reuse their tables and cursors across runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (audits, cleaning, defects, incremental, kpis, link, rejects, replicate,
                    schedule, screening, stored, tracing, versions, waiting)
from .session import build_session
from .streaming import jobs as streaming
from .streaming import tester_days

JOBS: dict[str, Callable[..., DataFrame]] = {
    "link_tests": link.link_tests_job,
    "link_daily": link.link_daily_job,
    "link_all_sites": link.link_all_sites_job,
    "latest_assembly": link.latest_assembly_job,
    "link_incremental": incremental.link_incremental_job,
    "link_waiting": waiting.link_waiting_job,
    "defect_report": defects.defect_report_job,
    "defect_report_all_sites": defects.defect_report_all_sites_job,
    "classify_modules": defects.classify_modules_job,
    "defect_report_stored": stored.defect_report_stored_job,
    "defect_history": stored.defect_history_job,
    "export_rejects": rejects.export_rejects_job,
    "export_rejects_rerunnable": rejects.export_rejects_rerunnable_job,
    "export_rejects_backfill": rejects.export_rejects_backfill_job,
    "clean_by_type": cleaning.clean_by_type_job,
    "replicate_full": replicate.replicate_full_job,
    "replicate_conditional": replicate.replicate_conditional_job,
    "replicate_delta_merge": replicate.replicate_delta_merge_job,
    "daily_quality_run": schedule.daily_quality_run_job,
    "link_stream": streaming.link_stream_job,
    "reject_stream": streaming.reject_stream_job,
    "mirror_stream": streaming.mirror_stream_job,
    "defect_rate_by_line": kpis.defect_rate_by_line_job,
    "rejects_by_machine": kpis.rejects_by_machine_job,
    "defect_followup": stored.defect_followup_job,
    "mirror_audit": audits.mirror_audit_job,
    "unlinked_tests": audits.unlinked_tests_job,
    "reject_load_audit": audits.reject_load_audit_job,
    "module_history": tracing.module_history_job,
    "machine_commonality": tracing.machine_commonality_job,
    "rolled_yield": tracing.rolled_yield_job,
    "containment_list": screening.containment_list_job,
    "stalled_modules": screening.stalled_modules_job,
    "tester_false_fails": screening.tester_false_fails_job,
    "check_escapes": screening.check_escapes_job,
    "equipment_history": versions.equipment_history_job,
    "tester_day_stream": tester_days.tester_day_stream_job,
}


def parse_params(pairs: list[str], job: Callable[..., DataFrame]) -> dict[str, object]:
    """``key=value`` pairs, converted to the types of the job's defaults."""
    sig = inspect.signature(job).parameters
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key not in sig:
            raise SystemExit(f"unknown parameter {key!r}; known: {', '.join(list(sig)[2:])}")
        default = sig[key].default
        if isinstance(default, bool):
            out[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[key] = int(value)
        elif isinstance(default, float):
            out[key] = float(value)
        elif isinstance(default, (tuple, list)):
            out[key] = type(default)(v.strip() for v in value.split(","))
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="modtrace", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and their parameters")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding the tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="overwrite")
    run.add_argument("--param", action="append", default=[], help="key=value")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            params = list(inspect.signature(job).parameters)[2:]
            print(f"{name}: {', '.join(params) or '-'}")
        return 0
    job = JOBS[args.job]
    params = parse_params(args.param, job)
    session = spark or build_session(f"modtrace-{args.job}")
    job(session, args.data, **params).write.format(args.format).mode(args.mode).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
