"""Streaming jobs: link, latest-test state, reject export and text mirror.

All four run as Structured Streaming queries with ``foreachBatch`` and a
checkpoint under the shared checkpoint folder, so a stopped job resumes
where it left off.  Each batch's writes are idempotent, which turns the
at-least-once replay of an interrupted batch into exactly-once results:

* link: the latest-attempt index is refreshed from newly loaded assembly
  rows, the batch's tests are linked against it, the linked rows go to
  ``changes/batch=<id>`` (overwritten on replay) and are upserted by ``id``
  into the linked table;
* latest-test state: a batch adds its modules' latest rows to a layered table, which
  readers merge; nothing stored is rewritten;
* rejects: rows and quarantine go to ``batch=<id>`` folders (overwritten on
  replay);
* mirror: rows are upserted by key and never replace a newer stored row.

By default ``trigger(availableNow=True)`` processes what has arrived and
stops, which suits scheduled runs; passing ``processing_time`` runs the same
code continuously on a processing-time trigger.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..functions.periods import text_in
from ..operators.normalize import clean_by_type
from ..operators.relational import union_tagged
from ..plans.defects import latest_rows
from ..plans.incremental import LINKED_SCHEMA, read_linked, test_day
from ..plans.attempt_index import link_with_index, refresh_attempt_index
from ..plans.link import DEFAULT_PLANT, TEST_COLS
from ..plans.rejects import REJECT_COLS, reject_rows
from ..plans.replicate import (EQUIPMENT_COLUMNS, FIRST_LOAD, STAMP, mirror_rows,
                               replicate_full_job, target_from_settings)
from ..plans.sqlparts import LINKED_COLS, cleaned_linked_sql
from ..session import new_workspace
from ..sinks.files import read_back
from ..sinks.keyed import read_keyed, upsert_table
from ..sinks.layered import LayeredTable
from ..sources.tables import Tables
from .sources import stream_folder, stream_table

STREAM_START = "2024-03-01 00:00:00"
#: Most files that one batch takes, so that a first run does not read the whole backlog at once.
FILES_PER_BATCH = 256


def run_streams(writers: dict[str, DataStreamWriter], processing_time: str | None = None) -> None:
    """Start a query per checkpoint: drain what has arrived and stop, or run continuously.

    With ``processing_time`` (say ``"1 minute"``) the queries keep running on
    that trigger and this call blocks until they are stopped.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    started = [writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
               for checkpoint, writer in writers.items()]
    for query in started:
        query.awaitTermination()


def tagged_test_stream(spark: SparkSession, folder: str, start: str,
                       files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Both test logs as one stream of valid tests from ``start`` on, ids tagged."""
    logs = {}
    for tag, name in (("FP", "fp_tests"), ("MOD", "mod_tests")):
        s = stream_table(spark, folder, name, files_per_batch)
        logs[tag] = s.where((F.col("is_valid") == 1) & text_in("testtime", start, None)) \
                     .withColumn("is_valid", F.col("is_valid").cast("tinyint"))
    return union_tagged(logs).select(*TEST_COLS)


def run_link_stream(spark: SparkSession, folder: str, plant: str, start: str,
                    workspace: str, processing_time: str | None = None,
                    files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Consume both test logs and keep the linked table at ``workspace`` current."""
    linked_path, changes = f"{workspace}/linked", f"{workspace}/changes"
    index = f"{workspace}/attempt_index"

    def link_batch(batch: DataFrame, batch_id: int) -> None:
        # Resolve the assembly table per batch: a DataFrame keeps the file
        # listing it was created with, and assembly files keep landing.
        refresh_attempt_index(spark, Tables(spark, folder).assembly, index)
        batch.persist()
        try:
            rows = clean_by_type(link_with_index(spark, batch, index, [plant]))
            out = f"{changes}/batch={batch_id}"
            rows.write.mode("overwrite").parquet(out)
        finally:
            batch.unpersist()
        written = spark.read.schema(rows.schema).parquet(out)
        upsert_table(spark, linked_path,
                     written.withColumn("test_day", test_day("testtime")),
                     ["id"], partition_by=["test_day"])

    tests = tagged_test_stream(spark, folder, start, files_per_batch)
    run_streams({f"{workspace}/checkpoints/link": tests.writeStream.foreachBatch(link_batch)},
                processing_time)


def link_stream_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                    start: str = STREAM_START, workspace: str | None = None) -> DataFrame:
    """Run the streaming link to completion (and a restart); return the linked table."""
    ws = workspace or new_workspace(spark, "link-stream")
    run_link_stream(spark, data_dir, plant, start, ws)
    run_link_stream(spark, data_dir, plant, start, ws)  # restart: nothing new, no change
    return read_linked(spark, f"{ws}/linked")


def latest_state(spark: SparkSession, workspace: str, plant: str) -> LayeredTable:
    """Each module's rows at its latest valid test time, with ties and without exact copies."""
    return LayeredTable(spark, f"{workspace}/latest_state",
                        lambda rows: latest_rows(rows.select(*LINKED_COLS), [plant]).select(*LINKED_COLS))


def run_latest_state(spark: SparkSession, plant: str, changes: str, workspace: str,
                     processing_time: str | None = None) -> None:
    """Per-module latest valid test rows, updated from a stream of linked rows.

    A batch adds its own modules' rows and leaves the others' alone; one that is
    repeated after a stop changes nothing.
    """
    change_schema = T.StructType([f for f in LINKED_SCHEMA.fields if f.name != "test_day"])
    state = latest_state(spark, workspace, plant)
    linked = stream_folder(spark, changes, change_schema)
    run_streams({f"{workspace}/checkpoints/latest":
                 linked.writeStream.foreachBatch(lambda batch, _: state.append(batch))}, processing_time)


def latest_test_stream_job(spark: SparkSession, data_dir: str, plant: str = DEFAULT_PLANT,
                           workspace: str | None = None) -> DataFrame:
    """Link as a stream, then keep per-module latest test state from its changes."""
    ws = workspace or new_workspace(spark, "latest-stream")
    run_link_stream(spark, data_dir, plant, STREAM_START, ws)
    run_latest_state(spark, plant, f"{ws}/changes", ws)
    run_latest_state(spark, plant, f"{ws}/changes", ws)  # restart from the checkpoint
    return latest_state(spark, ws, plant).read()


def run_reject_stream(spark: SparkSession, folder: str, workspace: str,
                      processing_time: str | None = None,
                      files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Labelled reject rows from assembly rows as they load."""

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejects, bad = reject_rows(batch)
            rejects.write.mode("overwrite").parquet(f"{workspace}/rejects/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{workspace}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    loads = stream_table(spark, folder, "assembly_runs", files_per_batch)
    run_streams({f"{workspace}/checkpoints/rejects": loads.writeStream.foreachBatch(export_batch)},
                processing_time)


REJECT_SCHEMA = T.StructType([
    T.StructField("workshop_code", T.StringType()), T.StructField("eqid", T.StringType()),
    T.StructField("part_spec", T.StringType()), T.StructField("moduleid", T.StringType()),
    T.StructField("ngtype", T.StringType()), T.StructField("mdate", T.TimestampNTZType()),
])


def reject_stream_job(spark: SparkSession, data_dir: str,
                      workspace: str | None = None) -> DataFrame:
    """Run the streaming reject export to completion (and a restart)."""
    ws = workspace or new_workspace(spark, "reject-stream")
    run_reject_stream(spark, data_dir, ws)
    run_reject_stream(spark, data_dir, ws)
    return read_back(spark, f"{ws}/rejects", REJECT_COLS, REJECT_SCHEMA)


def run_mirror_stream(spark: SparkSession, folder: str, mirror: str, workspace: str,
                      processing_time: str | None = None,
                      files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Upsert each batch of changed equipment rows into the text mirror."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        stamp = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        rows = mirror_rows(batch.select(*EQUIPMENT_COLUMNS), stamp)
        upsert_table(spark, mirror, rows, ["eq_id"], order_by=["updated_at"],
                     newer_on="updated_at")

    changes = stream_table(spark, folder, "equipment_delta", files_per_batch)
    run_streams({f"{workspace}/checkpoints/mirror": changes.writeStream.foreachBatch(apply_batch)},
                processing_time)


def mirror_stream_job(spark: SparkSession, data_dir: str,
                      workspace: str | None = None) -> DataFrame:
    """Full mirror of equipment, then the change stream applied to it."""
    ws = workspace or new_workspace(spark, "mirror-stream")
    mirror = target_from_settings(spark, f"{ws}/mirror")
    replicate_full_job(spark, data_dir, FIRST_LOAD, workspace=ws)
    run_mirror_stream(spark, data_dir, mirror, ws)
    run_mirror_stream(spark, data_dir, mirror, ws)
    return read_keyed(spark, mirror).select(*EQUIPMENT_COLUMNS, STAMP)


# -- reference SQL (DuckDB) ----------------------------------------------------

LINK_STREAM_SQL = cleaned_linked_sql([DEFAULT_PLANT], STREAM_START, None)

LATEST_TEST_STREAM_SQL = (
    f"WITH L AS ({LINK_STREAM_SQL}), "
    f"T AS (SELECT sid, max(testtime) AS t FROM L WHERE is_valid = 1 "
    f"AND area = '{DEFAULT_PLANT}' GROUP BY sid) "
    f"SELECT DISTINCT L.* FROM L JOIN T ON L.sid = T.sid AND L.testtime = T.t")
