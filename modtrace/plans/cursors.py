"""Append-only cursor history: where each incremental job stopped.

Every advance and every explicit rewind is a new row (name, sequence,
cursor, action, run time) in a small Parquet table; a name's current cursor
is its row with the highest sequence.  Nothing is overwritten in place, so
the history doubles as an audit of every run and replay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists

CURSOR_SCHEMA = T.StructType([
    T.StructField("plant", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("cursor", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("run_time", T.StringType()),
])


@dataclass(frozen=True)
class CursorStore:
    """Append-only history of per-plant cursors in a small Parquet table."""

    spark: SparkSession
    path: str

    def history(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], CURSOR_SCHEMA)
        return self.spark.read.schema(CURSOR_SCHEMA).parquet(self.path)

    def snapshot(self, plant: str) -> tuple[str | None, int]:
        """(the plant's latest cursor or None, the history's last sequence number)."""
        row = self.history().agg(
            F.max_by(F.when(F.col("plant") == plant, F.col("cursor")),
                     F.when(F.col("plant") == plant, F.col("seq"))).alias("cursor"),
            F.max("seq").alias("seq")).collect()[0]
        return row["cursor"], row["seq"] or 0

    def snapshot_all(self) -> tuple[dict[str, str], int]:
        """Every name's latest cursor and the last sequence number, in one read.

        The number of names (plants plus a few jobs) bounds what is collected.
        """
        rows = (self.history().groupBy("plant")
                .agg(F.max_by("cursor", "seq").alias("cursor"), F.max("seq").alias("seq"))
                .collect())
        return {r["plant"]: r["cursor"] for r in rows}, max((r["seq"] for r in rows), default=0)

    def current(self, plant: str) -> str | None:
        """The plant's latest recorded cursor, or None before the first run."""
        return self.snapshot(plant)[0]

    def record(self, plant: str, cursor: str, action: str, run_time: str | None,
               last_seq: int | None = None) -> None:
        """Append one cursor row; the sequence continues the whole history.

        ``last_seq`` (from ``snapshot``) saves a read; the store assumes one
        writer per history, like the tables it guards.
        """
        last = self.snapshot(plant)[1] if last_seq is None else last_seq
        row = [(plant, last + 1, cursor, action, run_time)]
        self.spark.createDataFrame(row, CURSOR_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.path)

    def rewind(self, plant: str, cursor: str) -> None:
        """Set the plant's cursor back explicitly (recorded, never overwritten)."""
        self.record(plant, cursor, "rewind", None)
