"""Plain file-table writes: append, replace one partition, read back.

These are the non-keyed writes.  Keyed upserts live in ``keyed``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import path_exists


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows; a rerun appends them again (nothing is upserted)."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace exactly one partition ``column=value`` of a partitioned table.

    The stored rows stay until the new ones are complete: Spark stages them and swaps
    the partition when the write commits.  Such a write leaves a partition alone that it
    has no rows for, so an empty result empties the partition's folder instead.  ``df``
    must not hold the partition column itself.
    """
    if df.isEmpty():
        empty = df.sparkSession.createDataFrame([], df.schema)
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
    else:
        (df.withColumn(column, F.lit(value)).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def record_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Note the full schema of the table at ``path`` beside it.

    Files written before a table was widened lack the new columns, and an empty table
    has no file at all; both are read with the noted schema.
    """
    note = spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
    note.write.mode("append").text(f"{path.rstrip('/')}.schema")


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The widest schema noted for the table at ``path``, or None."""
    notes = f"{path.rstrip('/')}.schema"
    if not path_exists(spark, notes):
        return None
    schemas = [StructType.fromJson(json.loads(r[0])) for r in spark.read.text(notes).collect()]
    return max(schemas, key=len, default=None)


def read_back(spark: SparkSession, path: str, columns: list[str] | None = None,
              schema: StructType | None = None) -> DataFrame:
    """Read a written table, optionally in a fixed column order.

    With ``schema`` the read works even when the table holds no rows (an
    empty write leaves no file to infer a schema from).
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def text_schema(columns: list[str]) -> StructType:
    """All-text schema for text-only tables such as the defects table."""
    return StructType([StructField(c, StringType()) for c in columns])
