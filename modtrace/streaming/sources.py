"""Streaming reads of the traceability tables.

A table that lands as files is read with Spark's file stream source.  When
tables share one folder as ``<name>.parquet`` files, the stream watches the
folder and keeps only that table's files; a table stored as its own folder
is watched directly.  The schema is taken from the table as it is now, as
file streams need a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``name`` in ``folder``."""
    base = folder.rstrip("/")
    static = spark.read.parquet(f"{base}/{name}.parquet")
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, f"{base}/{name}.parquet"):
        return reader.parquet(f"{base}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def stream_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """A streaming DataFrame over every Parquet file below ``path``."""
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .parquet(path))
