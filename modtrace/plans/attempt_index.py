"""A maintained index of the latest assembly attempt per (plant, module).

The link needs each module's latest attempt over the *whole* assembly history.
Recomputing that on every incremental or streaming run scans a history that only grows.
The index keeps the attempts in a layered table instead:

1. the assembly files that no refresh has read yet are found by name and change time in the
   file system, so rows count as soon as they are visible, whatever load time they carry;
2. their latest attempts per (plant, module) are appended, and stored ones stay as they are;
3. the files are noted as read only after that.  A refresh that stops in between is
   repeated by the next one, which is harmless, as ranking an attempt twice changes
   nothing;
4. readers rank the stored attempts of a module once more.  Few modules are looked up in their
   part of the index alone.

A link run so reads a few rows per module instead of the history.  The index stores
attempts as recorded; the line code is recoded when the link reads it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import COB_RECODE, recode
from ..operators.relational import latest_per_key
from ..sinks.layered import BUCKETS, LayeredTable, bucket_of
from .link import ATTEMPT_ORDER
from .sqlparts import ASSEMBLY_COLS, LINKED_COLS

FILE_COLUMNS = ["file", "modified"]
FILE_SCHEMA = "file string, modified string"
#: Module ids up to so many are broadcast, as hashes of eight bytes.
MOST_HASHES = 1 << 23


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["area", "sid"], [c for c in ATTEMPT_ORDER if c not in ("area", "sid")])


def _attempts(spark: SparkSession, index_path: str) -> LayeredTable:
    return LayeredTable(spark, f"{index_path}/attempts", _latest, cluster_by="sid")


def _files_of(table: DataFrame) -> DataFrame:
    """``file, modified`` of the files behind a table, one row each, without opening them."""
    paths = [unquote(path) for path in table.inputFiles()]
    if not paths:
        return table.sparkSession.createDataFrame([], FILE_SCHEMA)
    return table.sparkSession.read.format("binaryFile").load(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").cast("string").alias("modified"))


def add_attempts(spark: SparkSession, assembly: DataFrame, index_path: str) -> DataFrame:
    """Add assembly rows to the index; adding them again changes nothing.

    Returns their latest attempts, read from the index.
    """
    return _attempts(spark, index_path).append(assembly.where(F.col("sid").isNotNull()).select(*ASSEMBLY_COLS))


def refresh_attempt_index(spark: SparkSession, assembly: DataFrame, index_path: str) -> int:
    """Add the attempts of assembly files not read before; returns how many files these are.

    ``assembly`` must come straight from a file table.  Every plant's rows are added;
    readers pick their plants.
    """
    read = LayeredTable(spark, f"{index_path}/files", lambda files: files.dropDuplicates(FILE_COLUMNS))
    fresh, first = _files_of(assembly), not read.exists()
    if not first:
        fresh = fresh.join(read.read(), FILE_COLUMNS, "left_anti")
    # One row per file, not per record, reaches the driver.
    found = [tuple(r) for r in fresh.collect()]
    if not found and not first:
        return 0
    rows = assembly if first else assembly.where(F.col("_metadata.file_path").isin([f for f, _ in found]))
    add_attempts(spark, rows, index_path)
    read.append(spark.createDataFrame(found, FILE_SCHEMA).coalesce(1))
    return len(found)


def indexed_latest(spark: SparkSession, index_path: str, plants: list[str], recode_cob: bool = True,
                   modules: DataFrame | None = None, buckets: list[int] | None = None) -> DataFrame:
    """Latest attempts of ``plants`` from the index, line code recoded.

    ``modules`` (see ``module_hashes``) optionally restricts them, and ``buckets`` names the
    parts of the index that hold these modules.
    """
    def pick(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("area").isin(*plants))
        return rows if modules is None else rows.join(modules, F.xxhash64("sid") == modules["module_hash"], "left_semi")

    best = _attempts(spark, index_path).read(buckets, pick)
    if recode_cob:
        best = best.withColumn("cob", recode("cob", COB_RECODE))
    return best.select(*ASSEMBLY_COLS)


def module_hashes(rows: DataFrame, column: str) -> DataFrame:
    """The distinct module ids of a column as ``module_hash``.

    What it picks from other rows may hold a few modules too many, so an exact join has to follow.
    """
    return rows.where(F.col(column).isNotNull()).select(F.xxhash64(column).alias("module_hash")).distinct()


def latest_of_tested(spark: SparkSession, tests: DataFrame, index_path: str,
                     plants: list[str]) -> DataFrame:
    """Latest attempts, read from the index, of at least the modules that ``tests`` name.

    Unless the window's modules are too many, the index is first narrowed to
    them by a broadcast semi join, so a run shuffles only its own modules.  If they also
    fall into few parts of the index, it reads only these.
    """
    ids = module_hashes(tests, "moduleid")
    bucket = F.pmod("module_hash", F.lit(BUCKETS)).cast("int")
    count, parts = ids.agg(F.count("*"), F.collect_set(bucket)).first()
    return indexed_latest(spark, index_path, plants,
                          modules=F.broadcast(ids) if count <= MOST_HASHES else None,
                          buckets=sorted(parts) if len(parts) < BUCKETS // 2 else None)


def link_with_index(spark: SparkSession, tests: DataFrame, index_path: str,
                    plants: list[str]) -> DataFrame:
    """Tests joined to their modules' latest attempts read from the index."""
    latest = latest_of_tested(spark, tests, index_path, plants)
    return tests.join(latest, tests["moduleid"] == latest["sid"], "inner").select(*LINKED_COLS)
