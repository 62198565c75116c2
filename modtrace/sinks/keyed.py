"""Keyed upserts into Parquet tables.

Parquet has no ``MERGE``; the upsert is written as a DataFrame transform
plus a rewrite:

1. ``latest_update``: one update per key (greatest ``order_by``, ties settled
   by the row's content so reruns pick the same row).
2. ``merge_rows``: a full outer join of target and updates on the key
   (NULL-safe, so NULL keys merge instead of piling up).  A match marker
   decides each column: matched keys take the update's value even when it
   is NULL, columns the update does not carry keep the stored value, new
   columns are added at the end (the table widens), and target columns keep
   their types.
3. ``upsert_table``: the rewrite.  The table is partitioned by a column that
   never changes for a key (test day for linked tests, plant for defects,
   or else a hidden hash bucket of the key); only the partitions the
   updates touch are read, merged and replaced by a dynamic partition
   overwrite -- one write of the touched data, committed by Spark's own
   staging and rename, so a failed write leaves the stored table as it was.

Keys are unique on both sides after step 1, so the merge join cannot be
skewed by a hot key.  The writer is single-writer per table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..operators.relational import latest_per_key
from ..session import checkpoint_root, path_exists, remove_own_path
from .files import record_schema, stored_schema


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def latest_update(updates: DataFrame, keys: list[str],
                  order_by: list[str] | None = None) -> DataFrame:
    """One row per key: greatest ``order_by``, ties broken by content.

    Columns that Spark cannot compare (maps, or anything holding one) ride
    through the ranking as JSON text and are parsed back afterwards, so the
    selection stays a grouped aggregation (no window, no hot-key task).
    """
    opaque = [f for f in updates.schema.fields
              if f.name not in keys and not _orderable(f.dataType)]
    if not opaque:
        return latest_per_key(updates, keys, order_by or [], keep_null_keys=True)
    as_text = updates.select(*[F.to_json(F.col(c)).alias(c) if c in {f.name for f in opaque}
                               else F.col(c) for c in updates.columns])
    best = latest_per_key(as_text, keys, order_by or [], keep_null_keys=True)
    return best.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name)
                         if f in opaque else F.col(f.name) for f in updates.schema.fields])


def merge_rows(target: DataFrame, updates: DataFrame, keys: list[str],
               order_by: list[str] | None = None, dedupe: bool = True,
               newer_on: str | None = None) -> DataFrame:
    """The target after applying ``updates`` by ``keys`` (insert or replace).

    With ``newer_on``, a matched update applies only if its value of that
    column is at least the stored one, so a late, older change never
    replaces a newer stored row.
    """
    upd = latest_update(updates, keys, order_by) if dedupe else updates
    t_cols = target.columns
    u_cols = [c for c in upd.columns if c not in keys]
    new_cols = [c for c in u_cols if c not in t_cols]
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in t_cols])
    u = upd.select(*[F.col(c).alias(f"u__{c}") for c in upd.columns],
                   F.lit(True).alias("u__matched"))
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"t__{k}").eqNullSafe(F.col(f"u__{k}")) for k in keys])
    joined = t.join(u, cond, "full_outer")
    hit = F.col("u__matched").isNotNull()
    if newer_on is not None:
        stored = F.col(f"t__{newer_on}")
        hit = hit & (stored.isNull() | (F.col(f"u__{newer_on}") >= stored))
    out = []
    for c in t_cols:
        dtype = target.schema[c].dataType
        if c in keys or c in u_cols:
            out.append(F.when(hit, F.col(f"u__{c}").cast(dtype))
                        .otherwise(F.col(f"t__{c}")).alias(c))
        else:
            out.append(F.col(f"t__{c}").alias(c))
    for c in new_cols:
        out.append(F.when(hit, F.col(f"u__{c}")).alias(c))
    return joined.select(*out)


def _stage(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    path = f"{checkpoint_root(spark)}/modtrace-staging/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def _merge_partitions(target: DataFrame, updates: DataFrame, keys: list[str],
                      partition_by: list[str], touched: list[tuple], newer_on: str | None,
                      path: str) -> None:
    """Merge into the touched partitions only and replace them in place.

    The literal partition filter prunes the target scan; the dynamic
    partition overwrite replaces exactly the partitions the merge produced,
    committing through Spark's own staging folder.  The ``rebalance`` hint
    lets adaptive execution gather each partition value into few tasks (few
    files per partition) while still splitting an oversized one.
    """
    cond = F.lit(True)
    for c, values in zip(partition_by, map(set, zip(*touched))):
        # With several partition columns this can read partitions beyond the touched
        # ones; they are written back as they were.
        known = F.col(c).isin(list(values - {None}))
        cond = cond & (known | F.col(c).isNull() if None in values else known)
    merged = merge_rows(target.where(cond), updates, keys, dedupe=False, newer_on=newer_on)
    merged = merged.select(*[c for c in merged.columns if c not in partition_by], *partition_by)
    if set(merged.columns) - set(target.columns):
        record_schema(target.sparkSession, path, merged.schema)
    (merged.hint("rebalance", *partition_by).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(path))


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table with all its columns, or None if it was never written."""
    schema = stored_schema(spark, path)
    if schema is not None and path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


# Keyed tables without a natural partition column (the text mirrors of
# dimension-sized operational tables) are split into this many hash buckets
# of the key, stored as a hidden partition column.  The count is part of
# the table layout and must not change for an existing table.
KEY_BUCKETS = 16
BUCKET_COL = "_key_bucket"


def key_bucket(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(KEY_BUCKETS)).cast("int")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """A keyed table as its users see it (without the hidden bucket column)."""
    schema = stored_schema(spark, path)
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    return df.drop(BUCKET_COL)


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                 order_by: list[str] | None = None,
                 partition_by: list[str] | None = None,
                 newer_on: str | None = None,
                 partitions: list[tuple] | None = None,
                 unique_keys: bool = False) -> None:
    """Insert or replace ``updates`` by ``keys`` in the Parquet table at ``path``.

    ``partition_by`` columns must be functions of the key (a key never moves
    between partitions).  Without them the table is partitioned by a hidden
    hash bucket of the key, so every upsert is a dynamic partition
    overwrite: stored files are replaced only when the write commits, and
    only the buckets the updates touch are rewritten.  When the caller knows
    which partition values the updates can touch (a link window spans known
    test days), it passes them as ``partitions`` and the merge runs as a
    single job; otherwise the updates are staged once in the shared
    checkpoint folder and their partition values read from the copy.
    ``unique_keys`` skips the one-update-per-key step when the caller
    guarantees it (linked test ids are unique by construction).  Creates
    the table on first use.
    """
    def one_per_key(df: DataFrame) -> DataFrame:
        out = df if unique_keys else latest_update(df, keys, order_by)
        return out.withColumn(BUCKET_COL, key_bucket(keys)) if hidden else out

    hidden = not partition_by
    partition_by = partition_by or [BUCKET_COL]
    target = read_existing(spark, path)
    if target is None:
        first = one_per_key(updates).hint("rebalance", *partition_by)
        record_schema(spark, path, first.schema)
        first.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    if hidden and BUCKET_COL not in target.columns:
        raise ValueError(f"{path} is not a keyed table written by upsert_table")
    if partitions is not None and not hidden:
        if partitions:
            _merge_partitions(target, one_per_key(updates), keys,
                              partition_by, partitions, newer_on, path)
        return
    staged, stage_path = _stage(spark, one_per_key(updates), "updates")
    # The touched partition values are bounded by the partition count
    # (days, plants, buckets), not by the data, so they are collected and
    # turned into a literal filter that prunes the target scan.
    touched = [tuple(r) for r in staged.select(*partition_by).distinct().collect()]
    if touched:
        _merge_partitions(target, staged, keys, partition_by, touched, newer_on, path)
    # Only a successful merge removes the staged updates; after a failure
    # they stay in the checkpoint folder for inspection and reruns.
    remove_own_path(spark, stage_path)


def write_keyed(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write a new keyed table (one row per key) in the layout upserts expect."""
    bucketed = df.withColumn(BUCKET_COL, key_bucket(keys))
    record_schema(df.sparkSession, path, bucketed.schema)
    (bucketed.hint("rebalance", BUCKET_COL)
     .write.mode("overwrite").partitionBy(BUCKET_COL).parquet(path))
