"""Dealing documents to shards by jump consistent hashing.

A key starts in shard 0 and jumps ahead to higher and higher shard numbers, each
jump drawn from a generator that the key alone seeds; the last jump below the
number of shards is its place.  No table of shards is needed, and appending a
shard moves only the keys whose next jump lands in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table

SHARDS = 16
#: Keys jump about ln(shards) times.  More jumps than this have a chance below 1e-60 for
#: any number of shards; such a row would fail instead of landing in a wrong shard.
MOST_JUMPS = 128
#: Parts of each shard that are numbered side by side.
SLOT_SLICES = 1024


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key."""
    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        ahead = F.floor((state["next"] + 1) * F.lit(float(2 ** 31)) / draw).cast("bigint")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), ahead.alias("next")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: F.when(s["next"] >= shards, s["at"]).otherwise(
        F.raise_error(F.lit("a key jumped too often")))).cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` for every row.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` numbers each shard's rows from
    0 without gaps, and ``grown_shard`` is the shard once another one is appended.  A
    NULL text counts as empty.  Rows that repeat a ``doc_id``, or have none, share a
    shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       jump_hash(F.col("doc_id"), shards).alias("shard"),
                       jump_hash(F.col("doc_id"), shards + 1).alias("grown_shard"),
                       F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_SLICES)).alias("slice"))
    # At most shards * SLOT_SLICES rows, whatever the input: small enough to broadcast.
    sizes = docs.select(jump_hash(F.col("doc_id"), shards).alias("shard"),
                        F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_SLICES)).alias("slice")
                        ).groupBy("shard", "slice").count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "size", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(within))
            .join(F.broadcast(starts), ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole documents into one folder per shard, ``shard=<n>``, below ``path``."""
    (docs.withColumn("shard", jump_hash(F.col("doc_id"), shards)).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))


def document_shards_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Place every document in one of 16 shards by its id."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")
