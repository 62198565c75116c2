"""Token counts by source, language and tokenizer version, maintained from changes.

Changes arrive as signed rows: ``+1`` for a document version that is now there,
``-1`` for one that is gone; a revised document sends both.  Every batch is summed
once and stored under its id.  The totals are the sum over batches, so no batch
ever touches earlier ones, and committing a batch again changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace, path_exists
from ..sources.tables import read_table
from .byte_bpe import _worker_bpe, read_ranks

GROUP = ["source", "lang", "tokenizer_version"]
DELTA_SCHEMA = ("source string, lang string, tokenizer_version string, "
                "n_documents bigint, n_tokens bigint")
COMMIT_SCHEMA = "batch_id string, committed_at timestamp, folder string"


def tokenizer_version(rank_file: bytes) -> str:
    """A short name that changes whenever the vocabulary does."""
    return hashlib.sha256(rank_file).hexdigest()[:12]


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed rows that turn the documents of ``before`` into those of ``after``.

    Rows equal in ``doc_id, text, source, lang`` cancel out; of repeated rows only
    the surplus is left.
    """
    columns = ["doc_id", "text", "source", "lang"]
    both = (before.select(*columns, F.lit(-1).alias("sign"))
            .unionByName(after.select(*columns, F.lit(1).alias("sign"))))
    return (both.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign != 0"))


def batch_deltas(changes: DataFrame, rank_file: bytes) -> DataFrame:
    """The signed rows summed by group.

    A NULL or empty text counts as a document without tokens; NULL sources and
    languages form groups of their own.
    """
    shared = changes.sparkSession.sparkContext.broadcast(rank_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker_bpe(shared.value)
        for batch in batches:
            sizes = [len(bpe.encode_packed(t or "")) // 4 for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sizes, pa.int64())],
                                             ["source", "lang", "sign", "n_tokens"])

    rows = changes.select("text", F.col("source").cast("string"), F.col("lang").cast("string"),
                          F.col("sign").cast("bigint").alias("sign"))
    return (rows.mapInArrow(count, "source string, lang string, sign bigint, n_tokens bigint")
            .withColumn("tokenizer_version", F.lit(tokenizer_version(rank_file)))
            .groupBy(*GROUP).agg(F.sum("sign").alias("n_documents"),
                                 F.sum(F.col("n_tokens") * F.col("sign")).alias("n_tokens")))


def _commits(spark: SparkSession, store: str) -> dict[str, str]:
    """Batch id -> folder of its deltas; the earliest record of a batch counts."""
    if not path_exists(spark, f"{store}/commits"):
        return {}
    log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/commits")
    first = log.groupBy("batch_id").agg(F.min(F.struct("committed_at", "folder")).alias("first"))
    return {r["batch_id"]: r["first"]["folder"] for r in first.collect()}


def commit_batch(store: str, batch_id: str, changes: DataFrame, rank_file: bytes) -> bool:
    """Add one batch of changes to the totals in ``store``; False if it was there already.

    The deltas are written first and count only once the commit log names them.  A
    run that dies in between leaves files that nothing refers to, and a second
    record of the same batch is ignored.
    """
    spark = changes.sparkSession
    if batch_id in _commits(spark, store):
        return False
    folder = f"deltas/{uuid.uuid4().hex}"
    batch_deltas(changes, rank_file).write.parquet(f"{store}/{folder}")
    (spark.range(1).select(F.lit(batch_id).alias("batch_id"),
                           F.current_timestamp().alias("committed_at"),
                           F.lit(folder).alias("folder"))
     .write.mode("append").parquet(f"{store}/commits"))
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by group over all committed batches; empty groups are left out."""
    folders = [f"{store}/{folder}" for folder in _commits(spark, store).values()]
    if not folders:
        return spark.createDataFrame([], DELTA_SCHEMA)
    return (spark.read.schema(DELTA_SCHEMA).parquet(*folders).groupBy(*GROUP)
            .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
            .where("n_documents != 0 OR n_tokens != 0"))


def token_totals_job(spark: SparkSession, data_dir: str | None, store: str | None = None,
                     batch_id: str = "first load", tokenizer_dir: str | None = None) -> DataFrame:
    """Load all documents as one batch of ``store`` (default: a new one); return the totals."""
    store = store or new_workspace(spark, "token-counts")
    docs = read_table(spark, data_dir, "documents").select("text", "source", "lang",
                                                           F.lit(1).alias("sign"))
    commit_batch(store, batch_id, docs, read_ranks(tokenizer_dir))
    return token_totals(spark, store)
