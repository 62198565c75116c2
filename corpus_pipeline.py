"""From raw documents to training tokens, stage by stage.

Each stage takes what the one before kept, as a table of documents, and the last
returns the tokens.  Every stage's result is stored, so a run that stopped can go on after its
last finished stage; results and work tables that are no longer needed go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from modtrace.llm.benchmark_overlap import drop_leaking_documents
from modtrace.llm.byte_bpe import encode_documents, read_ranks
from modtrace.llm.common import short_lived_tables
from modtrace.llm.near_duplicates import drop_near_duplicates
from modtrace.llm.quality_model import keep_good_documents, train_quality_model
from modtrace.llm.repeated_passages import drop_repeated_passages
from modtrace.session import new_workspace, read_text, remove_own_path, write_text
from modtrace.sources.tables import read_table

#: Documents are copies from this share of common shingles on, in percent.
COPY_PERCENT = 80


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str | None) -> DataFrame:
    """Drop the documents that a classifier, trained on ``labels``, takes for poor ones."""
    return keep_good_documents(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str | None) -> DataFrame:
    """Keep one document of each group of near-duplicates, edited copies included."""
    return drop_near_duplicates(docs, COPY_PERCENT)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str | None) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts."""
    return drop_repeated_passages(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str | None) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    return drop_leaking_documents(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str | None) -> DataFrame:
    """Turn the texts into token ids."""
    return encode_documents(docs, read_ranks())


STAGES = [("quality classifier", keep_quality), ("near-duplicates", drop_copies),
          ("repeated passages", cut_repeats), ("benchmark decontamination", drop_leaks),
          ("byte-level BPE", encode)]


def _finished(spark: SparkSession, workspace: str) -> tuple[int, str]:
    """How many stages a workspace has behind it, and where the last one's result is."""
    for stage in range(len(STAGES), 0, -1):
        place = read_text(spark, f"{workspace}/finished-{stage}.txt")
        if place and place.endswith("\n"):
            return stage, place.strip()
    return 0, ""


def run(spark: SparkSession, data_dir: str | None, workspace: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; returns ``doc_id, token_ids``.

    Results are stored in ``workspace``, by default a new folder below ``spark.checkpoint.dir``.
    Given the workspace of a run that stopped, only the stages that it lacks are run.
    """
    workspace = workspace or new_workspace(spark, "corpus")
    done, last = _finished(spark, workspace)
    docs = spark.read.parquet(last) if done else read_table(spark, data_dir, "documents")
    own = None
    for number, (_, stage) in enumerate(STAGES[done:], done + 1):
        place = f"{workspace}/stage-{number}-{uuid.uuid4().hex[:12]}"
        with short_lived_tables(spark):
            stage(spark, docs, data_dir).write.parquet(place)
        write_text(spark, f"{workspace}/finished-{number}.txt", f"{place}\n")
        docs = spark.read.parquet(place)
        if own:
            remove_own_path(spark, own)
        own = place
    return docs
