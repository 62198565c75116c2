"""Quality classifier: gradient-boosted trees over statistics of each document.

A forest is fitted on a bounded sample of labelled documents and then scores
every whole text.  Only the text feeds a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .boosted_trees import Forest, fit_forest
from .common import fold_of

#: Most labelled documents that a fit takes.
TRAINING_DOCUMENTS = 20_000
#: Labelled documents in this fold of three are kept out of every fit.
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1

_CHARACTER_KINDS = (b"#*$%&<>", b"|", b"!", b"?", b".", b",", b"0123456789",
                    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"{}[]()=;_/\\@~^")


def text_statistics(text: bytes | None) -> list[float]:
    """What the trees see of one text; all zero for NULL, empty or blank ones."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    size, count = len(text), len(words)
    kinds = [(size - len(text.translate(None, kind))) / size for kind in _CHARACTER_KINDS]
    lines = [line for line in text.split(b"\n") if line.strip()]
    same_as_next = sum(map(bytes.__eq__, words, words[1:]))
    return [*kinds, np.log1p(count), size / count, len(set(words)) / count ** 0.8,
            same_as_next / count, len(lines) / count, 1 - len(set(lines)) / len(lines),
            sum(line.rstrip()[-1:] in b".!?:;\"'" for line in lines) / len(lines)]


STATISTICS = len(_CHARACTER_KINDS) + 7


def _statistics_rows(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts.to_pylist()]).reshape(-1, STATISTICS)


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        most: int = TRAINING_DOCUMENTS) -> Forest:
    """Fit on at most ``most`` labelled documents outside the held-out fold.

    The sample takes the documents with the lowest hashes of their id.  Rows
    without an id, text or label are no examples.
    """
    chosen = (labels.select("doc_id", "quality").dropna()
              .where(fold_of("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD)
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    # At most ``most`` rows, so texts need not be shuffled to find the examples.
    examples = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).dropna()
                .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("double")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(_statistics_rows(batch.column(1)).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, batch.column(2)],
                                             ["doc_id", "rows", "quality"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    seen = (examples.mapInArrow(measure, f"doc_id {ids}, rows array<double>, quality double")
            .toPandas().sort_values(["doc_id", "quality"]))
    return fit_forest(np.array(seen["rows"].tolist()).reshape(-1, STATISTICS),
                      seen["quality"].to_numpy(float))


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id, score`` for every row: how likely its text is of good quality.

    NULL and empty texts are scored like any other, from statistics of zero.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.predict(_statistics_rows(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)],
                                             ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(score, f"doc_id {ids}, score double"))


def keep_good_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """The rows of ``docs`` whose text scores at least 0.5, columns unchanged."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(forest.predict(_statistics_rows(pa.Array.from_pandas(texts))))

    return docs.where(score(F.col("text").cast("binary")) >= 0.5)


def quality_scores_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Score every document with a model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    forest = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, forest).select(
        "doc_id", (fold_of("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
