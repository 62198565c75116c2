"""What several corpus operators share: words, hashes, work tables, sorted runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace, remove_own_path

#: What separates words: ASCII white space, as ``bytes.split`` takes it.
WORD_GAP = "[ \\t-\\r]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

#: Work tables made inside each open ``short_lived_tables`` block.
_open_blocks: list[list[str]] = []


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def word_list(text: str | Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def work_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below ``spark.checkpoint.dir`` and read again.

    Cuts the lineage, so that later steps neither repeat the work nor depend
    on the executors that did it.
    """
    spark: SparkSession = df.sparkSession
    path = new_workspace(spark, label)
    for block in _open_blocks[-1:]:
        block.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the work tables made inside the block when it is done.

    What was computed from them must be stored by then.  A block that fails leaves them.
    """
    made: list[str] = []
    _open_blocks.append(made)
    try:
        yield
    finally:
        _open_blocks.remove(made)
    for path in made:
        remove_own_path(spark, path)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of the words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A well mixed 64-bit hash for every run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for j in range(size):
        out = out * _STEP + hashes[j:j + count]
    out ^= out >> np.uint64(29)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out


def sorted_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows that agree on ``keys``, from batches sorted by them.

    Only one run is held at a time, also when it spans several batches.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            key = tuple(c[lo] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)
