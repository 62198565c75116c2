"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``k`` lowest hashes.
Similar documents retain many of the same values, so inverted lists of retained values
bring them together, the union of two sketches estimates their similarity, and only
the pairs that may pass are compared on their whole sets.

Large groups need not be compared pair by pair, as only components matter:

1. Texts with equal shingle sets are one class, and one document stands for it.
2. A class can only have a link if enough of its sketch is retained elsewhere too.
   Classes that merely share a passage with others end here.
3. Each class is compared with one hub, the member of its lists whose values are most
   widespread.  In a group of edited copies that is the text closest to the original.
4. What the hubs have not joined is compared list by list, in blocks of bounded size.
   Members of a list's largest component meet only the others, never each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import gram_hashes, sorted_runs, word_hashes, work_table
from .components import connected_components

SHINGLE_WORDS = 5
#: Documents are linked from this Jaccard similarity on, in percent.
SIMILARITY_PERCENT = 85
#: Retained values per class, and those that show whether others retain them too.
SKETCH_VALUES = 256
SAMPLE_VALUES = 32
#: Chance at most that the sample, or the inverted lists, lose a link at the lowest similarity.
LOSS = 1e-6
#: Standard errors by which an estimate may fall short of the similarity asked for.
SLACK = 4.5
#: Members of a block; lists and hubs with more are split.
BLOCK = 512


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle as a whole."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(gram_hashes(word_hashes(words), min(size, len(words))))


def listed_values(percent: int) -> int:
    """How many retained values need an inverted list, so that a link rarely escapes them all."""
    return next(n for n in range(1, SKETCH_VALUES + 1)
                if (1 - percent / 100) ** n <= LOSS or n == SKETCH_VALUES)


def least_shared(percent: int) -> float:
    """Share of the sample that others must retain; a linked class rarely falls short of it."""
    similar, below = percent / 100, 0.0
    for n in range(SAMPLE_VALUES):
        below += comb(SAMPLE_VALUES, n) * similar ** n * (1 - similar) ** (SAMPLE_VALUES - n)
        if below > LOSS:
            return n / SAMPLE_VALUES
    return 1.0


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of signed 64-bit integers with the same bits."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(offsets, flat.view(np.int64))


def _sample_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                      pa.binary()),
             _lists([s[:SAMPLE_VALUES] for s in sets])],
            ["doc_id", "n_shingles", "digest", "sample"])


def _full_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [shingle_set(t)[:SKETCH_VALUES] for t in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, _lists(sketches)],
                                         ["node", "n_shingles", "spread", "text", "sketch"])


def _linkable_classes(docs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``node, n_shingles, spread, text, sketch`` of the classes that may have links.

    ``node`` is the class's smallest document, ``spread`` tells how widespread its values
    are.
    """
    classes = (sketches.where("digest IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                    F.first("sample").alias("sample")))
    values = classes.select("node", "n_shingles", F.size("sample").alias("retained"),
                            F.explode("sample").alias("value"))
    shared = work_table(values.groupBy("value").count().where("count > 1"), "shared-values")
    chosen = (values.join(shared, "value").groupBy("node", "n_shingles", "retained")
              .agg(F.count("*").alias("shared"), F.sum("count").alias("spread"))
              .where(F.col("shared") >= least_shared(percent) * F.col("retained"))
              .select("node", "n_shingles", "spread"))
    texts = (docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text"))
             .join(chosen, "node").select("node", "n_shingles", "spread", "text"))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return work_table(texts.mapInArrow(_full_sketches, f"node {ids}, n_shingles bigint, spread bigint, "
                                       "text binary, sketch array<bigint>"), "linkable-texts")


def _confirmed(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole shingle sets are similar enough, as a table.

    All partners of an ``a`` follow it in one sorted run, so its set is built once; runs of
    more than about ``BLOCK`` partners are split.
    """
    texts = classes.select("node", "text")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"))
    heads = dealt.select("a", "part").distinct().join(texts.withColumnRenamed("node", "a"), "a")
    rows = (dealt.join(texts.withColumnRenamed("node", "b"), "b").select("a", "part", "b", "text")
            .union(heads.select("a", "part", F.lit(None).cast(pairs.schema["b"].dataType), "text")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for b, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                shingles = shingle_set(text)
                if b is None:
                    head = shingles
                both = len(np.intersect1d(head, shingles, assume_unique=True))
                keep.append(b is not None
                            and 100 * both >= percent * (len(head) + len(shingles) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.schema["a"].dataType.simpleString()
    return work_table(rows.repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
                      .mapInArrow(compare, f"a {ids}, b {ids}"), "links")


def _hub_pairs(listed: DataFrame) -> DataFrame:
    """Each class with the most widespread class that it shares a list with."""
    place = F.struct(F.col("spread"), (-F.col("node")).alias("node"))
    hubs = listed.groupBy("value").agg(F.max(place).alias("hub"), F.count("*").alias("n")).where("n > 1")
    return (listed.join(hubs, "value").groupBy("node").agg((-F.max("hub")["node"]).alias("a"))
            .where("a != node").select("a", F.col("node").alias("b")))


def _overlaps(sketches: list[np.ndarray], below: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values each two sketches share, and how many of these lie below ``below``."""
    values, column, counts = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    common = counts[column] > 1
    row, column = row[common], (np.cumsum(counts > 1) - 1)[column[common]]
    values = values[counts > 1]
    shared = np.zeros((2, len(sketches), len(sketches)), np.float32)
    low = int(np.searchsorted(values, below))
    for first, last, part in ((0, low, 1), (low, len(values), 0)):
        for at in range(first, last, 4096):
            here = (column >= at) & (column < min(at + 4096, last))
            marks = np.zeros((len(sketches), min(4096, last - at)), np.float32)
            marks[row[here], column[here] - at] = 1
            shared[part] += marks @ marks.T
    return shared[0] + shared[1], shared[1]


def _candidates(run: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Pairs of one block that may be similar enough and are not joined yet.

    A pair is given out only in the list of the lowest value that both retain.
    """
    nodes, components, sizes, sides = (run[c].to_numpy() for c in
                                       ("node", "component", "n_shingles", "side"))
    across = run["across"][0].as_py()
    if components.min() == components.max() or across and sides.min() == sides.max():
        return []
    sketches = [np.array(s, np.int64).view(np.uint64) for s in run["sketch"].to_pylist()]
    value = np.array(run["value"][0].as_py(), np.int64).view(np.uint64)
    shared, lower = _overlaps(sketches, value)
    kept = np.array([len(s) for s in sketches])
    similar = percent / 100
    possible = ((lower == 0) & (components[:, None] != components)
                & (np.minimum.outer(sizes, sizes) >= similar * np.maximum.outer(sizes, sizes) - 1e-9)
                & (shared >= (similar - 0.25) * np.minimum.outer(kept, kept)))
    if across:
        possible &= sides[:, None] != sides
    found = []
    for i, j in zip(*np.nonzero(np.triu(possible, 1))):
        x, y = sketches[i], sketches[j]
        whole_x, whole_y = sizes[i] == kept[i], sizes[j] == kept[j]
        top = min(x[-1] if not whole_x else _ALL, y[-1] if not whole_y else _ALL)
        union = (np.searchsorted(x, top, "right") + np.searchsorted(y, top, "right") - shared[i, j])
        slack = 0 if whole_x and whole_y else SLACK * np.sqrt(union * similar * (1 - similar))
        if shared[i, j] >= similar * union - slack - 1e-6:
            found.append((int(nodes[i]), int(nodes[j])))
    return found


_ALL = np.uint64(2 ** 64 - 1)


def _blocks_to_compare(listed: DataFrame, joined: DataFrame) -> DataFrame:
    """Members of lists that hold several components, dealt to the blocks that compare them.

    In a list of more than ``BLOCK`` members, those of the largest component are never dealt to
    each other's blocks: if a few members are left out of a large group, each of the group
    goes only to the blocks of these few.
    """
    labelled = (listed.join(joined, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    largest = F.max(F.struct("n", "component"))
    lists = (labelled.groupBy("value", "component").agg(F.count("*").alias("n"))
             .groupBy("value").agg(F.count("*").alias("components"), F.sum("n").alias("members"), largest.alias("top"))
             .where("components > 1")
             .withColumn("top", F.when(F.col("members") > BLOCK, F.col("top")))
             .withColumn("top_blocks", F.coalesce(F.ceil(F.col("top.n") / BLOCK), F.lit(0)))
             .withColumn("blocks", F.ceil((F.col("members") - F.coalesce("top.n", F.lit(0))) / BLOCK))
             .select("value", F.col("top.component").alias("top"), "top_blocks", "blocks"))
    in_top, place = F.col("component").eqNullSafe(F.col("top")), F.xxhash64("node")
    every = F.col("blocks") + F.col("top_blocks")
    own = F.when(in_top, F.col("blocks") + F.pmod(place, "top_blocks")).otherwise(F.pmod(place, "blocks"))
    others = F.sequence(F.lit(0).cast("bigint"), F.when(in_top, F.col("blocks")).otherwise(every) - 1)
    return (labelled.join(lists, "value").withColumn("side", own).withColumn("other", F.explode(others))
            .select("value", (F.least("side", "other") * every + F.greatest("side", "other")).alias("block"),
                    "side", (F.col("side") != F.col("other")).alias("across"),
                    "node", "component", "n_shingles", "sketch"))


def _remaining_pairs(listed: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Likely pairs, ``a, b``, of classes that share a list but no component."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in sorted_runs(batches, ["value", "block"]):
            if found := _candidates(run, percent):
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*found)], ["a", "b"])

    ids = listed.schema["node"].dataType.simpleString()
    return (_blocks_to_compare(listed, joined)
            .repartition("value", "block").sortWithinPartitions("value", "block")
            .mapInArrow(search, f"a {ids}, b {ids}"))


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row with a ``doc_id``.

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``percent``; ``component_id`` is the smallest ``doc_id`` that links lead to, and that
    document is kept.  NULL, empty and blank texts have no shingles and no links.  Rows
    that repeat a ``doc_id`` share its fate.  ``doc_id`` must be an integer.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.where("doc_id IS NOT NULL")
    sketches = work_table(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        _sample_sketches, f"doc_id {ids}, n_shingles bigint, digest binary, sample array<bigint>"), "sketches")
    classes = _linkable_classes(docs, sketches, percent)
    listed = classes.select("node", "n_shingles", "spread", "sketch",
                            F.explode(F.slice("sketch", 1, listed_values(percent))).alias("value"))
    links = _confirmed(_hub_pairs(listed), classes, percent)
    joined = connected_components(links)
    more = _confirmed(work_table(_remaining_pairs(listed, joined, percent), "pairs"), classes, percent)
    joined = connected_components(links.union(more))
    copies = work_table(sketches.where("digest IS NOT NULL").groupBy("digest")
                        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n")).where("n > 1")
                        .select("digest", "node"), "copies")
    component = F.coalesce("component", "node")
    return (sketches.select("doc_id", "n_shingles", "digest").join(copies, "digest", "left")
            .withColumn("node", F.coalesce("node", "doc_id")).join(joined, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group, columns unchanged.

    Of rows with the same ``doc_id`` and text, one stays.
    """
    dropped = near_duplicate_groups(docs, percent).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
