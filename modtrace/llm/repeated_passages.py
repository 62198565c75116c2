"""Removing passages that occur earlier in the corpus, by super-k-mer partitioning.

A window is a run of ``WINDOW_WORDS`` words.  Its minimiser is the lowest hash among the
shorter runs inside it, so equal windows have equal minimisers, and neighbouring windows
mostly share theirs.  Consecutive windows with one minimiser travel as one packed
string to the minimiser's bucket.  There the strings are sorted by their place in the corpus
and their windows compared word by word, which tells the first occurrence of each.

Only minimisers that occur twice can hold a repeated window, so first a table of their
hashes is counted and the text of all others stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import WORD_GAP, gram_hashes, sorted_runs, word_hashes, word_list, work_table

WINDOW_WORDS = 20
MINIMISER_WORDS = 5
#: Most windows in one packed string.
LONGEST_RUN = 256
#: Super-k-mers from which on a minimiser's windows are spread over buckets of their own.
CROWDED = 10_000
#: Windows of crowded minimisers that a task remembers to send each only once.
REMEMBERED_WINDOWS = 100_000


def super_kmers(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a minimiser: its hash, first window, number of windows,
    and whether the document holds the minimiser more than once."""
    grams = gram_hashes(word_hashes(words), MINIMISER_WORDS)
    windows = len(words) - WINDOW_WORDS + 1
    if windows <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, bool))
    least, width = grams, 1
    while width < WINDOW_WORDS - MINIMISER_WORDS + 1:
        step = min(width, WINDOW_WORDS - MINIMISER_WORDS + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    sizes = np.diff(np.append(starts, windows))
    if sizes.max() > LONGEST_RUN:
        pieces = -(-sizes // LONGEST_RUN)
        place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + place * LONGEST_RUN
        sizes = np.diff(np.append(starts, windows))
    ordered = np.sort(grams)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return least[starts], starts, sizes, np.isin(least[starts], again)


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            found = [super_kmers((t or b"").split()) for t in part.column(1).to_pylist()]
            minimiser, start, size, again = map(np.concatenate, zip(*found))
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(minimiser.view(np.int64)), part.column(0).take(pa.array(rows)),
                 pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(1 + again.astype(np.int64))],
                ["minimiser", "doc_id", "start", "size", "weight"])


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed strings of the listed super-k-mers, with their buckets.

    A crowded minimiser's windows go out one by one, to buckets by their own hash, and of
    equal ones only the earliest that the task has seen since it last sent them.
    """
    single: dict[bytes, tuple[int, int]] = {}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        bucket, doc, start, packed = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(bucket, np.uint64).view(np.int64)), pa.array(doc, pa.int64()),
             pa.array(start, pa.int32()), pa.array(packed, pa.binary())],
            ["bucket", "doc_id", "start", "packed"])

    def singles() -> list[tuple]:
        rows = [(xxhash.xxh64_intdigest(w), *place, w) for w, place in single.items()]
        single.clear()
        return rows

    for batch in batches:
        rows: list[tuple] = []
        for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.split()
            for run in runs:
                start, stop = run["start"], run["start"] + run["size"]
                if run["crowded"]:
                    for at in range(start, stop):
                        window = b" ".join(words[at:at + WINDOW_WORDS])
                        if (doc, at) <= single.get(window, (doc, at)):
                            single[window] = doc, at
                else:
                    rows.append((run["minimiser"] % 2 ** 64, doc, start,
                                 b" ".join(words[start:stop + WINDOW_WORDS - 1])))
            if len(single) > REMEMBERED_WINDOWS:
                rows += singles()
            if len(rows) > 20_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)
    if single:
        yield batch_of(singles())


def _first_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occur nowhere earlier, from strings sorted by bucket and place."""
    out: list[tuple[int, int, int]] = []
    for run in sorted_runs(batches, ["bucket"]):
        seen: set[bytes] = set()
        for doc, start, packed in zip(*(run[c].to_pylist() for c in ("doc_id", "start", "packed"))):
            blanks = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist()
            begins, ends = [0, *(b + 1 for b in blanks)], [*blanks, len(packed)]
            since = None
            for i, (begin, end) in enumerate(zip(begins, ends[WINDOW_WORDS - 1:])):
                window = packed[begin:end]
                if window in seen:
                    if since is not None:
                        out.append((doc, start + since, i - since))
                        since = None
                else:
                    seen.add(window)
                    since = i if since is None else since
            if since is not None:
                out.append((doc, start + since, len(ends) - WINDOW_WORDS + 1 - since))
        if len(out) > 20_000:
            yield _ranges(out)
            out = []
    if out:
        yield _ranges(out)


def _ranges(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32()))],
        ["doc_id", "start", "size"])


def covered_words(count: int, runs: list[dict], firsts: list[dict]) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``runs`` that is not in ``firsts``."""
    repeated = np.zeros(count, bool)
    for ranges, value in ((runs, True), (firsts, False)):
        for r in ranges:
            repeated[r["start"]:r["start"] + r["size"]] = value
    edge = np.zeros(count + WINDOW_WORDS, np.int64)
    edge[:count] += repeated
    edge[WINDOW_WORDS:] -= repeated
    return edge.cumsum()[:count] > 0


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, runs, firsts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            gone = 0
            if runs:
                words = text.split()
                covered = covered_words(len(words), runs, firsts or [])
                gone = int(covered.sum())
            if gone:
                text = _without(text, words, covered)
            texts.append(text)
            removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()), pa.array(removed, pa.int64()),
             pa.array([crc32(t or b"") for t in batch.column(1).to_pylist()], pa.int64())],
            ["doc_id", "kept_text", "n_removed", "text_crc32"])


def _without(text: bytes, words: list[bytes], covered: np.ndarray) -> bytes:
    """The text without the covered words and the white space before each of them."""
    out, at, since = [], 0, 0
    for word, gone in zip(words, covered.tolist()):
        begin = text.index(word, at)
        if gone:
            out.append(text[since:at])
            since = begin + len(word)
        at = begin + len(word)
    out.append(text[since:])
    return b"".join(out).strip(b" \t\n\r\v\f")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, kept_text, n_removed, text_crc32`` for every row with a ``doc_id``.

    A word goes if a window of ``WINDOW_WORDS`` words around it also starts earlier: in a
    document with a smaller ``doc_id``, or further up in the same one.  Windows are judged
    on the texts as they came.  Texts that lose nothing stay as they are, NULL included;
    texts shorter than a window have none.  ``doc_id`` must be an integer; rows that repeat one count
    as copies of that document, which lose and keep the same.  ``text_crc32`` tells texts as they came apart.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    index = work_table(texts.mapInArrow(
        _index, "minimiser bigint, doc_id bigint, start int, size int, weight bigint"), "super-kmers")
    repeated = work_table(index.groupBy("minimiser").agg(F.sum("weight").alias("weight"))
                          .where("weight > 1"), "minimisers")
    runs = work_table(index.join(repeated.withColumnRenamed("weight", "total"), "minimiser").groupBy("doc_id")
                      .agg(F.collect_list(F.struct("minimiser", "start", "size",
                                                   (F.col("total") > CROWDED).alias("crowded"))).alias("runs")), "runs")
    packed = texts.join(runs, "doc_id").mapInArrow(
        _pack, "bucket bigint, doc_id bigint, start int, packed binary")
    firsts = (packed.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "start")
              .mapInArrow(_first_windows, "doc_id bigint, start int, size int")
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("firsts")))
    marked = runs.select("doc_id", F.transform("runs", lambda r: F.struct(r["start"], r["size"])).alias("runs"))
    return (texts.join(marked.join(firsts, "doc_id", "left"), "doc_id", "left")
            .select("doc_id", "text", "runs", "firsts")
            .mapInArrow(_cut, "doc_id bigint, kept_text binary, n_removed bigint, text_crc32 bigint")
            .withColumn("kept_text", F.col("kept_text").cast("string")))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; other columns stay.

    ``n_chars``, where present, is brought up to date.  Repeated rows stay repeated.  Rows
    that share a ``doc_id`` but not the text are left as they are.
    """
    cut = (remove_repeated_passages(docs)
           .groupBy("doc_id").agg(F.max(F.when(F.col("n_removed") > 0, F.col("kept_text"))).alias("kept_text"),
                                  F.min("text_crc32").alias("least"), F.max("text_crc32").alias("most"))
           .where("kept_text IS NOT NULL AND least = most"))
    source, found = docs.alias("source"), cut.alias("found")
    same = F.col("source.doc_id") == F.col("found.doc_id")
    kept, changed = F.col("found.kept_text"), {"text": F.coalesce("found.kept_text", "source.text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(kept.isNotNull(), F.char_length(kept).cast(kind)).otherwise(F.col("source.n_chars"))
    return source.join(found, same, "left").select(
        *[changed.get(c, F.col(f"source.`{c}`")).alias(c) for c in docs.columns])


def repeated_passages_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Cut repeated passages from all documents; report sizes and digests of what is kept."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), WORD_GAP, " "))
    return cut.select("doc_id", kept.alias("kept"), "n_removed").select(
        "doc_id", (F.size(word_list("kept")) + F.col("n_removed")).cast("bigint").alias("n_words"),
        "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
