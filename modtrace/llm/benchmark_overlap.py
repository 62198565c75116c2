"""Finding benchmark passages in documents by greedy string tiling.

A document is compared with a benchmark item if the seeds that they share, runs of a few words,
hold enough of the item.
Then the longest matches are marked again and again, each word at most once, until none
of seed length is left.  The marked share of the item tells how much of it the document
holds, in whatever order its parts come.  Equal runs are found by running Karp-Rabin:
sums that give the hash of every run of a length at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

SEED_WORDS = 5
#: Share of an item's words, in percent, that a document must hold to count as a leak.
COVERAGE_PERCENT = 60
#: Characters of benchmark text that a task holds at once.  Larger benchmarks are searched
#: in parts of this size, each over all documents.
PART_CHARACTERS = 20_000_000

#: Items of fewer words than a seed count from so many words on, as a whole; still shorter ones
#: only where they are the whole text.
SHORTEST_PASSAGE = 3

#: Scripts that put no blanks between words: each of their letters counts as one.
_UNSPACED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
_find_words = re.compile(f"[{_UNSPACED}]|[^\\W{_UNSPACED}]+").findall
_BASE = np.uint64(0x9E3779B97F4A7C15)


def normal_words(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return _find_words((text or "").lower())


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` word ids, by binary doubling of shorter runs."""
    out, power, width, filled = None, ids * _BASE + np.uint64(1), 1, 0
    while length >> width.bit_length() - 1:
        if length & width:
            if out is None:
                out = power
            else:
                keep = len(power) - filled
                out = out[:keep] * _BASE ** np.uint64(width) + power[filled:] if keep > 0 else power[:0]
            filled += width
        if len(power) <= width:
            power = power[:0]
        else:
            power = power[:-width] * _BASE ** np.uint64(width) + power[width:]
        width *= 2
    return out


def _matches(text: np.ndarray, item: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Places where a run of ``length`` words is the same and not marked (0) anywhere."""
    if length > min(len(text), len(item)):
        return []
    item_at, text_at = _unmarked(item, length), _unmarked(text, length)
    item_runs, text_runs = run_hashes(item, length), run_hashes(text, length)
    places = defaultdict(list)
    for i in item_at.tolist():
        places[int(item_runs[i])].append(i)
    shared = text_at[np.isin(text_runs[text_at], item_runs[item_at])]
    return [(t, i) for t in shared.tolist() for i in places[int(text_runs[t])]
            if np.array_equal(text[t:t + length], item[i:i + length])]


def _unmarked(ids: np.ndarray, length: int) -> np.ndarray:
    """Where runs of ``length`` words without a mark begin."""
    marks = np.concatenate([[0], np.cumsum(ids == 0)])
    return np.flatnonzero(marks[length:] == marks[:-length])


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches ``(place in text, place in item, length)``, longest first.

    Word ids are positive.  Whether a length still has matches is monotone, so the longest
    is found by halving.
    """
    text, item = text.copy(), item.copy()
    tiles, longest = [], min(len(text), len(item))
    while True:
        low, high, best = shortest, longest, []
        while low <= high:
            length = (low + high) // 2
            if found := _matches(text, item, length):
                best, longest, low = found, length, length + 1
            else:
                high = length - 1
        if not best:
            return tiles
        for t, i in best:
            if text[t:t + longest].all() and item[i:i + longest].all():
                tiles.append((t, i, longest))
                text[t:t + longest] = 0
                item[i:i + longest] = 0


class BenchmarkIndex:
    """Benchmark items by the seeds that they hold, short ones by all their words."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in normal_words(text)]
            self.items.append((item_id, np.array(ids, np.uint64)))
        self.lengths = np.array([len(ids) for _, ids in self.items], np.int64)
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for n, (item_id, ids) in enumerate(self.items):
            if 0 < len(ids) < SEED_WORDS:
                self.short.setdefault(len(ids), {}).setdefault(tuple(ids.tolist()), []).append(item_id)
        self.own = [run_hashes(ids, SEED_WORDS) if len(ids) >= SEED_WORDS else ids[:0] for _, ids in self.items]
        seeds = np.concatenate([np.zeros(0, np.uint64), *self.own])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.owners = np.repeat(np.arange(len(self.own)), [len(s) for s in self.own])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(s)) for s in self.own)])[order]

    def _whole(self, ids: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Short items whose words stand together in a text."""
        found = []
        for size, items in self.short.items():
            if size < SHORTEST_PASSAGE:
                runs = {tuple(ids.tolist())}
            else:
                runs = set(zip(*(ids[at:len(ids) - size + at + 1].tolist() for at in range(size))))
            found += [(item_id, size, size, 1) for run in items.keys() & runs for item_id in items[run]]
        return found

    def _likely(self, seeds: np.ndarray, percent: int) -> np.ndarray:
        """Items of which shared ``seeds``, each given once, hold at least ``percent`` of the words."""
        first, last = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right"))
        count = last - first
        at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        owner, place = self.owners[at], self.places[at]
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        held = np.full(len(owner), SEED_WORDS)
        held[:-1] = np.where(owner[1:] == owner[:-1], np.minimum(place[1:] - place[:-1], SEED_WORDS), SEED_WORDS)
        return np.flatnonzero((100 * np.bincount(owner, held, len(self.items)) >= percent * self.lengths)
                              & (np.bincount(owner, minlength=len(self.items)) > 0))

    def leaks(self, text: str | None, percent: int) -> list[tuple[int, int, int, int]]:
        """``(item, covered words, words of the item, tiles)`` of the items in a text."""
        words = normal_words(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        found = self._whole(ids) if self.short and len(ids) else []
        if len(ids) < SEED_WORDS or not len(self.seeds):
            return found
        runs = run_hashes(ids, SEED_WORDS)
        first = np.searchsorted(self.seeds, runs)
        hits = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == runs)
        if not len(hits):
            return found
        for n in self._likely(np.unique(runs[hits]), percent).tolist():
            item_id, item = self.items[n]
            places = hits[np.isin(runs[hits], self.own[n])]
            tiles = greedy_tiles(_around(ids, places), item, SEED_WORDS)
            covered = sum(length for _, _, length in tiles)
            if 100 * covered >= percent * len(item):
                found.append((item_id, covered, len(item), len(tiles)))
        return found


def _around(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The words in shared seeds, with a gap (0) wherever others lay between them."""
    inside = np.zeros(len(ids) + 1, bool)
    for offset in range(SEED_WORDS):
        inside[places + offset] = True
    keep = np.flatnonzero(inside[:-1] | np.append(False, inside[:-2]))
    return np.where(inside[keep], ids[keep], np.uint64(0))


@lru_cache(1)
def _worker_index(items: tuple[tuple[int, str], ...]) -> BenchmarkIndex:
    """One index per Python worker, so that all its batches share it."""
    return BenchmarkIndex(items)


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = COVERAGE_PERCENT) -> DataFrame:
    """``doc_id, item_id, covered_words, item_words, n_tiles`` for each item in a document.

    ``benchmark`` has ``item_id, text``.  An item counts from ``percent`` of its words on.
    Items of fewer than ``SEED_WORDS`` words must be there in one piece, and those of one or two
    words, which any text may hold, must be all of it.  NULL and
    empty texts hold no items; repeated rows give repeated results.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = -(-size // PART_CHARACTERS) or 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _find_part(docs, tuple(sorted(map(tuple, rows))), percent, kind)
        out = found if out is None else out.union(found)
    return out


def _find_part(docs: DataFrame, items: tuple[tuple[int, str], ...], percent: int, kind: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _worker_index(shared.value)
        for batch in batches:
            found = [(n, *leak) for n, text in enumerate(batch.column(1).to_pylist())
                     for leak in index.leaks(text, percent)]
            if found:
                rows, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in columns)],
                    ["doc_id", "item_id", "covered_words", "item_words", "n_tiles"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, item_id bigint, covered_words bigint, item_words bigint, n_tiles bigint")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, percent: int = COVERAGE_PERCENT) -> DataFrame:
    """``docs`` without those that hold a benchmark item, columns unchanged."""
    leaking = find_leaks(docs, benchmark, percent).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def benchmark_overlap_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """List the documents that hold benchmark items, with the share that they hold."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
