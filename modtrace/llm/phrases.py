"""Mining collocations: phrases of two to five words that stand together more than chance has it.

Every place in a text starts a suffix, of which the first five words matter.  Sorted by
their words, suffixes that begin with the same phrase lie together, and there are as many
of them as the phrase has occurrences.

1. A tally of fixed size tells which runs of up to three words may be frequent at all.  Its
   slots are shared, so it errs on one side only: what it rules out is infrequent for sure.
2. Suffixes end where a phrase would become infrequent.  Equal ones of a task's texts are
   sent as one, with their number, to the task that their two leading words choose.  Pairs
   that lead very many suffixes are spread by a third word.
3. There they are taken by their leading words, some hundred thousand at once, and a
   multikey three-way quicksort splits them by one word after the other.
   Suffixes equal in a word move on to the next; parts with too few suffixes are abandoned.
4. Counts of phrases and of their parts then give the scores.

A phrase scores at most ``1000 * n / f``, if a word of ``f`` occurrences begins or ends it.  So
phrases with very common words at their edges are left for later, and only counted for languages
in which they could still be among the strongest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table
from .common import gram_hashes, word_hashes, work_table

LONGEST = 5
#: A phrase needs so many occurrences in its language.
LEAST = 100
#: Phrases reported for each language.
TOP = 2000
#: Slots of the tally, one byte each, and the slices in which they are added up.  Three runs
#: start at each word: from about two billion words on it fills up, and ever more suffixes are passed on.
SLOTS = 1 << 26
SLICES = 256
#: Loads that tell pairs which lead many suffixes, and the share of all from which one is spread.
LOADS = 1 << 12
HOT_SHARE = 1 / 512
#: Suffixes from which a pair is spread, however small its share.
HOT_LOAD = 1 << 21
#: Bytes of text that are taken at once.
STRETCH = 1 << 22
#: Words with so many times the least occurrences are common, and phrases that they begin or end left for later.
COMMON = 50
#: Occurrences from which a task names a word that may be common.
NAMED = 16
#: Different words that a task keeps count of to find these, before it forgets the rarer half.
MOST_MET = 1 << 18
#: Different suffixes that a task keeps count of before it passes them on.
MOST_HELD = 1 << 19
#: Suffixes that are sorted at once, not counting the rest of those with the same leading words.
SORTED_AT_ONCE = 1 << 18

#: Characters that end a phrase, all written as a full stop.
_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_LANGUAGE_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of a stretch of texts, numbered by their spelling; 0 stands between phrases."""

    def __init__(self, langs: list[str], texts: list[bytes]) -> None:
        pieces, lengths = [], []
        for text in texts:
            found = text.lower().translate(_ENDS).replace(b".", b" . ").split()
            pieces += found
            pieces.append(b".")
            lengths.append(len(found) + 1)
        coded = pa.array([b".", *pieces], pa.binary()).dictionary_encode()
        self.spelling = coded.dictionary.to_pylist()
        self.codes = coded.indices.to_numpy()[1:].astype(np.int64)
        self.langs, tongue = np.unique(np.array(langs, object), return_inverse=True)
        self.tongue = np.repeat(tongue, lengths)
        spelled = word_hashes(self.spelling)
        self.hashes = spelled[self.codes] + word_hashes([x.encode() for x in self.langs])[self.tongue] * _LANGUAGE_STEP

    def runs(self) -> list[np.ndarray]:
        """A hash for each run of one, two and three words, by its first word."""
        return [gram_hashes(self.hashes, size) for size in (1, 2, 3)]


def _listed(common: dict[str, dict[bytes, int]], langs: Iterable[str], spelling: list[bytes]) -> np.ndarray:
    """For each language and word, whether the word is common there."""
    return np.array([[word in common.get(lang, ()) for word in spelling] for lang in langs], bool)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int32)


def _load(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % LOADS


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    langs, texts, held = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            langs.append(lang)
            texts.append(text)
            held += len(text)
            if held >= STRETCH:
                yield Words(langs, texts)
                langs, texts, held = [], [], 0
    if texts:
        yield Words(langs, texts)


def _tally(texts: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray, dict[str, dict[bytes, int]]]:
    """For every slot, whether ``least`` runs of words fall into it; for every load, whether it is hot.

    Then each language's common words, with a number of occurrences that they have at least.
    """
    top = min(least, 255)  # sums of counts cut off at the top reach it exactly if whole ones do

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, loads = np.zeros(SLOTS, np.uint8), np.zeros(LOADS, np.int64)
        met: Counter = Counter()
        for words in _stretches(batches):
            word = words.codes > 0
            inside = [word, word[:-1] & word[1:], word[:-2] & word[1:-1] & word[2:]]
            runs = [run[within] for run, within in zip(words.runs(), inside)]
            for run in runs:
                slot, n = np.unique(_slot(run), return_counts=True)
                tally[slot] = np.minimum(tally[slot] + n, top)
            loads += np.bincount(_load(runs[1]), minlength=LOADS)
            n = np.bincount(words.tongue[word] * len(words.spelling) + words.codes[word])
            found = np.flatnonzero(n)
            for at, count in zip(found.tolist(), n[found].tolist()):
                tongue, code = divmod(at, len(words.spelling))
                met[words.langs[tongue], words.spelling[code]] += count
            if len(met) > MOST_MET:
                middle = sorted(met.values())[len(met) // 2]
                met = Counter({word: n for word, n in met.items() if n > middle})
        for at, part in (*enumerate(tally.reshape(SLICES, -1)), (SLICES, loads)):
            if part.any():
                yield batch([(at, part.tobytes(), None, None, None)])
        named = [(SLICES + 1 + crc32(word) % SLICES, None, lang, word, n) for (lang, word), n in met.items() if n >= NAMED]
        if named:
            yield batch(named)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        met: Counter = Counter()
        for rows in batches:
            for at, counts, lang, word, n in zip(*(column.to_pylist() for column in rows.columns)):
                if at > SLICES:
                    met[lang, word] += n
                elif at == SLICES:
                    sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.int64)
                else:
                    sums[at] = np.minimum(sums.get(at, 0) + np.frombuffer(counts, np.uint8).astype(np.uint16), top)
        for at, total in sums.items():
            marked = total > max(min(total.sum() * HOT_SHARE, HOT_LOAD), least) if at == SLICES else total >= top
            yield batch([(at, np.packbits(marked).tobytes(), None, None, None)])
        common = [(SLICES + 1, None, lang, word, n) for (lang, word), n in met.items() if n >= COMMON * least]
        if common:
            yield batch(common)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.binary(), pa.string(), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                          ["slice", "counts", "lang", "word", "n"])

    schema = "slice bigint, counts binary, lang string, word binary, n bigint"
    # One bit a slot reaches the caller, 8 MB in all, whatever the input, and the few common words.
    frequent, hot = np.zeros((SLICES, SLOTS // SLICES // 8), np.uint8), np.zeros(LOADS // 8, np.uint8)
    common: dict[str, dict[bytes, int]] = {}
    for at, marked, lang, word, n in texts.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        if at > SLICES:
            common.setdefault(lang, {})[bytes(word)] = n
        else:
            (hot if at == SLICES else frequent[at])[:] = np.frombuffer(marked, np.uint8)
    return frequent.ravel(), hot, common


def _marked(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)


def _suffixes(texts: DataFrame, frequent: np.ndarray, hot: np.ndarray, common: dict[str, dict[bytes, int]]) -> DataFrame:
    """``lang, leading, words, n``: beginnings of suffixes that may be frequent, equal ones together.

    Rows with ``leading = 1`` are single words; those ruled out count as one without letters, so
    that ``n`` adds up to all words.  Others are phrases, routed by 2 or 3 words.  Common words
    are not counted, nor all phrases between two of them.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent, hot, common))

    def rows(held: Counter) -> pa.RecordBatch:
        langs, leading, spelled = zip(*held)
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(leading, pa.int32()), pa.array(spelled, pa.binary()).cast(pa.string()),
             pa.array(list(held.values()), pa.int64())], ["lang", "leading", "words", "n"])

    def add_phrases(held: Counter, words: Words, likely: list[np.ndarray], spread: np.ndarray,
                    rare: np.ndarray) -> None:
        near = np.lib.stride_tricks.sliding_window_view(np.r_[rare, np.zeros(LONGEST - 1, bool)], LONGEST)
        starts = np.flatnonzero(likely[1] & near[:-1].any(1))
        window = np.zeros((len(starts), LONGEST + 2), np.int64)
        window[:, 0], window[:, 1] = words.tongue[starts], 2 + spread[starts]
        window[:, 2], window[:, 3] = words.codes[starts], words.codes[starts + 1]
        going = np.ones(len(starts), bool)
        for depth in range(2, LONGEST):
            going[going] = likely[2][np.minimum(starts[going] + depth - 2, len(likely[2]) - 1)]
            window[going, depth + 2] = words.codes[starts[going] + depth]
        # After a common word, a phrase must end with a rare one.
        ends = near[starts] & (window[:, 2:] > 0)
        beyond = np.arange(LONGEST) >= LONGEST - np.argmax(ends[:, ::-1], 1)[:, None]
        window[:, 2:][beyond & ~ends[:, :1]] = 0
        window = window[ends.any(1)]
        window = window[np.lexsort(window.T[::-1])]
        first = np.flatnonzero(np.r_[True, (window[1:] != window[:-1]).any(1)][:len(window)])
        for (tongue, leading, *codes), n in zip(window[first].tolist(), np.diff(np.r_[first, len(window)]).tolist()):
            held[words.langs[tongue], leading, b" ".join([words.spelling[c] for c in codes if c])] += n

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, hot, common = shared.value
        held: Counter = Counter()
        for words in _stretches(batches):
            runs, word = words.runs(), words.codes > 0
            likely = [_marked(frequent, _slot(run)) for run in runs]
            rare = word & ~_listed(common, words.langs, words.spelling)[words.tongue, words.codes]
            codes = words.codes[word] * (likely[0] & rare)[word]
            found, n = np.unique(words.tongue[word] * len(words.spelling) + codes, return_counts=True)
            for at, count in zip(found.tolist(), n.tolist()):
                tongue, code = divmod(at, len(words.spelling))
                held[words.langs[tongue], 1, words.spelling[code] if code else b""] += count
            likely[1] &= word[:-1] & word[1:]
            likely[2] &= likely[1][:-1] & likely[1][1:]
            if likely[1].any():
                add_phrases(held, words, likely, _marked(hot, _load(runs[1])), rare)
            if len(held) > MOST_HELD:
                yield rows(held)
                held.clear()
        if held:
            yield rows(held)

    return texts.mapInArrow(cut, "lang string, leading int, words string, n bigint")


def sorted_prefixes(keys: np.ndarray, counts: np.ndarray, least: int, whole_from: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of rows of ``keys``, to their full width.

    Gives, for each distinct prefix, a row that has it, its length and the sum of ``counts``.
    Prefixes of ``whole_from`` keys or more are left out, with all that begins with them, if they
    sum up to less than ``least``.  Key 0 ends a row.  All parts of one round are split
    side by side, each by a pivot of its own.
    """
    pointers = np.arange(len(keys))
    part = np.zeros(len(keys), np.int64)     # in ascending order
    depth = np.zeros(len(keys), np.int64)    # of each pointer's part
    found = []
    while len(pointers):
        begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        size = np.diff(np.r_[begin, len(part)])
        here = keys[pointers, depth]
        # The middle of three pointers is a fair pivot for parts in any order.
        tried = np.sort([here[begin], here[begin + size // 2], here[begin + size - 1]], axis=0)[1]
        pivot = np.repeat(tried, size)
        side = 3 * np.repeat(np.arange(len(begin)), size) + 1 + np.sign(here - pivot)
        order = np.argsort(side, kind="stable")
        pointers, depth, side, here = pointers[order], depth[order], side[order], here[order]
        begin = np.flatnonzero(np.r_[True, side[1:] != side[:-1]])
        size = np.diff(np.r_[begin, len(side)])
        total = np.add.reduceat(counts[pointers], begin)
        equal = side[begin] % 3 == 1
        prefix = depth[begin] + 1
        go_on = (total >= least) | (prefix < whole_from)
        report = equal & go_on & (here[begin] > 0)
        found.append((pointers[begin[report]], prefix[report], total[report]))
        go_on &= ~equal | ((here[begin] > 0) & (prefix < keys.shape[1]))
        stay = np.repeat(go_on, size)
        depth = depth + np.repeat(equal, size)
        pointers, depth, part = pointers[stay], depth[stay], side[stay]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _words(phrase: str, count: Column) -> Column:
    """The first ``count`` words of a phrase, or its last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def whole_routes(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Tables of about ``most`` rows from batches sorted by ``route``, none of which is torn apart."""
    held, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        route = batch.column("route").to_numpy()
        if size >= most:
            begins = np.flatnonzero(np.r_[route[0] != last, route[1:] != route[:-1]])
            if len(begins):
                yield pa.Table.from_batches([*held, batch.slice(0, begins[0])])
                held, size, batch = [], 0, batch.slice(begins[0])
        held.append(batch)
        size += batch.num_rows
        last = route[-1]
    if held:
        yield pa.Table.from_batches(held)


def _counted(suffixes: DataFrame, least: int, common: dict[str, dict[bytes, int]]) -> DataFrame:
    """``lang, words, length, n, rare``: occurrences of words and phrases; of hot pairs, in parts.

    Rows of length 0 add up to a language's words.  ``rare`` tells whether no common word begins or
    ends the phrase; phrases that begin and end with one are left out.
    """
    shared = suffixes.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_routes(batches, SORTED_AT_ONCE):
            yield from count_some(rows)

    def count_some(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        leading, counts = rows["leading"].to_numpy(), rows["n"].to_numpy()
        langs = rows["lang"].combine_chunks().dictionary_encode()
        spelled = rows["words"].combine_chunks()
        split = pc.split_pattern(spelled, " ")
        lengths = pc.list_value_length(split).to_numpy()
        flat = split.flatten().dictionary_encode()
        # Key 0 ends a row, and a row without letters is empty.
        codes = np.where(pc.equal(flat.dictionary, "").to_numpy(zero_copy_only=False), 0, np.arange(len(flat.dictionary)) + 1)
        keys = np.zeros((len(spelled), LONGEST + 1), np.int64)
        keys[:, 0] = langs.indices.to_numpy() + 1
        row = np.repeat(np.arange(len(spelled)), lengths)
        column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
        keys[row, column] = codes[flat.indices.to_numpy()]
        listed = np.pad(_listed(shared.value, langs.dictionary.to_pylist(), flat.dictionary.cast(pa.binary()).to_pylist()),
                        ((0, 0), (1, 0)))
        for routed in (1, 2, 3):
            chosen = np.flatnonzero(leading == routed)
            # A key stands for the language too, so phrases of ``routed`` words have one more.
            at, depth, total = sorted_prefixes(keys[chosen], counts[chosen], least, routed + 1)
            whole = depth > (0 if routed == 1 else 2)
            at, depth, total = chosen[at[whole]], depth[whole] - 1, total[whole]
            first, last = (listed[keys[at, 0] - 1, keys[at, edge]] for edge in (1, np.maximum(depth, 1)))
            complete = ~(first & last) | (depth == 0)
            at, depth, total, rare = at[complete], depth[complete], total[complete], ~(first | last)[complete]
            found = spelled.take(pa.array(at)).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(langs.indices.take(pa.array(at))),
                 pa.array([" ".join(s.split(" ")[:d]) for s, d in zip(found, depth.tolist())], pa.string()),
                 pa.array(depth, pa.int32()), pa.array(total, pa.int64()), pa.array(rare)],
                ["lang", "words", "length", "n", "rare"])

    route = F.xxhash64("lang", "leading", _words("words", F.col("leading")))
    return (suffixes.withColumn("route", route).repartition("route").sortWithinPartitions("route")
            .mapInArrow(count, "lang string, words string, length int, n bigint, rare boolean"))


def phrase_counts(texts: DataFrame, least: int, frequent: np.ndarray, hot: np.ndarray,
                  common: dict[str, dict[bytes, int]]) -> tuple[DataFrame, DataFrame]:
    """``lang, words, length, n, rare`` of phrases with ``least`` occurrences, and ``lang, total``.

    These are all phrases but those that begin and end with a ``common`` word; ``rare`` ones do neither.
    ``total`` counts all words of a language.  The letters A to Z count as small ones.
    """
    counted = work_table(_counted(_suffixes(texts, frequent, hot, common), least, common), "counted")
    totals = counted.where("length = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = (counted.where("length > 0").groupBy("lang", "words", "length", "rare").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= least))
    return work_table(phrases, "phrases"), totals


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's strongest phrases.

    A phrase of ``a`` occurrences scores ``1000 * a * n / (l * r)``, rounded down, at the cut into
    two parts, of ``l`` and ``r`` occurrences, where that is least; ``n`` counts all words.
    Phrases that never occur outside one longer phrase are left out.  Ties go to
    the more frequent phrase, then to the first in byte order.  NULL and empty texts hold no
    words, and a repeated row counts each time.  A NULL language counts as ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
                        ).where("text IS NOT NULL")
    frequent, hot, common = _tally(texts, least)
    found = work_table(_strongest(*phrase_counts(texts, least, frequent, hot, common), top), "strongest")
    last = {lang: (n, score) for lang, n, score in
            found.where(F.col("lang").isin(list(common)) & (F.col("rank") == top)).select("lang", "n", "score").collect()}
    again = {}
    for lang, words in common.items():
        n, score = last.get(lang, (0, 0))
        # With these words at an edge, no phrase reaches the last one found.
        weak = {word: met for word, met in words.items() if 1000 * n // met < score}
        if len(weak) < len(words):
            again[lang] = weak
    if not again:
        return found
    repeated = F.col("lang").isin(list(again))
    counts = phrase_counts(texts.where(repeated), least, frequent, hot, again)
    return found.where(~repeated).union(_strongest(*counts, top))


def _strongest(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language that no common word begins or ends."""
    longer = phrases.where("length > 2")
    inner = F.explode(F.array(_words("words", F.col("length") - 1), _words("words", 1 - F.col("length"))))
    # A phrase inside a longer one is also inside one that is longer by a single word.
    bound = longer.select("lang", inner.alias("words"), "n").distinct()
    candidates = phrases.where("length > 1 AND rare").join(bound, ["lang", "words", "n"], "left_anti")
    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    cuts = (candidates.select("lang", "words", "length", F.col("n").alias("a"), cut)
            .withColumn("left", _words("words", F.col("k")))
            .withColumn("right", _words("words", F.col("k") - F.col("length"))))
    counts = phrases.select("lang", "words", "n")
    whole = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
             .join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang"))
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(19, 0)) * total AS DECIMAL(38, 0)) div "
                   "CAST(CAST(l AS DECIMAL(19, 0)) * r AS DECIMAL(38, 0))")
    best = (whole.groupBy("lang", F.col("words").alias("phrase"), "a", F.col("total").alias("n"))
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))
