"""Phrase mining against counting every phrase, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modtrace.llm.phrases import _suffixes, _tally, collocations, document_phrases_job, sorted_prefixes, whole_routes

SCHEMA = "text string, lang string, n long, words string, rank int"


def expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    often = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    inside = {(lang, p[i:j]) for (lang, p), n in often.items() for i in range(len(p))
              for j in range(i + 2, len(p) + 1) if j - i < len(p) and n >= counts[lang, p[i:j]]}
    found = {}
    for (lang, p), a in often.items():
        if (lang, p) not in inside:
            n = totals[lang]
            score, k = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            found.setdefault(lang, []).append(
                (-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], n))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n, -s) for lang, rows in found.items()
                  for i, (s, a, p, l, r, n) in enumerate(sorted(rows)[:top]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    pool = [f"w{i}" for i in range(30)] + ["É", "der", "The"]
    out = []
    for i in range(300):
        words = [rng.choice(pool[:rng.randint(2, 33)]) + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(60)]
        if i % 3 == 0:
            words[20:20] = "new york  city\thall opens today Again".split(" ")
        out.append((" ".join(words), ("en", "de", None)[i % 3], 1, "clash", 2))
    return out + [(None, "en", 1, "x", 1), ("", "fr", 1, "x", 1), (" .\n", "fr", 1, "x", 1), ("x" * 90_000, "de", 1, "x", 1),
                  ("same same " * 300, "es", 1, "x", 1), ("same same " * 300, "es", 1, "x", 1)]


@pytest.mark.parametrize("least,top", [(5, 2000), (40, 7)])
def test_equals_counting_all(spark, rows, least, top):
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least, top)
    assert sorted(map(tuple, got.collect())) == expected(rows, least, top)


def test_whole_table(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, document_phrases_job(spark, medium).collect())) == expected(docs, 100, 2000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_rare_pairs_are_passed_on(spark):
    rng = random.Random(5)
    texts = [("en", " ".join(f"w{rng.randrange(100_000)}" for _ in range(125_000)).encode()) for _ in range(8)]
    docs = spark.createDataFrame(texts, "lang string, text binary")
    # Nearly all of the million pairs occur once.
    assert _suffixes(docs, *_tally(docs, 2)).where("leading > 1").count() < 60_000


@pytest.fixture(scope="module")
def uneven():
    """Made-up texts of very common words, less common ones, and rare phrases with and between both."""
    rng = random.Random(7)
    common = [f"c{i}" for i in range(8)]
    phrases = [f"a{i} b{i}" for i in range(12)] + [f"d{i} e{i} c1" for i in range(8)] + [f"c2 g{i} h{i}" for i in range(8)]
    phrases += [f"k{i} c3 c4 l{i}" for i in range(8)] + [f"m{i % 3} p{i}" for i in range(12)] + ["c5 q r c6", "c7 c7 c7"]
    out = []
    for i in range(240):
        words = [rng.choice(common) if rng.random() < 0.9 else f"m{rng.randrange(12)}" for _ in range(120)]
        for _ in range(5):
            words.insert(rng.randrange(len(words)), rng.choice(phrases))
        out.append((" ".join(words), ("en", "de", "en")[i % 3], 1, "x", 1))
    return out


@pytest.mark.parametrize("top", [5, 25, 45, 60, 2000])
def test_common_words_at_the_edges(spark, uneven, top):
    got = collocations(spark.createDataFrame(uneven, SCHEMA).repartition(3), 4, top)
    assert sorted(map(tuple, got.collect())) == expected(uneven, 4, top)


def test_phrases_of_common_words_are_left_for_later(spark):
    rng = random.Random(9)
    texts = [("en", " ".join(f"w{rng.randrange(200)}" for _ in range(40_000)).encode()) for _ in range(8)]
    docs = spark.createDataFrame(texts, "lang string, text binary")
    # Nearly all of the 40,000 pairs occur three times or more, but each word 1,600 times.
    assert _suffixes(docs, *_tally(docs, 3)).where("leading > 1").count() < 1_000


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 3)] * 3), max_size=40), st.integers(1, 6), st.integers(1, 4))
def test_quicksort_counts_prefixes(keys, least, whole_from):
    keys = [k[:k.index(0)] + (0,) * (3 - k.index(0)) if 0 in k else k for k in keys]
    counts = Counter(k[:d] for k in keys for d in (1, 2, 3) if k[d - 1])
    found = sorted_prefixes(np.array(keys, np.int64).reshape(-1, 3), np.ones(len(keys), np.int64), least, whole_from)
    got = {keys[i][:d]: n for i, d, n in zip(*(x.tolist() for x in found))}
    assert len(got) == len(found[0]) and got == {p: n for p, n in counts.items() if n >= least or len(p) < whole_from}


def test_suffixes_are_taken_in_parts_with_whole_routes():
    routes = np.repeat(np.arange(200), np.arange(200) % 7 + 1)
    read = []

    def batches():
        for at in range(0, len(routes), 10):
            read.append(at)
            yield pa.RecordBatch.from_arrays([pa.array(routes[at:at + 10])], ["route"])

    parts = whole_routes(batches(), 50)
    first = next(parts)
    assert len(read) <= 7 and first.num_rows < 70
    found = [part["route"].to_pylist() for part in (first, *parts)]
    assert sum(found, []) == routes.tolist() and max(map(len, found)) < 70
    assert all(a[-1] != b[0] for a, b in zip(found, found[1:]))
