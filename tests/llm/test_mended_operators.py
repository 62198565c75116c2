"""Short and foreign benchmark items, misleading headers, repeated rows; all made up for the test."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from modtrace.llm import benchmark_overlap, language_id, near_duplicates, repeated_passages
from modtrace.llm.benchmark_overlap import BenchmarkIndex, greedy_tiles


def test_short_and_chinese_items_are_found(spark):
    items = [(1, "Paris is lovely"), (2, "yes"), (3, "中国的首都是北京,人口很多"), (4, "one two three four five six")]
    texts = ["they say PARIS, is lovely!", "yes", "yes we can", "问题：中国的首都是北京，人口很多。", "中国的首都是上海", None, "",
             "x one two three four five y"]
    found = benchmark_overlap.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 2), (3, 3), (7, 4)]


def test_items_that_share_an_opening_are_not_tiled(monkeypatch):
    opening = "which of the following statements is true about "
    index = BenchmarkIndex(tuple((n, opening + " ".join(f"w{n}x{i}" for i in range(20))) for n in range(4000)))
    monkeypatch.setattr(benchmark_overlap, "greedy_tiles", None)
    assert index.leaks("Well, " + opening + "nothing at all", 60) == []


def naive_tiles(text, item, shortest):
    text, item, tiles = list(text), list(item), []
    while True:
        best = max(((n, -t, -i) for t in range(len(text)) for i in range(len(item))
                    for n in range(shortest, min(len(text) - t, len(item) - i) + 1)
                    if text[t:t + n] == item[i:i + n] and all(text[t:t + n])), default=None)
        if not best:
            return tiles
        n, t, i = best[0], -best[1], -best[2]
        tiles.append((t, i, n))
        text[t:t + n], item[i:i + n] = [0] * n, [0] * n


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=14), st.lists(st.integers(1, 3), max_size=10))
def test_tiling_equals_marking_the_longest_match_each_time(text, item):
    got = greedy_tiles(np.array(text, np.uint64), np.array(item, np.uint64), 2)
    assert got == naive_tiles(text, item, 2)


def test_languages_are_learned_from_whole_documents(spark):
    rng = random.Random(1)
    pools = {"aa": ["kala", "talo", "meri", "suuri", "vene"], "bb": ["brod", "hrad", "strom", "most", "krk"]}
    header = "cookies privacy imprint contact " * 150
    rows = [(n, header + " ".join(rng.choice(pools[lang]) for _ in range(2000)), lang)
            for n, lang in enumerate(["aa", "bb"] * 20)]
    references = language_id.collect_references(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(word in references[lang].split() for lang, pool in pools.items() for word in pool)
    plain = spark.createDataFrame([(1, "suuri talo"), (2, "most hrad")], "doc_id long, text string")
    found = language_id.identify_languages(plain, references).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "aa", 2: "bb"}


def fewest_phrases(text, references):
    """Language by parsing piece by piece, trying every longer match."""
    text, bits = language_id.letters_only(text).encode(), {}
    for lang, reference in references.items():
        known, count = reference.encode(), 0
        for start in range(0, len(text), language_id.PIECE_BYTES):
            piece, at = text[start:start + language_id.PIECE_BYTES], 0
            while at < len(piece):
                end = at + 1
                while end < len(piece) and piece[at:end + 1] in known:
                    end += 1
                count, at = count + 1, end
        bits[lang] = count * np.log2(len(known)) / len(text)
    return min(bits, key=bits.get)


def test_languages_equal_parsing_by_hand(monkeypatch):
    monkeypatch.setattr(language_id, "PIECES_AT_ONCE", 3)
    rng = random.Random(3)
    pools = {"aa": ["kala", "talo", "yö", "suuri"], "bb": ["brod", "hrad", "kala", "štrom"], "cc": ["日本", "東京", "の"]}
    references = {lang: " " + " ".join(rng.choices(pool, k=60)) + " " for lang, pool in pools.items()}
    every = [word for pool in pools.values() for word in pool]
    texts = [" ".join(rng.choices(every, k=rng.randint(1, 90))) for _ in range(150)] + ["talo" * 5000, "\ud800 kala", "Q"]
    model = language_id.LanguageModel(tuple(references), tuple(references.values()))
    found = model.classify(["7", *texts, None])
    assert [lang for lang, _ in found] == ["und", *(fewest_phrases(t.replace("\ud800", "?"), references) for t in texts), "und"]


def test_phrases_span_words():
    model = language_id.LanguageModel(("aa", "bb"), (" one two three four ", " four three two one "))
    assert [lang for lang, _ in model.classify(["two three four", "three two one"])] == ["aa", "bb"]


def test_stages_keep_repeated_rows_apart(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(1, "start " + passage, "a", 5), (2, passage + " end", "b", 5), (2, passage + " end", "b", 5),
            (3, passage, "c", 5), (3, "another text", "c", 5), (None, passage, "d", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_text string, n_chars int")
    got = repeated_passages.drop_repeated_passages(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [rows[0], (2, "end", "b", 3), (2, "end", "b", 3), *rows[3:]], key=str)
    assert near_duplicates.drop_near_duplicates(docs.where("doc_id = 2"), 80).count() == 1


def test_a_class_left_out_is_compared_in_proportion(spark):
    def rows(classes):
        listed = spark.range(classes).selectExpr("id AS node", "100L AS n_shingles", "array(7L) AS sketch", "7L AS value")
        joined = spark.range(classes - 1).selectExpr("id AS node", "0L AS component")
        return near_duplicates._blocks_to_compare(listed, joined).count()

    assert rows(2_000) <= 2_010 and rows(20_000) <= 20_050
