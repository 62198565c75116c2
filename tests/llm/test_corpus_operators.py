"""Every corpus operator against a brute-force version, on small texts made up for the test.

``ODD`` holds what real tables hold too: NULLs, empty and blank texts, one very long word,
repeated rows, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modtrace.llm import (benchmark_overlap, byte_bpe, language_id, licence_scan, licence_texts,
                          line_quality, near_duplicates, quality_model, repeated_passages,
                          sharding, token_counts)
from modtrace.llm.boosted_trees import fit_forest
from modtrace.session import new_workspace

SCHEMA = ("doc_id long, text string, lang string, source string, "
          "shard int, start int, component string, value long")
DOC_COLUMNS = SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
ODD = [None, "", " \t\n", "x" * 50_000, "one two", "One TWO", "Ünï çödé\x0bwörds here", "a a a " * 60]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(400)]
    passage = [rng.choice(pool) for _ in range(45)]
    base = [[rng.choice(pool) for _ in range(rng.randint(60, 200))] for _ in range(25)]
    out = [" ".join(b) for b in base]
    for b in base[:12]:
        for edits in (0, 1, 2, 4, 9):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(pool)
            out.append(" ".join(copy))
    for b in base[12:]:
        out.append(" ".join(b[:20] + passage + b[20:]) + "\n" + " ".join(passage))
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "en", f"s{i % 3}", 1, 2, "c", 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_all_pairs(docs, texts, empty, monkeypatch, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # several blocks and split hubs
    sets = {}
    for i, t in enumerate(texts):
        w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets[i * 3] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = by_id(near_duplicates.near_duplicate_groups(docs, percent))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == \
        {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs, percent)
    assert kept.columns == DOC_COLUMNS and kept.count() == sum(root(i) == i for i in sets)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_repeated_passages_equal_a_scan_in_order(docs, texts, empty, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w, gone = words(t), set()
        for j in range(len(w) - 19):
            window = tuple(w[j:j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        want[i * 3] = (len(gone), [x for j, x in enumerate(w) if j not in gone])
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    assert {i: (r["n_removed"], words(r["kept_text"])) for i, r in got.items()} == want
    cut = by_id(repeated_passages.drop_repeated_passages(docs))
    assert {i: words(r["text"]) for i, r in cut.items()} == {i: w for i, (_, w) in want.items()}
    assert cut[len(texts) * 3 - 3 * len(ODD)]["text"] is None
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_tokens_equal_the_reference_encoder_and_decode_back(docs, texts, ranks, empty):
    own = byte_bpe.ByteBpe(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PIECE_PATTERN, mergeable_ranks=own.ranks,
                              special_tokens={})
    done = by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks))
    for i, t in enumerate(texts):
        assert np.frombuffer(done[i * 3]["token_ids"], "<u4").tolist() == other.encode_ordinary(t or "")
        assert done[i * 3]["text_bytes"] == (t or "").encode()
    assert by_id(byte_bpe.round_trip(docs, ranks)) == done
    assert byte_bpe.encode_documents(empty, ranks).count() == 0


_BPE = []


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab s't\n .1é中-"), max_size=40), st.text(max_size=8),
       st.integers(0, 40), st.integers(0, 6))
def test_appends_and_edits_equal_encoding_anew(text, new, start, size):
    bpe = _BPE[0] if _BPE else _BPE.append(byte_bpe.ByteBpe(byte_bpe.read_ranks())) or _BPE[0]
    start = min(start, len(text))
    edited = byte_bpe.EditableEncoding(bpe, text[:start])
    edited.append(text[start:])
    assert edited.ids == bpe.encode(text)
    edited.replace(start, min(len(text), start + size), new)
    assert edited.text == text[:start] + new + text[start + size:]
    assert edited.ids == bpe.encode(edited.text)


def test_token_totals_follow_inserts_revisions_and_deletes(spark, docs, ranks, empty):
    store = new_workspace(spark, "tokens")
    bpe = byte_bpe.ByteBpe(ranks)
    revised = docs.where("doc_id != 3").selectExpr(
        "doc_id", "CASE WHEN doc_id = 6 THEN 'new words' ELSE text END AS text", "lang", "source")

    def want(df):
        sums = Counter()
        for r in df.collect():
            sums[r["source"], "documents"] += 1
            sums[r["source"], "tokens"] += len(bpe.encode(r["text"] or ""))
        return sums

    def got():
        return Counter({(r["source"], k): r[f"n_{k}"] for r in token_counts.token_totals(spark, store).collect()
                        for k in ("documents", "tokens")})

    assert got() == Counter()
    load = token_counts.snapshot_changes(empty, docs)
    assert token_counts.commit_batch(store, "load", load, ranks) and got() == want(docs)
    assert not token_counts.commit_batch(store, "load", load, ranks) and got() == want(docs)
    changes = token_counts.snapshot_changes(docs, revised)
    assert changes.count() == 3
    assert token_counts.commit_batch(store, "revision", changes, ranks) and got() == want(revised)


def test_languages_of_held_out_texts(spark, small, empty):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    done = language_id.document_languages_job(spark, small).join(docs.select("doc_id", "lang", "text"), "doc_id")
    held = done.where("held_out AND length(text) > 100").collect()
    assert held and np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.95
    odd = spark.createDataFrame(list(enumerate(["123 !?", *ODD])), "doc_id long, text string")
    found = by_id(language_id.identify_languages(odd, {"de": " der die das ", "en": " one two the "}))
    assert [found[i]["lang_pred"] for i in range(6)] == ["und"] * 4 + [found[4]["lang_pred"], "en"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.identify_languages(empty, language_id.collect_references(empty)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=20))
def test_phrases_are_longest_matches(reference, text):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in reference:
            end += 1
        count, at = count + 1, end
    column = np.array(list(text.encode()), np.uint8).reshape(-1, 1)
    assert language_id.PhraseCounter(reference.encode()).count(column).tolist() == [count]


def test_benchmark_passages_are_found_in_any_order(spark, empty):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil green tea at noon".split()
    other = [f"other{i}" for i in range(30)]
    rows = [(0, " ".join(other + item + other)), (1, " ".join(item[9:] + other + item[:9]).upper()),
            (2, " ".join(item[:6] + other)), (3, None), (4, ""), (5, " ".join(item) + "!"), (5, " ".join(item))]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["n_tiles"]) for r in benchmark_overlap.find_leaks(docs, bench).collect())
    assert found == [(0, 7, 1), (1, 7, 2), (5, 7, 1), (5, 7, 1)]
    assert benchmark_overlap.drop_leaking_documents(docs, bench).count() == 3
    assert benchmark_overlap.find_leaks(empty, bench).count() == 0
    assert benchmark_overlap.find_leaks(docs, bench.where("item_id < 0")).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=25), st.lists(st.integers(1, 3), max_size=12))
def test_tiles_match_and_never_overlap(text, item):
    a, b = np.array(text, np.uint64), np.array(item, np.uint64)
    tiles = benchmark_overlap.greedy_tiles(a, b, 2)
    for side in (0, 1):
        covered = [tile[side] + j for tile in tiles for j in range(tile[2])]
        assert len(covered) == len(set(covered))
    assert all(text[t:t + n] == item[i:i + n] for t, i, n in tiles)
    longest = max((n for n in range(2, len(item) + 1) for t in range(len(text)) for i in range(len(item) - n + 1)
                   if text[t:t + n] == item[i:i + n]), default=0)
    assert max((n for *_, n in tiles), default=0) == longest


def test_shards_are_stable_and_numbered_without_gaps(docs, texts, empty):
    got = sharding.assign_shards(docs, 4).collect()
    assert len(got) == len(texts)
    for r in got:
        data = (texts[r["doc_id"] // 3] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert r["grown_shard"] in (r["shard"], 4)
    for shard, n in Counter(r["shard"] for r in got).items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))
    assert sharding.assign_shards(empty).count() == 0


def test_keys_spread_evenly_and_only_move_to_the_new_shard(spark):
    rows = spark.range(40_000).select(*(sharding.jump_hash(F.col("id"), n).alias(f"s{n}") for n in (9, 10))).collect()
    assert all(r["s10"] in (r["s9"], 9) for r in rows)
    assert max(Counter(r["s10"] for r in rows).values()) < 4_400


def test_line_rules_and_counts(spark, docs, texts, empty):
    got = by_id(line_quality.clean_lines(docs))
    for i, t in enumerate(texts):
        w, covered = words(t), set()
        windows = Counter(zip(w, w[1:], w[2:]))
        for j, window in enumerate(zip(w, w[1:], w[2:])):
            covered |= {j, j + 1, j + 2} if windows[window] > 1 else set()
        lines = [x for x in (t or "").split("\n") if words(x)]
        r = got[i * 3]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == \
            (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))
    prose = " ".join(f"Person{i} saw{i} place{i}, and then{i} left{i}." for i in range(12))
    menu = "Home | News | Sport | Weather | Contact\nPlease accept cookies to go on."
    verdicts = by_id(line_quality.clean_lines(spark.createDataFrame(
        [(0, f"{prose}\n{menu}"), (1, "\n".join(f"a{i} | b{i} | c{i} | d{i}" for i in range(40)))], "doc_id long, text string")))
    assert verdicts[0]["kept"] and verdicts[0]["clean_text"] == prose
    assert not verdicts[1]["base_failed"] and not verdicts[1]["kept"]
    assert line_quality.clean_lines(empty).count() == 0


def test_licences_are_found_in_other_spellings(spark, empty):
    mit, apache = licence_texts.TEXTS["MIT"][2], licence_texts.TEXTS["Apache-2.0"][0]
    rows = [(0, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("\n", "  ")), (1, f"My notes.\n\n{apache}\n\nMore."),
            (2, "Prose here.\nReleased under the MIT licence"), (3, "The MIT License is short."), (4, None), (5, "")]
    known = licence_scan.known_licences(spark)
    found = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert sorted(map(tuple, found)) == [(0, "MIT", "document"), (1, "Apache-2.0", "paragraph"), (2, "MIT", "line")]
    assert licence_scan.scan_licences(empty, known).count() == 0


def test_whole_licences_are_found_inside_documents(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]
    rows = [(i, "/*\n * " + licence_texts.TEXTS[n][-1].replace("\n", "\n * ") + "\n */\n\nint main;")
            for i, n in enumerate(names)]
    found = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"),
                                       licence_scan.known_licences(spark)).collect()
    assert sorted(map(tuple, found)) == [(i, n, "paragraph") for i, n in enumerate(names)]


def test_long_licences_later_versions_and_tags(spark):
    long = [(text[0], name, "document") for name, text in licence_texts.LONG_TEXTS.items()]
    header = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
              "General Public License as published by\nthe Free Software Foundation, either version 3 of the License, "
              "or\n(at your option) any later version.\n\nimport os")
    cases = [*long, (header, "GPL-3.0-or-later", "paragraph"),
             ("# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os", "LGPL-2.1-or-later", "line"),
             ("// SPDX-License-Identifier: ISC\nint x;", "ISC", "line")]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")
    found = licence_scan.scan_licences(docs, licence_scan.known_licences(spark)).collect()
    assert len(long) == 12
    assert sorted(map(tuple, found)) == [(i, *c[1:]) for i, c in enumerate(cases)]


def test_quality_model_on_held_out_documents(spark, small, medium, docs, texts, empty):
    scores = quality_model.quality_scores_job(spark, medium)
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    held = scores.join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in held]) > 0.95
    forest = quality_model.train_quality_model(empty, labels)
    assert {r["score"] for r in quality_model.score_quality(docs, forest).collect()} == {0.5}
    assert quality_model.keep_good_documents(docs, forest).columns == DOC_COLUMNS
    assert quality_model.score_quality(empty, forest).count() == 0


def test_trees_learn_a_rule_of_two_features():
    rng = np.random.default_rng(0)
    rows = rng.random((4_000, 5))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.5)).astype(float)
    forest = fit_forest(rows[:3_000], labels[:3_000])
    assert np.mean((forest.predict(rows[3_000:]) >= 0.5) == labels[3_000:]) > 0.97


def test_pipeline_drops_edited_copies(spark):
    import corpus_pipeline
    base = [f"w{i}" for i in range(104)]  # 100 shingles
    edited = [*base[:50], "new", *base[51:-5], *"abcde"]  # 90 of them shared, 110 in the union
    rows = [(1, " ".join(base)), (2, " ".join(edited))]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), None)
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_pipeline_stages_keep_document_columns(spark, small):
    import corpus_pipeline
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    digest = hashlib.sha256(corpus_pipeline.run(spark, small).orderBy("doc_id").first()["token_ids"]).hexdigest()
    assert len(digest) == 64
