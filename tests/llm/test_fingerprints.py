"""Fingerprints against spot signatures taken word by word, on texts made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256

from modtrace.llm.fingerprints import (COMMON_WORDS, document_fingerprints_job, edited_fingerprints, likeness,
                                       with_signatures)

SCHEMA = "doc_id long, text string, next string, signatures string, position int"
ODD = [None, "", " \n", "x" * 60_000, "the of", "lonely", "The HOUSE on a hill, the house!", "Ünï çödé für Élan 😀 zwölf",
       "这是一个不同的句子在这里", "same text for two", "same text for two"]


def signatures(text):
    words = re.findall(r"[^\W_]+", re.sub(r"([\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff])", r" \1 ", text.lower()))
    chain, anchor = [], "^"
    for word in words:
        if word in COMMON_WORDS or len(word) <= 2 and not re.search(r"[\u3040-\u9fff]", word):
            anchor = word
        else:
            chain.append((anchor, word))
            anchor = None
    if anchor and words:
        chain.append((anchor, None))
    found = set()
    for (anchor, word), (_, following) in zip(chain, [*chain[1:], (None, None)]):
        if anchor:
            found.add(f"{anchor}>" if word is None else f"{anchor}>{word} {following or ''}")
    return {zlib.crc32(f.encode()) for f in found}


def alike(a, b):
    value = len(a & b) / len(a | b) if a | b else 1.0
    return value if value >= 0.125 else 0.0


def test_equals_signatures_by_word(spark):
    rng = random.Random(8)
    pool = COMMON_WORDS[:12] + [f"word{i}" for i in range(30)]
    texts = ODD + [" ".join(rng.choice(pool) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    rows = [(i * 7, t, "clash", "clash", 1) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in edited_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(got) == len(rows)
    for at, (doc_id, text, *_) in enumerate(rows):
        text, following = text or "", rows[at - 1][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        mine, r = signatures(text), got[doc_id]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == sha256(edited.encode()).hexdigest()
        assert r["fingerprint"] == "".join(f"{s:08x}" for s in sorted(mine)), text[:80]
        assert r["edited_fingerprint"] == "".join(f"{s:08x}" for s in sorted(signatures(edited)))
        assert abs(r["near_edited"] - alike(mine, signatures(edited))) < 1e-12
        assert abs(r["near_next"] - alike(mine, signatures(following))) < 1e-12


def test_edits_stay_near_and_others_do_not(spark, medium):
    rows = document_fingerprints_job(spark, medium).collect()
    assert sum(r["near_edited"] > r["near_next"] for r in rows) > 0.95 * len(rows)
    assert sum(r["near_edited"] >= 0.3 for r in rows) > 0.9 * len(rows)


def test_size_classes_change_no_likeness(spark):
    rows = [(list(range(a)), list(range(b))) for a in range(0, 40, 3) for b in range(0, 70, 5)]
    df = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>")
    for row in df.select("a", "b", likeness("a", "b").alias("value")).collect():
        assert abs(row["value"] - alike(set(row["a"]), set(row["b"]))) < 1e-12


def test_repeated_missing_and_empty(spark):
    rows = [(1, "b one", "", "", 1), (1, "a two", "", "", 1), (2, "third text of all", "", "", 1), (None, "lost", "", "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(edited_fingerprints(df).collect())
    assert [r["doc_id"] for r in got] == [1, 1, 2]
    assert got[2]["edited_sha256"] == sha256(b"third text oa two").hexdigest()
    assert edited_fingerprints(df.limit(0)).count() == 0 and with_signatures(df, "text", "s").count() == 4
