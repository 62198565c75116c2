"""Licences inside documents against a plain search for each licence's text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from modtrace.llm.licence_scan import _passages_in, canonical_text, flat_text, known_licences


def test_equals_searching_for_every_text(spark):
    known = [(k["licence"], k["passage"]) for k in known_licences(spark).where("passage IS NOT NULL").collect()]
    rng = random.Random(3)
    texts = ["", "permission is hereby granted", *(p for _, p in known)]
    for _ in range(60):  # whole licences, licences cut short, and openings by themselves, in any order
        parts = [p for _, p in rng.sample(known, 2)]
        parts += [parts[0][:len(parts[0]) // 2], " ".join(parts[1].split()[:5]), "été 🙂 notes"]
        rng.shuffle(parts)
        texts.append(" ".join(" ".join(parts).split()))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r["doc_id"]: {(f["licence"], f["size"]) for f in r["found"]}
           for r in rows.select("doc_id", _passages_in(F.col("text"), known).alias("found")).collect()}
    for i, text in enumerate(texts):
        want, rest = set(), text
        for licence, passage in sorted(known, key=lambda k: -len(k[1])):
            if passage in rest:
                want.add((licence, 1 if text == passage else 2))
                rest = rest.replace(passage, "|")
        assert got[i] == want, i


def test_flat_text_of_known_licences_is_stable(spark):
    known = known_licences(spark).where("passage IS NOT NULL")
    assert known.where(flat_text(canonical_text(F.col("passage"))) != F.col("passage")).count() == 0
