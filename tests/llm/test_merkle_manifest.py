"""The Merkle manifest against trees built in memory, on rows made up for the test."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from modtrace.llm.common import fold_of
from modtrace.llm.merkle_manifest import document_proofs_job, prove_rows, tampered_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, position long, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root over ``nodes``, and for each of them the siblings of its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, place in enumerate(at):
            first = place // 16 * 16
            proofs[n].append((nodes[first:place], nodes[place + 1:first + 16]))
            at[n] = place // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    """Every row's values, each tree built as a whole."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted(trees[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    climbed = {s: climb([leaf(r) for r in ordered[s]]) for s in sources}
    root, above = climb([climbed[s][0] for s in sources])
    out = []
    for s, top in zip(sources, above):
        for row, way in zip(ordered[s], climbed[s][1]):
            way = way + top
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            lowered = "".join(c.lower() if c.isascii() else c for c in row[4]) if tampered else row[4]
            folded = leaf((*row[:4], lowered))
            for left, right in way:
                folded = digest(*left, folded, *right)
            out.append((row[0], leaf(row), climbed[s][0], root, digest(*(x for lr in way for side in lr for x in side)),
                        folded, folded == root))
    return out


def order(rows):
    return sorted(map(tuple, rows), key=str)


ROWS = ([(i, "hot" if i % 3 else f"s{i % 40}", "en", i, f"Text {i}", 1, "t") for i in range(700)]
        + [(800 + i, None, None, None, t, 1, "t") for i, t in enumerate([None, "", "Ünï É\n", "X" * 50_000])]
        + [(900, "", "de", 1, "A", 1, "t")] * 3 + [(None, "hot", "en", 1, "B", 1, "t"), (5, "hot", "en", 1, "again", 1, "t")])


@pytest.mark.parametrize("height", [1, 3])
def test_equals_trees_built_whole(spark, height):
    """Low superblocks take several rounds over few rows."""
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    got = tampered_proofs(docs, fold_of("doc_id", 5) == 0, height)
    assert order(got.collect()) == order(expected(ROWS))


def test_only_changed_rows_fail(spark, small):
    rows = document_proofs_job(spark, small).collect()
    assert len({r["root"] for r in rows}) == 1 and 0 < sum(not r["verified"] for r in rows) < len(rows) / 3
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in rows)


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "source string, doc_id long, digest string, claimed string")
    assert prove_rows(empty).count() == 0
    one = spark.createDataFrame([("s", 1, "d", None)], empty.schema)
    row = prove_rows(one).first()
    assert (row["root"], row["subroot"], row["proof_sha256"], row["verified"]) == ("d", "d", digest(), True)
