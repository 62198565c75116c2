"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a source, in order of ``doc_id``, form a tree in which up
to 16 neighbours share a parent; the trees' roots, in order of source, form another
one above them.  Whoever knows the root can check a single row by its proof: the digests
beside its way up.

Trees of any size are built from superblocks, the subtrees over ``FANOUT ** HEIGHT``
neighbouring nodes:

1. Upwards, each superblock becomes one node for the next round.  A tree of ten billion
   rows takes three rounds, each with a few thousandths of the rows before.
2. Downwards, the nodes of a superblock are cogrouped with the way from its top to the root.
   One function builds the superblock's levels anew, joins both parts of every proof and
   folds the claimed digests up to the root.

So texts are read once and never shuffled, and no task sees more than a superblock at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import fold_of, work_table
from .ordinals import numbered

#: Neighbours that share a parent, and the levels of a superblock.
FANOUT = 16
HEIGHT = 3
#: What a row's digest covers, in this order.
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_field(value: Column) -> Column:
    """A value in a form that no other value shares: its bytes after their number, NULL as ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """The SHA-256 of a row, with other values for the columns named."""
    return F.sha2(F.concat(*[leaf_field(changed.get(c, F.col(c))) for c in LEAF_COLUMNS]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: pd.DataFrame, height: int) -> list[list[str]]:
    """All levels of a superblock, up to the root if it is the whole tree, else to full height."""
    levels, whole = [nodes["digest"].tolist()], nodes["size"].iloc[0] <= FANOUT ** height
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _way(levels: list[list[str]], at: int) -> str:
    """A node's way up: per level the digests on its left, a dot, those on its right, a slash."""
    steps = []
    for level in levels[:-1]:
        first = at - at % FANOUT
        steps.append("".join(level[first:at]) + "." + "".join(level[at + 1:first + FANOUT]) + "/")
        at //= FANOUT
    return "".join(steps)


def fold(digest: str, way: str) -> str:
    """The root that a digest leads to on its way up."""
    for step in way.split("/")[:-1]:
        left, right = step.split(".")
        digest = _digest(left + digest + right)
    return digest


def _block(height: int) -> Column:
    return F.floor(F.col("position") / FANOUT ** height).cast("bigint").alias("block")


def _rounds(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes ``tree, position, digest, size`` of each round, from these up to one a tree."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        above = block.head(1)
        return above.assign(position=above["position"] // FANOUT ** height, digest=_levels(block, height)[-1],
                            size=-(-above["size"] // FANOUT ** height))

    rounds, most = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while most > 1:
        rounds.append(work_table(rounds[-1].groupBy("tree", _block(height)).applyInPandas(
            top, "tree string, position bigint, digest string, size bigint"), "superblocks"))
        most = -(-most // FANOUT ** height)
    return rounds


def _ways_down(nodes: DataFrame, above: DataFrame, height: int, schema: str,
               finish: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Cogroup each superblock's nodes with the way from its top to the root.

    ``finish`` takes the nodes with their whole ways and gives the result's rows.
    """
    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("position", ignore_index=True), outer.iloc[0]
        levels = _levels(block, height)
        ways = [_way(levels, at) + top["way"] for at in range(len(block))]
        return finish(block.assign(way=ways, subroot=top["subroot"], root=top["root"]))

    tops = above.withColumnRenamed("position", "block")
    return nodes.groupBy("tree", _block(height)).cogroup(tops.groupBy("tree", "block")).applyInPandas(join, schema)


WAY_SCHEMA = "tree string, position bigint, way string, subroot string, root string"


def _with_ways(nodes: pd.DataFrame) -> pd.DataFrame:
    return nodes[["tree", "position", "way", "subroot", "root"]]


def _proofs(nodes: pd.DataFrame) -> pd.DataFrame:
    claimed = nodes["claimed"].where(nodes["claimed"].notna(), nodes["digest"])
    beside = [w.replace(".", "").replace("/", "") for w in nodes["way"]]
    return pd.DataFrame({
        "doc_id": nodes["name"], "leaf": nodes["digest"], "subroot": nodes["subroot"], "root": nodes["root"],
        "proof_sha256": [_digest(b) for b in beside],
        "folded_root": [fold(d, w) for d, w in zip(claimed, nodes["way"])]})


def prove_rows(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every leaf.

    ``leaves`` holds ``source, doc_id, digest`` and ``claimed``: another digest to be checked in
    the leaf's place, or NULL for its own.  ``folded_root`` is where the claim leads, and
    ``verified`` tells whether that is the root.  Rows with equal ``doc_id`` follow each other by
    digest, NULL ids and the NULL source come first.  No leaves give no rows.
    """
    ids = leaves.schema["doc_id"].dataType.simpleString()
    placed = numbered(leaves.select(leaf_field(F.col("source")).alias("tree"), "source",
                                    F.col("doc_id").cast("string").alias("name"), "doc_id", "digest", "claimed"),
                      "tree", ["doc_id", "digest"])
    trees = placed.groupBy("tree").agg(F.first("source").alias("source"), F.count("*").alias("size"))
    placed = work_table(placed.join(trees.drop("source"), "tree").drop("source"), "leaves")
    rounds = _rounds(placed.select("tree", "position", "digest", "size"), height)
    subroots = rounds[-1].select("tree", "digest").join(trees.select("tree", "source"), "tree")
    above = numbered(subroots.select(F.lit("all").alias("top"), "tree", "source", "digest"), "top", ["source"])
    count = subroots.count()
    above = work_table(above.withColumn("size", F.lit(count).cast("bigint")), "subroots")
    upper = _rounds(above.select(F.col("top").alias("tree"), "position", "digest", "size"), height)
    ways = upper[-1].select("tree", "position", F.lit("").alias("way"), F.lit("").alias("subroot"),
                            F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        ways = _ways_down(nodes, ways, height, WAY_SCHEMA, _with_ways)
    ways = (ways.select("position", "way", "root").join(above, "position")
            .select("tree", F.lit(0).cast("bigint").alias("position"), "way", F.col("digest").alias("subroot"), "root"))
    for nodes in reversed(rounds[1:-1]):
        ways = _ways_down(nodes, ways, height, WAY_SCHEMA, _with_ways)
    proofs = _ways_down(placed, ways, height, "doc_id string, leaf string, subroot string, root string, "
                        "proof_sha256 string, folded_root string", _proofs)
    return (proofs.withColumn("doc_id", F.col("doc_id").cast(ids))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def tampered_proofs(docs: DataFrame, tampered: Column, height: int = HEIGHT) -> DataFrame:
    """Prove every row, the ``tampered`` ones with the letters A to Z of their text in lower case.

    An alarm that never rings proves nothing: a row whose text does change this way must
    fail its check, and all others must pass.
    """
    lowered = leaf_digest(text=F.translate("text", UPPER, LOWER))
    return prove_rows(docs.select("source", "doc_id", leaf_digest().alias("digest"),
                                  F.when(tampered, lowered).alias("claimed")), height)


def document_proofs_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Prove every document, after tampering with about a fifth of them."""
    return tampered_proofs(read_table(spark, data_dir, "documents"), fold_of("doc_id", 5) == 0)
