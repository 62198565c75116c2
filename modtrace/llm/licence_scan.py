"""Finding licences by the digest of their canonical text.

Two copies of a licence differ in case, line breaks, punctuation, copyright lines and
spelling.  With these put right, a copy is found by comparing one digest.  A document is
looked up as a whole, by paragraph and by line, so a notice inside it is found too.
Whole licences are also found inside it, wherever their lines and paragraphs break: their
first words say where to look, and again a digest decides.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table
from .licence_texts import LONG_TEXTS, NOTICES, TEXTS

#: Spellings and phrases that mean the same: what a text must contain for the pattern to
#: apply at all, the pattern, and the common form.  They apply in this order.
EQUIVALENTS = [
    ("licence", "\\blicence", "license"),
    (" under ", "\\b(this (work|file|software|project|document) is )?(released|distributed|available"
                "|published|provided|licensed) under (the terms of )?", "licensed under "),
    ("creative commons attribution", "creative commons attribution", "cc by"),
    ("version ", "version (?=[0-9])", ""),
    (" v", " v(?=[0-9])", " "),
    (" and or ", " and or ", " or "),
]
_COPYRIGHT_LINE = "(?m)^.*(copyright ?(\\(c\\)|©|[0-9])|©|\\(c\\) ?[0-9]).*$"
#: Paragraphs of known texts with so many words are looked up by themselves.
PARAGRAPH_WORDS = 20
#: First words of a whole licence that show where one may begin.
OPENING_WORDS = 4
FOUND = "array<struct<size:int,part:string,licence:string>>"


def _replaced(text: Column, sign: str, pattern: str, new: str) -> Column:
    """``regexp_replace`` that only runs on texts holding ``sign``.

    The one-element array names the text, so that chained steps compute it once.
    """
    return F.transform(F.array(text), lambda t: F.when(
        t.contains(sign), F.regexp_replace(t, pattern, new)).otherwise(t))[0]


def canonical_text(text: Column) -> Column:
    """The text in lower case without punctuation and copyright lines; line breaks stay."""
    out = F.lower(text)
    for sign in ("copyright", "©", "(c)"):
        out = _replaced(out, sign, _COPYRIGHT_LINE, "")
    out = F.regexp_replace(
        out, "[\\x00-\\x09\\x0B-/:-@\\[-`{-\\xBF\\u2000-\\u206F]+", " ")
    for sign, pattern, common in EQUIVALENTS:
        out = _replaced(out, sign, pattern, common)
    return out


def flat_text(lines: Column) -> Column:
    """Canonical lines joined to one, with phrases that a line break divided put right too."""
    out = F.trim(F.regexp_replace(lines, "\\s+", " "))
    for sign, pattern, common in EQUIVALENTS:
        out = _replaced(out, sign, pattern, common)
    return out


def digest(lines: Column) -> Column:
    """The digest of canonical lines joined to one text."""
    return F.sha2(F.trim(F.regexp_replace(lines, "\\s+", " ")), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest, licence, passage`` of the built-in texts and of their long paragraphs.

    ``passage`` is the flat text of a whole licence, NULL for notices and paragraphs.  A
    digest that stands for two licences identifies neither and is left out.
    """
    rows = [(licence, text, False) for licence, texts in NOTICES.items() for text in texts]
    rows += [(licence, text, True) for group in (TEXTS, LONG_TEXTS)
             for licence, texts in group.items() for text in texts]
    rows += [(licence, part, False) for licence, texts in TEXTS.items() for text in texts
             for part in text.split("\n\n") if len(part.split()) >= PARAGRAPH_WORDS]
    canonical = canonical_text(F.col("text"))
    return (spark.createDataFrame(rows, "licence string, text string, whole boolean")
            .groupBy(digest(canonical).alias("digest"))
            .agg(F.min("licence").alias("licence"), F.max("licence").alias("other"),
                 F.max(F.when(F.col("whole"), flat_text(canonical))).alias("passage"))
            .where("licence = other").drop("other"))


def _passages_in(text: Column, known: list[tuple[str, str]]) -> Column:
    """``size, part, licence`` of each whole licence in a flat text.

    The text is cut before every place where the first words of a licence stand.  From there
    on, the digest of as many characters as such a licence has tells whether it is one.  A
    licence within a longer one does not count, as some quote the notice of another.
    """
    lengths: dict[str, set[int]] = {}
    for _, passage in known:
        lengths.setdefault(" ".join(passage.split(" ")[:OPENING_WORDS]), set()).add(len(passage))
    if not lengths:
        return F.array().cast(FOUND)
    longest = max(map(len, lengths))
    openings = F.create_map(*(F.lit(x) for opening, sizes in lengths.items() for x in (opening, sorted(sizes))))
    digests = F.create_map(*(F.lit(x) for licence, passage in known
                             for x in (hashlib.sha256(passage.encode()).hexdigest(), licence)))
    cut = f"(?<![^ ])(?=(?:{'|'.join(map(re.escape, sorted(lengths)))})(?![^ ]))"

    def search(whole: Column) -> Column:
        def look(done: Column, piece: Column) -> Column:
            # Another opening may begin within this one, so the piece can be too short for it.
            opening = F.substring_index(F.substr(whole, done["at"], F.lit(longest + 1)), " ", OPENING_WORDS)
            hits = F.transform(F.coalesce(F.try_element_at(openings, opening), F.array().cast("array<int>")),
                               lambda n: F.struct(done["at"].alias("at"), n.alias("length"), F.try_element_at(
                                   digests, F.sha2(F.substr(whole, done["at"], n), 256)).alias("licence")))
            return F.struct((done["at"] + F.char_length(piece)).alias("at"),
                            F.concat(done["hits"], F.filter(hits, lambda h: h["licence"].isNotNull() & (
                                h["at"] + h["length"] <= F.char_length(whole) + 1))).alias("hits"))

        start = F.struct(F.lit(1).alias("at"),
                         F.array().cast("array<struct<at:int,length:int,licence:string>>").alias("hits"))
        hits = F.aggregate(F.split(whole, cut), start, look)["hits"]
        return F.transform(F.array(hits), lambda all_hits: F.transform(
            F.filter(all_hits, lambda h: ~F.exists(all_hits, lambda o: (o["length"] > h["length"]) & (o["at"] <= h["at"])
                                                   & (h["at"] + h["length"] <= o["at"] + o["length"]))),
            lambda h: F.struct(F.when(h["length"] == F.char_length(whole), 1).otherwise(2).alias("size"),
                               F.lit(None).cast("string").alias("part"), h["licence"].alias("licence"))))[0]

    return F.transform(F.array(text), search)[0]


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, licence, found_in`` for each licence that a document holds.

    ``found_in`` is the largest part that is the licence's whole text: ``document``,
    ``paragraph`` (one or several in a row) or ``line``.  ``known`` has ``digest, licence,
    passage``, and every task gets all of it.  A document that is a licence as a whole does not
    count for what it quotes.  Documents without a known licence, with empty or NULL texts give
    no row; repeated rows count once.
    """
    def sized(size: int, parts: Column) -> Column:
        return F.transform(parts, lambda p: F.struct(
            F.lit(size).alias("size"), p.alias("part"), F.lit(None).cast("string").alias("licence")))

    canonical = docs.select("doc_id", canonical_text(F.col("text")).alias("text"))
    whole = [(k["licence"], k["passage"]) for k in known.where("passage IS NOT NULL").collect()]
    parts = canonical.where("text IS NOT NULL").select("doc_id", F.explode(F.concat(
        sized(1, F.array("text")), sized(2, F.split("text", "\\n *\\n")), sized(3, F.split("text", "\\n")),
        _passages_in(flat_text(F.col("text")), whole))).alias("found"))
    listed = F.broadcast(known.select("digest", F.col("licence").alias("listed")))
    hits = (parts.where("found.licence IS NOT NULL OR trim(found.part) != ''")
            .select("doc_id", "found.size", "found.licence", digest(F.col("found.part")).alias("digest"))
            .join(listed, "digest", "left")
            .select("doc_id", F.coalesce("licence", "listed").alias("licence"), "size").where("licence IS NOT NULL"))
    least = F.min("size").over(Window.partitionBy("doc_id"))
    return (hits.withColumn("least", least).where("size = 1 OR least > 1")
            .groupBy("doc_id", "licence").agg(F.min("size").alias("size"))
            .select("doc_id", "licence", F.element_at(
                F.array(*map(F.lit, ("document", "paragraph", "line"))), F.col("size")).alias("found_in")))


def document_licences_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """List the licences that every document holds."""
    return scan_licences(read_table(spark, data_dir, "documents"), known_licences(spark))
