"""Document fingerprints from spot signatures.

Running text is full of common words (*the*, *und*, *que*), while menus, tables and lists are not.
So the places behind common words mark what a text says, and stay the same when the page
around it changes.  A spot signature is a common word with the chain of content words that
follows it; a document's fingerprint is the set of its signatures.

Two sets cannot be more alike than the smaller is to the larger in size.  They are therefore
parted by size first, and only sets from the same or near size classes are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .ordinals import numbered

#: Common words of three letters or more; shorter ones count as common in any language.
COMMON_WORDS = (
    # English
    "the and that for with this was are you not have from his her they which but all were their has "
    "been would there what will when who more can said "
    # German
    "der die und das den von mit ist des dem nicht ein eine als auch auf für sich werden aus hat dass "
    "sie nach wird bei einer sind noch wie einem über "
    # French
    "les est une que pour qui dans par pas sur plus avec son sont mais comme nous vous elle "
    # Spanish
    "los del las por con para como más pero sus este esta "
    # Frequent characters of scripts that put no blanks between words
    "的 是 不 了 在 有 の に は を が า น ร").split()
#: Letters of scripts that put no blanks between words; each of them counts as a word.
UNSPACED = "[\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u9FFF]"
#: Signatures are CRC-32 sums less this number, which keeps their order and fits 32 bits.
HALF = 1 << 31
WORD_GAP = "[^\\p{L}\\p{M}\\p{N}]+"
#: Sizes double from class to class.  Sets more than so many classes apart are not compared, and
#: a likeness that such sets may have counts as none.
CLASSES_APART = 3
LEAST_LIKENESS = 0.5 ** CLASSES_APART


def _common(word: Column) -> Column:
    return word.isin(COMMON_WORDS) | ((F.length(word) <= 2) & ~word.rlike(UNSPACED))


def with_signatures(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the column ``name``: the sorted hashes of a text's distinct spot signatures.

    The beginning of a text counts as a common word, so every text with a word has a signature.
    NULL and texts without words have none.  The names ``<name>_words`` and ``<name>_spots``
    must be free.
    """
    words, spots = f"{name}_words", f"{name}_spots"
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(lower.rlike(UNSPACED), F.regexp_replace(lower, f"({UNSPACED})", " $1 ")).otherwise(lower)
    # A common word sticks to what follows it: "^>they>left the>house on>a>hill".
    joined = F.array_join(F.transform(words, lambda w: F.concat(w, F.when(_common(w), ">").otherwise(" "))), "")
    after = F.slice(spots, 2, F.size(spots))
    chains = F.zip_with(spots, after, lambda here, following: F.when(
        here.contains(">"), F.concat_ws(" ", F.substring_index(here, ">", -2), F.substring_index(following, ">", -1))))
    hashes = F.transform(F.filter(chains, lambda c: c.isNotNull()), lambda c: (F.crc32(c.cast("binary")) - HALF).cast("int"))
    return (df.withColumn(words, F.array_remove(F.split(spaced, WORD_GAP), ""))
            .withColumn(spots, F.when(F.size(words) > 0, F.split(F.concat(F.lit("^>"), joined), " "))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn(name, F.array_sort(F.array_distinct(hashes))).drop(words, spots))


def as_fingerprint(signatures: str) -> Column:
    """A set of signatures as text, eight hexadecimal digits for each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s + HALF)), 8, "0")), "")


def size_class(signatures: str) -> Column:
    """The class of a set by its size; an empty set shares that of a single signature."""
    return F.floor(F.log2(F.greatest(F.size(signatures), F.lit(1))))


def likeness(left: str, right: str) -> Column:
    """Jaccard similarity of two sets of signatures, from 0 to 1.

    Below ``LEAST_LIKENESS`` it is 0, which the size classes mostly tell without a
    comparison.  Two empty sets are equal.
    """
    both, shared = F.size(left) + F.size(right), F.size(F.array_intersect(left, right))
    far = F.abs(size_class(left) - size_class(right)) > CLASSES_APART
    alike = shared / (both - shared)
    return F.when(both == 0, 1.0).when(far, 0.0).when(alike >= LEAST_LIKENESS, alike).otherwise(0.0)


def _next_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id, most``: who follows whom in descending order, in a ring, and how much to borrow."""
    ids = docs.groupBy("doc_id").agg((F.max(F.length("text")) / 3).cast("int").alias("most"))
    ring = numbered(ids.select(F.lit("all").alias("ring"), "doc_id", "most"), "ring", ["doc_id"])
    last = ring.agg(F.max("position")).first()[0]
    before = ring.select(F.col("doc_id").alias("next_id"),
                         F.when(F.col("position") == last, 0).otherwise(F.col("position") + 1).alias("position"))
    return ring.join(before, "position").select("doc_id", "next_id", "most")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How well fingerprints stand an edit: one row for every row with a ``doc_id``.

    In the edited text the last third of the characters gives way to as many from the
    beginning of the next document, in descending order of ``doc_id``; the first
    document follows the last.  NULL texts count as empty.  Of rows that repeat a ``doc_id``, the one
    whose text comes first in byte order is the next document.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = with_signatures(texts, "text", "signatures")
    ring = _next_documents(texts)
    # Both joins read the texts by doc_id, so Spark shuffles them once.
    lent = (signed.join(ring.withColumnRenamed("doc_id", "borrower"), F.col("doc_id") == F.col("next_id"))
            .groupBy(F.col("borrower").alias("doc_id")).agg(F.min(F.struct(F.substring("text", F.lit(1), F.col("most")).alias("text"),
                                                  "signatures")).alias("next")))
    third = (F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                      F.substring("next.text", F.lit(1), third))
    both = signed.join(lent, "doc_id").select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "signatures",
        F.col("next.signatures").alias("next_signatures"))
    return with_signatures(both, "edited", "edited_signatures").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_fingerprint("signatures").alias("fingerprint"),
        as_fingerprint("edited_signatures").alias("edited_fingerprint"),
        likeness("signatures", "edited_signatures").alias("near_edited"),
        likeness("signatures", "next_signatures").alias("near_next"))


def document_fingerprints_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Fingerprint all documents, and compare each with its edited text and the next document."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
