"""Line-first cleaning of documents.

Every line is judged by itself: running text without any punctuation, navigation
bars, strings of decorative signs and standard page notices fail.  The failing lines
go, and a document goes when too much of its text went with them.  Counts over the
whole text reject fragments and texts that repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import word_list

FEWEST_WORDS = 50
#: Largest share of words, in percent, in three-word windows that occur again.
MOST_REPEATED_PERCENT = 50
#: Largest share of characters, in percent, that failing lines may take away.
MOST_REMOVED_PERCENT = 50

SYMBOLS = "#*$%&|<>"
#: Words of a line from which on it needs some punctuation.
RUNNING_TEXT_WORDS = 8
#: Sentence and clause marks of Latin, Greek, Cyrillic, CJK, Arabic, Indic, Armenian, Ethiopic, Khmer and Burmese.
PUNCTUATION = "[.!?,;:…·。！？，、；：؟،؛۔।॥։՝።፣፤៕។၊။]"
#: Scripts that mark the ends of sentences by spaces only.
UNPUNCTUATED = "[\\p{IsThai}\\p{IsLao}]"
NAVIGATION_MARK = "[|»›•]"
#: Closing quotation marks also serve as arrows; with their partner in the line they are quotes.
QUOTES = [("«", "»"), ("‹", "›")]
DECORATION = "[#*$%&=_~!?]{2,}"
#: Longest line, in words, that a notice makes up; in a longer one it is a topic of the text.
NOTICE_WORDS = 20
#: Notices of web pages, in lower case.
PAGE_NOTICES = ["enable javascript", "javascript is disabled", "accept cookies", "uses cookies",
                "cookie policy", "privacy policy", "terms of use", "terms of service",
                "click here", "sign up for our newsletter", "subscribe to our newsletter",
                "share on facebook", "lorem ipsum", "skip to content", "back to top"]


def line_passes(line: Column) -> Column:
    """Whether a line is worth keeping.  Blank lines are."""
    def count(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern))

    words = count("[^ \\t-\\r]+")
    bare = ~line.rlike(PUNCTUATION) & (words >= RUNNING_TEXT_WORDS) & ~line.rlike(UNPUNCTUATED)
    marks = count("[|•]")
    for opening, closing in QUOTES:
        marks = marks + F.abs(count(closing) - count(opening))
    ends = line.rlike(f"{NAVIGATION_MARK}[ \\t-\\r]*$")
    navigation = line.rlike(NAVIGATION_MARK) & ((marks >= 2) | (ends & (marks >= 1))) & _dense(words, marks)
    decorated = (count(DECORATION) >= 3) & _dense(words, count(DECORATION))
    notice = line.rlike(f"(?i){'|'.join(PAGE_NOTICES)}") & (words <= NOTICE_WORDS)
    return ~(bare | navigation | decorated | notice)


def _dense(words: Column, marks: Column) -> Column:
    """Whether marks divide a line into pieces too short for running text."""
    return words < RUNNING_TEXT_WORDS * (marks + 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Windows are sorted by a 64-bit hash, so that equal ones become neighbours; the
    positions that have such a neighbour are sorted again to count covered words once.
    """
    hashed = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1),
                                                          F.get(words, i + 2)).alias("hash"),
                                               i.alias("at")))
    return F.transform(F.array(F.sort_array(hashed)), _covered)[0]


def _covered(windows: Column) -> Column:
    """Words covered by the windows that share their hash with a neighbour."""
    again = F.filter(windows, lambda w, i: (F.get(windows, i - 1)["hash"].eqNullSafe(w["hash"]))
                     | (F.get(windows, i + 1)["hash"].eqNullSafe(w["hash"])))
    starts = F.sort_array(F.transform(again, lambda w: w["at"]))
    reach = F.aggregate(starts, F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last")),
                        lambda s, at: F.struct(
                            (s["covered"] + F.least(F.lit(3), at - s["last"])).alias("covered"),
                            at.alias("last")))
    return reach["covered"].cast("bigint")


def clean_lines(docs: DataFrame) -> DataFrame:
    """Counts, the text without failing lines, and the verdict for every row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, clean_text, kept``.  A NULL text counts as empty and is rejected for
    having too few words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select("doc_id", text.alias("text"), word_list(text).alias("words"),
                        F.split(text, "\n").alias("lines"))
    filled = F.filter("lines", lambda line: line.rlike("[^ \\t-\\r]"))
    counted = parts.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))
         ).cast("bigint").alias("n_symbols"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.char_length("text").alias("all_chars"),
        F.array_join(F.filter("lines", line_passes), "\n").alias("clean_text"))
    base_failed = ((F.col("n_words") < FEWEST_WORDS)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    removed = F.col("all_chars") - F.char_length("clean_text")
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "clean_text",
        (~base_failed & (100 * removed <= MOST_REMOVED_PERCENT * F.col("all_chars"))).alias("kept"))


def document_rules_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Judge every document by its lines; report the counts and the verdict."""
    return clean_lines(read_table(spark, data_dir, "documents")).drop("clean_text")
