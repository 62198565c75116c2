"""Language identification by cross-parsing entropy.

A text is parsed into phrases, each the longest match that occurs in a
language's reference text.  Text of the same language needs few phrases.  With
``c`` phrases over ``n`` bytes and ``N`` bytes of reference,
``c * log2(N) / n`` estimates the bits per byte that the reference leaves
unexplained; the language with the fewest wins.

The reference is running text, so a phrase may span several words.  Longest matches come
from its suffix automaton, held as one array, which takes many pieces of text a letter
further at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table
from .common import fold_of

#: Bounds of the reference text: documents per language, excerpts of each document and their
#: characters, and bytes per language.
REFERENCE_DOCUMENTS = 200
EXCERPTS = 8
EXCERPT_CHARACTERS = 500
REFERENCE_BYTES = 60_000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0
UNDETERMINED = "und"
#: Texts are parsed in pieces of so many bytes, each from a new phrase on, and so many at a time.
PIECE_BYTES = 128
PIECES_AT_ONCE = 8192
#: Fills the last piece of a text; no UTF-8 text holds this byte.
_FILL = 255

_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_HAS_LETTER = regex.compile(r"\p{L}")


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """For each state, the next state by byte; the paths from state 0 are the text's substrings."""
    steps: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for char in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and char not in steps[at]:
            steps[at][char] = new
            at = link[at]
        if at >= 0:
            target = steps[at][char]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(char) == target:
                    steps[at][char] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return steps


class PhraseCounter:
    """Counts the longest matches in a reference that make up pieces of text.

    Each state has a row in ``moves`` with a place for every byte of the reference, one for
    all other bytes and one for filling.  A move is twice the offset of the next state's
    row, plus 1 if a phrase begins with this byte.
    """

    def __init__(self, reference: bytes):
        steps, used = suffix_automaton(reference), sorted(set(reference))
        width = len(used) + 2
        self.places = np.ones(256, np.uint8)
        self.places[_FILL] = 0
        self.places[used] = np.arange(2, width)
        begin = [0, 1, *(2 * width * steps[0][char] + 1 for char in used)]
        moves = np.tile(np.array(begin, np.int32), (len(steps), 1))
        for state, following in enumerate(steps[1:], 1):
            for char, target in following.items():
                moves[state, self.places[char]] = 2 * width * target
        self.moves = moves.ravel()

    def count(self, pieces: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``pieces``."""
        move = np.zeros(pieces.shape[1], np.int32)
        phrases = np.zeros(pieces.shape[1], np.int64)
        for places in self.places[pieces]:
            move = self.moves[(move >> 1) + places]
            phrases += move & 1
        return phrases


def letters_only(text: str) -> str:
    """Lower-case words of letters and their marks, with one blank around each."""
    return f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "


class LanguageModel:
    """Phrase counters of the languages' reference texts."""

    def __init__(self, languages: tuple[str, ...], references: tuple[str, ...]):
        self.languages = languages
        known = [text.encode() for text in references]
        self.counters = [PhraseCounter(text) for text in known]
        self.bits = np.array([log2(max(2, len(text))) for text in known])

    def classify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and a confidence from 0 to 1."""
        found = [(UNDETERMINED, 0.0)] * len(texts)
        asked = [n for n, text in enumerate(texts) if self.languages and text and _HAS_LETTER.search(text)]
        if not asked:
            return found
        clean = [letters_only(texts[n]).encode() for n in asked]
        sizes = np.array([len(text) for text in clean])
        counts = -(-sizes // PIECE_BYTES)
        filled = b"".join(text.ljust(n * PIECE_BYTES, bytes([_FILL])) for text, n in zip(clean, counts.tolist()))
        pieces = np.frombuffer(filled, np.uint8).reshape(-1, PIECE_BYTES)
        phrases = np.concatenate([self._phrases(pieces[at:at + PIECES_AT_ONCE])
                                  for at in range(0, len(pieces), PIECES_AT_ONCE)])
        by_text = np.add.reduceat(phrases, np.cumsum(counts) - counts)
        entropy = by_text * self.bits / sizes[:, None]
        best = entropy.argmin(1)
        odds = np.exp2(8 * (entropy.min(1)[:, None] - entropy)).sum(1)
        for n, language, score in zip(asked, best.tolist(), (1 / odds).tolist()):
            found[n] = self.languages[language], score
        return found

    def _phrases(self, pieces: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(pieces.T)
        return np.stack([counter.count(columns) for counter in self.counters], 1)


@lru_cache(1)
def _worker_model(languages: tuple[str, ...], references: tuple[str, ...]) -> LanguageModel:
    """One model per Python worker, so that all its batches share it."""
    return LanguageModel(languages, references)


def collect_references(docs: DataFrame, documents: int = REFERENCE_DOCUMENTS,
                       size: int = REFERENCE_BYTES) -> dict[str, str]:
    """Reference text by language, from labelled documents outside the held-out fold.

    Documents are chosen by the lowest hashes of their id, from ids and labels
    alone; only the chosen texts are read.  A document gives up to ``EXCERPTS`` excerpts from
    places all over it.  They are taken in turns, each document beginning with another
    place, so that a header in another language does not stand for the documents.
    """
    known = docs.select("doc_id", "lang").dropna().where(
        fold_of("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    last = F.greatest(F.char_length("text") - EXCERPT_CHARACTERS, F.lit(0))
    starts = F.sequence(F.lit(0), last, F.greatest((last / (EXCERPTS - 1)).cast("int"), F.lit(EXCERPT_CHARACTERS)))
    excerpts = F.transform(starts, lambda start: F.substring("text", start + 1, F.lit(EXCERPT_CHARACTERS)))
    rows = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
            .select("lang", "place", excerpts.alias("excerpts")).collect())
    taken: dict[str, dict[str, None]] = {}
    for turn in range(EXCERPTS + 1):
        for lang, place, parts in sorted(rows):
            if turn < len(parts):
                taken.setdefault(lang, {})[letters_only(parts[(place + turn) % len(parts)])] = None
    references = {lang: "".join(parts).encode()[:size].decode(errors="ignore") for lang, parts in sorted(taken.items())}
    return {lang: text for lang, text in references.items() if not text.isspace()}


def identify_languages(docs: DataFrame, references: dict[str, str]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text.

    A text that is NULL or has no letter is ``und`` with score 0.  Equally good
    languages go to the first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tuple(references), tuple(references.values())))

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _worker_model(*shared.value)
        for batch in batches:
            found = model.classify(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {ids}, lang_pred string, score double")


def document_languages_job(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Predict every document's language from references of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, collect_references(docs)).select(
        "doc_id", (fold_of("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "lang_pred", "score")
