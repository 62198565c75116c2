"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece of text exactly one token can end its encoding: the
token whose predecessor, the last token of the remaining shorter prefix, merges
with it back into just these two.  Storing that last token per prefix gives the
encoding by walking backwards, lets a text grow at its end without encoding it
anew, and limits an edit to the pieces around it.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: How texts are cut into pieces before any merging, as the rank file's README gives it.
PIECE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Entries that each table of a Python worker holds before it starts afresh.
REMEMBERED = 300_000
#: Longest piece, in bytes, whose prefixes are shared with other pieces.
SHORT_PIECE = 64
#: Stands for "no token before".
NONE = -1

_id_bytes = struct.Struct("<I").pack
_LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, rank_file: bytes, pattern: str = PIECE_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.find_pieces = regex.compile(pattern).findall
        self.iter_pieces = regex.compile(pattern).finditer
        self.joins = _Joins(self)
        self._prefixes = _Prefixes(self)
        self._words = _PackedWords(self)

    def merge(self, data: bytes) -> list[int]:
        """Plain byte-pair merging, lowest rank first; only for pairs of tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, 1 << 60), i)
                      for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(ranked)
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix; ``known`` holds those of a shorter prefix."""
        last = list(known or [])
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(piece[start:end])
                if token is not None and self.joins[last[start - 1] if start else NONE, token]:
                    last.append(token)
                    break
        return last

    def encode_piece(self, piece: bytes, last: list[int] | None = None) -> list[int]:
        """The tokens of one piece, walking back from its end.  A piece that is a
        token stays whole."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        last = last if last is not None else self.last_tokens(piece)
        out, end = [], len(piece)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def pack(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        out = []
        for piece in map(str.encode, self.find_pieces(text)):
            if piece in self.ranks:
                out.append(_id_bytes(self.ranks[piece]))
            elif len(piece) <= SHORT_PIECE:
                out.append(self._prefixes[piece][1])
            else:
                out.extend(map(_id_bytes, self.encode_piece(piece)))
        return b"".join(out)

    def encode_packed(self, text: str) -> bytes:
        """As ``pack``, for long texts: every word is looked up among those met before.

        A single blank between two visible characters always starts a new piece,
        so the text can be cut there.
        """
        first, *words = _LONE_BLANK.split(text)
        return self.pack(first) + b"".join(map(self._words.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Joins(dict):
    """(token before, token) -> whether the two stay apart when merged together.

    With ``NONE`` before it, a token must only be the encoding of its own bytes.
    """

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.tokens, self.merge = bpe.tokens, bpe.merge

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        parts = [t for t in pair if t != NONE]
        fits = self[pair] = self.merge(b"".join(self.tokens[t] for t in parts)) == parts
        return fits


class _Prefixes(dict):
    """Prefix -> (its unique valid last token, all its packed tokens).

    Short pieces that begin alike share their prefixes.
    """

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.ranks, self.joins = bpe.ranks, bpe.joins

    def __missing__(self, prefix: bytes) -> tuple[int, bytes]:
        for start in range(len(prefix)):
            token = self.ranks.get(prefix[start:])
            if token is not None:
                before, packed = self[prefix[:start]] if start else (NONE, b"")
                if self.joins[before, token]:
                    if len(self) >= REMEMBERED:
                        self.clear()
                    found = self[prefix] = token, packed + _id_bytes(token)
                    return found
        raise ValueError(f"the vocabulary lacks single bytes of {prefix!r}")


class _PackedWords(dict):
    """Word -> the packed tokens of a blank followed by that word."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.pack = bpe.pack

    def __missing__(self, word: str) -> bytes:
        packed = self.pack(" " + word)
        if len(word) <= SHORT_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed


class EditableEncoding:
    """A text with its tokens, kept exact under appends and edits.

    ``tokens`` holds the ids of each piece; ``last`` the prefix table of the
    final piece, which is the only one that an append can change.
    """

    def __init__(self, bpe: ByteBpe, text: str = ""):
        self.bpe, self.text = bpe, ""
        self.starts: list[int] = []
        self.tokens: list[list[int]] = []
        self.last: tuple[bytes, list[int]] = (b"", [])
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return [t for piece in self.tokens for t in piece]

    def append(self, more: str) -> None:
        """Add text at the end; only the final piece is continued."""
        if not more:
            return
        at = self.starts.pop() if self.starts else 0
        del self.tokens[len(self.starts):]
        self.text += more
        for match in self.bpe.iter_pieces(self.text, at):
            piece = match.group().encode()
            begun, table = self.last
            known = table if begun and piece.startswith(begun) and match.start() == at else None
            last = self.bpe.last_tokens(piece, known)
            self.starts.append(match.start())
            self.tokens.append(self.bpe.encode_piece(piece, last))
            self.last = (piece, last)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of ``text[start:end]``; returns the pieces encoded anew.

        Cutting resumes two pieces before the edit, as a piece can depend on the
        text just behind it, and stops where an old boundary is met again.
        """
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        first = max(0, int(np.searchsorted(self.starts, start, "right")) - 3)
        at = self.starts[first] if self.starts else 0
        rest = {s + shift: i for i, s in enumerate(self.starts) if s >= end}
        starts, tokens, resume = [], [], len(self.starts)
        for match in self.bpe.iter_pieces(self.text, at):
            if match.start() >= start + len(new) and match.start() in rest:
                resume = rest[match.start()]
                break
            starts.append(match.start())
            tokens.append(self.bpe.encode_piece(match.group().encode()))
        self.starts = self.starts[:first] + starts + [s + shift for s in self.starts[resume:]]
        self.tokens = self.tokens[:first] + tokens + self.tokens[resume:]
        if self.starts:
            piece = self.text[self.starts[-1]:].encode()
            self.last = (piece, self.bpe.last_tokens(piece))
        else:
            self.last = (b"", [])
        return len(tokens)


@lru_cache(2)
def _worker_bpe(rank_file: bytes) -> ByteBpe:
    """One encoder per Python worker, so that its remembered pieces serve all batches."""
    return ByteBpe(rank_file)


#: Documents that a task encodes or decodes before it hands them on.
ROWS_AT_ONCE = 500


def _encoded(batches: Iterable[pa.RecordBatch], bpe: ByteBpe) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to ``doc_id, token_ids``."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            packed = [bpe.encode_packed(t or "") for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())],
                                             ["doc_id", "token_ids"])


def _decoded(batches: Iterable[pa.RecordBatch], bpe: ByteBpe) -> Iterator[pa.RecordBatch]:
    """``doc_id, token_ids`` with ``text_bytes`` added."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            texts = [bpe.decode(np.frombuffer(p, "<u4").tolist()) for p in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "token_ids", "text_bytes"])


def _run(rows: DataFrame, rank_file: bytes, steps: list, columns: str) -> DataFrame:
    """Pass ``rows`` through the steps, one after the other in the same Python worker."""
    shared = rows.sparkSession.sparkContext.broadcast(rank_file)
    ids = rows.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for step in steps:
            batches = step(batches, _worker_bpe(shared.value))
        return batches

    return rows.mapInArrow(work, f"doc_id {ids}, {columns}")


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, four bytes a
    token.  A NULL or empty text has no tokens.  Texts are encoded whole; other
    columns are ignored, and repeated rows give repeated results.
    """
    return _run(docs.select("doc_id", "text"), rank_file, [_encoded], "token_ids binary")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, token_ids`` with ``text_bytes``, the bytes that the tokens stand for."""
    return _run(encoded.select("doc_id", "token_ids"), rank_file, [_decoded],
                "token_ids binary, text_bytes binary")


def round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """What ``decode_documents`` makes of ``encode_documents``, with one encoder per task."""
    return _run(docs.select("doc_id", "text"), rank_file, [_encoded, _decoded],
                "token_ids binary, text_bytes binary")


def encoding_digests_job(spark: SparkSession, data_dir: str | None,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; report token counts and digests of both."""
    done = round_trip(read_table(spark, data_dir, "documents"), read_ranks(tokenizer_dir))
    return done.select("doc_id",
                       (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("text_bytes", 256).alias("decoded_sha256"))
