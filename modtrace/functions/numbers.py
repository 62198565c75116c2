"""Strict reading of integers stored as text.

Failure counters arrive as raw text.  A value is read as:

* NULL, ``''``, ``'null'`` or ``'NULL'`` -> 0;
* an optional ``+``/``-`` followed by digits and nothing else -> its value,
  provided it fits the target width;
* anything else (``' 2'``, ``'1.0'``, ``'x'``, out of range) -> malformed.

Spark's own cast trims blanks and accepts decimals, so the shape is checked
with an anchored regular expression first.  ``\\z`` is used rather than
``$`` because ``$`` also matches before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import is_null_token

INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"

_TYPES = {32: "int", 64: "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict(c: Column | str, bits: int = 32) -> Column:
    """The integer value, 0 for NULL spellings, NULL when malformed."""
    c = _col(c)
    target = _TYPES[bits]
    return (F.when(is_null_token(c), F.lit(0).cast(target))
             .when(c.rlike(INTEGER_SHAPE), c.try_cast(target))
             .otherwise(F.lit(None).cast(target)))


def integer_sign(c: Column | str) -> Column:
    """-1, 0 or 1 for an integer of any length, 0 for NULL spellings, NULL when malformed."""
    c = _col(c)
    return (F.when(is_null_token(c), F.lit(0))
             .when(~c.rlike(INTEGER_SHAPE), F.lit(None).cast("int"))
             .when(~c.rlike("[1-9]"), F.lit(0))
             .when(c.startswith("-"), F.lit(-1)).otherwise(F.lit(1)))


def is_malformed(c: Column | str, bits: int = 32) -> Column:
    """True where ``parse_strict`` cannot read the value."""
    return parse_strict(c, bits).isNull()


def default_zero(c: Column | str, type_name: str = "int") -> Column:
    """Integer column with NULL replaced by 0, keeping the column's type."""
    return F.coalesce(_col(c), F.lit(0).cast(type_name))


def parse_strict_or_fail(c: Column | str, bits: int = 32, label: str = "value") -> Column:
    """Like ``parse_strict``, but a malformed value fails the job with an error.

    For loads that must stop rather than quarantine; the check runs inside
    the projection, so it costs no extra pass.
    """
    c = _col(c)
    value = parse_strict(c, bits)
    return F.when(value.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {label}: "),
                                         F.coalesce(c, F.lit("NULL"))))
                  .cast(_TYPES[bits])).otherwise(value)
