"""Text cleaning as Spark column expressions.

Source systems write missing values in several ways (SQL NULL, empty text,
the words ``null`` and ``NULL``) and pad values with blanks, tabs and line
breaks.  Before values reach a keyed target they are normalised once:

* NULL, ``''``, ``'null'`` and ``'NULL'`` become ``''``;
* anything else loses leading and trailing characters U+0000 to U+0020.

The token test runs *before* trimming, so ``' null '`` becomes ``'null'``;
cleaning is therefore not idempotent and must be applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value that cleaning maps to empty text.
NULL_TOKENS = ("", "null", "NULL")

# Characters trimmed from both ends: every code point from U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x00, 0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str) -> Column:
    """True where the value is NULL or one of the NULL spellings."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def trim_controls(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends (Spark's ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def clean_text(c: Column | str) -> Column:
    """Normalise one text value: NULL spellings to ``''``, others trimmed."""
    c = _col(c)
    return F.when(is_null_token(c), F.lit("")).otherwise(trim_controls(c))


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Exact-match value recode; unmapped values and NULL stay as they are."""
    c = _col(c)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


# The production line COB5 was merged into COB2; reports use the new code.
COB_RECODE = {"COB5": "COB2"}
