"""Rendering typed values as text for text-only target tables.

Report and mirror tables store every value as text.  The forms are:

* integers in plain digits, decimals with their declared scale;
* doubles in the shortest round-trip form, with exponent notation below
  1.0E-3 and from 1.0E7 (``1.0E7``) -- Spark's own double-to-text cast;
* booleans ``true``/``false``; dates ``yyyy-MM-dd``;
* timestamps ``yyyy-MM-dd HH:mm:ss`` (fractions are cut off);
* NULL stays NULL; text is passed through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

SCALAR_TYPES = (
    T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.DecimalType, T.FloatType, T.DoubleType, T.BooleanType, T.DateType,
    T.TimestampType, T.TimestampNTZType, T.BinaryType,
)


def is_scalar(dtype: T.DataType) -> bool:
    return isinstance(dtype, SCALAR_TYPES)


def as_text(c: Column | str, dtype: T.DataType) -> Column:
    """Column ``c`` of type ``dtype`` rendered as text."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIME_FORMAT)
    return c.cast("string")
