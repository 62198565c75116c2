"""Whole-table normalisation, generated from the schema as one ``select``.

Each function maps a DataFrame to a DataFrame with a single projection, so
it stays inside whole-stage code generation and adds no shuffle.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import default_zero, integer_sign, parse_strict
from ..functions.render import as_text, is_scalar
from ..functions.text import clean_text

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def clean_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean every text column (or the given ones); other columns untouched."""
    chosen = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[clean_text(c).alias(c) if c in chosen else F.col(c)
                       for c in df.columns])


def clean_by_type(df: DataFrame) -> DataFrame:
    """Clean text, default NULL integers to 0, pass other types through."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(clean_text(f.name).alias(f.name))
        elif isinstance(f.dataType, _INTEGRAL):
            out.append(default_zero(f.name, f.dataType.simpleString()).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def stringify(df: DataFrame, drop_complex: bool = True) -> DataFrame:
    """Every scalar column as text, NULLs and blanks kept.

    Array, map and struct columns are dropped (``drop_complex``) or kept
    unchanged.
    """
    out = []
    for f in df.schema.fields:
        if is_scalar(f.dataType):
            out.append(as_text(f.name, f.dataType).alias(f.name))
        elif not drop_complex:
            out.append(F.col(f.name))
    return df.select(*out)


def to_clean_text(df: DataFrame) -> DataFrame:
    """Render every scalar column as text, then clean it (mirror tables)."""
    return df.select(*[clean_text(as_text(f.name, f.dataType)).alias(f.name)
                       for f in df.schema.fields if is_scalar(f.dataType)])


def fold_names(df: DataFrame, upper: bool = True) -> DataFrame:
    """Upper- (or lower-) case every column name; values untouched."""
    return df.toDF(*[c.upper() if upper else c.lower() for c in df.columns])


def stamp(df: DataFrame, column: str, as_of: str) -> DataFrame:
    """Append one load time, the same text for every row of a run."""
    return df.withColumn(column, F.lit(as_of))


def conform(df: DataFrame, names: list[str], not_null: list[str],
            label: str = "row") -> DataFrame:
    """Rename by position and fail the job on NULL in a required field.

    ``raise_error`` runs inside the projection, so the check costs no extra
    pass; the first offending row aborts the write.
    """
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}")
    renamed = df.toDF(*names)
    checked = []
    for c in names:
        if c in not_null:
            checked.append(F.when(F.col(c).isNull(),
                                  F.raise_error(F.lit(f"{label}: NULL in required field {c}"))
                                  .cast(renamed.schema[c].dataType))
                           .otherwise(F.col(c)).alias(c))
        else:
            checked.append(F.col(c))
    return renamed.select(*checked)


def parse_counters(df: DataFrame, counters: list[str], bits: int | None = 32,
                   suffix: str = "_value") -> DataFrame:
    """Add a strictly parsed integer next to each raw text counter, plus ``reason``.

    Without ``bits`` only the sign is read, which no integer is too long for.

    ``reason`` lists the malformed counters joined by ``,`` in the given
    order, or is NULL when every counter is well formed.
    """
    parsed = {c: parse_strict(c, bits) if bits else integer_sign(c) for c in counters}
    bad = [F.when(v.isNull(), F.lit(c)) for c, v in parsed.items()]
    reason = F.concat_ws(",", *bad)
    return df.select("*", *[v.alias(c + suffix) for c, v in parsed.items()],
                     F.when(reason == "", F.lit(None).cast("string"))
                      .otherwise(reason).alias("reason"))


def split_valid(df: DataFrame, bad: Column,
                observation: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Split into (good, bad) rows by a predicate, optionally counting both.

    With an ``Observation``, the good and bad row counts are collected as a
    side effect of whichever action first runs over the returned frames.
    """
    flagged = df.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    if observation is not None:
        flagged = flagged.observe(
            observation,
            F.count(F.when(~F.col("_bad"), 1)).alias("good_rows"),
            F.count(F.when(F.col("_bad"), 1)).alias("bad_rows"))
    good = flagged.where(~F.col("_bad")).drop("_bad")
    bad_rows = flagged.where(F.col("_bad")).drop("_bad")
    return good, bad_rows
