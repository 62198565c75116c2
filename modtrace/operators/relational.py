"""Relational building blocks of the jobs, all DataFrame -> DataFrame.

Skew is the main design constraint: one golden-sample module is re-run at
every plant all the time, so a single key may hold a large share of all
rows.  Per-key "latest" selection is therefore written as grouped
aggregation (partial aggregation runs map-side, so each map task ships at
most one row per key) instead of a window, which would pull every row of a
hot key into one task and sort it there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   keep_null_keys: bool = False) -> DataFrame:
    """Exactly one row per key: the greatest by ``order`` (NULL lowest).

    ``order`` lists the comparison columns by priority; any column of ``df``
    not in ``keys`` or ``order`` is appended as a final tie-break so the
    result is deterministic.  ``max`` over a struct compares field by field
    with NULL lowest, which is exactly the required ranking, and it combines
    partially before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + rest
    if not keep_null_keys:
        df = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    best = (df.groupBy(*keys)
              .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")))
    return best.select(*[F.col(c) for c in df.columns if c in keys],
                       *[F.col(f"_best.{c}").alias(c) for c in ranked]).select(*df.columns)


def latest_with_ties(df: DataFrame, keys: list[str], time: str,
                     eligible: Column | None = None) -> DataFrame:
    """All distinct rows at each key's greatest ``time`` among eligible rows.

    The greatest time is computed by a grouped max (map-side combine), then
    joined back on ``keys + [time]``.  Joining on the time as well spreads a
    hot key's rows over many partitions.  Rows sharing the key and time are
    kept whether or not they are eligible themselves; exact duplicates go.
    """
    source = df if eligible is None else df.where(eligible)
    latest = source.groupBy(*keys).agg(F.max(time).alias(time))
    return df.join(latest, on=[*keys, time], how="inner").select(*df.columns).distinct()


#: Rows that one task holds where rows of a large table meet by key.
ROWS_PER_TASK = 1 << 18


def tasks_for(tables: list[DataFrame], rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks for all rows of ``tables``.  They are counted, for files from their footers."""
    return sum(table.count() for table in tables) // rows_per_task + 1


def distinct_rows(table: DataFrame, rows_per_task: int = ROWS_PER_TASK, keys: list[str] | None = None,
                  tasks: int | None = None) -> DataFrame:
    """Distinct rows of a wide table that holds few repeats; NULL equals NULL.

    ``distinct`` first collects the rows of each input split in memory, which saves little
    where most rows differ.  Here equal rows meet in one of many small tasks, whose
    number grows with the table.  A caller that has counted the rows names the ``tasks``, and
    ``keys`` if few rows agree in these columns, so that not every column is hashed.
    """
    return table.repartition(tasks or tasks_for([table], rows_per_task), *(keys or table.columns)).distinct()


def union_tagged(sources: dict[str, DataFrame], id_col: str = "id",
                 sep: str = "_") -> DataFrame:
    """Bag union of same-shaped frames; ids become ``<tag><sep><id>`` text."""
    parts = [df.withColumn(id_col, F.concat(F.lit(f"{tag}{sep}"), F.col(id_col).cast("string")))
             for tag, df in sources.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a
    large table; beyond the bound the frame is returned unchanged and the
    join falls back to a shuffle (or to a runtime broadcast chosen by
    adaptive execution from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_join_hot_right(left: DataFrame, right: DataFrame, left_key: str,
                        right_key: str) -> DataFrame:
    """Left outer join whose right side may hold hot keys.

    Adaptive execution splits a skewed partition only on the outer side of
    an outer join, so a key holding a large share of the right side would
    land in one task.  The same result is built from two skew-safe parts:
    the matches, by an inner join (skewed partitions can be split on either
    side), and the left rows without a match, by an anti join against the
    right side's distinct keys (partial aggregation collapses a hot key to
    one row per map task).  NULL keys never match, as in a left join.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    keys = right.select(F.col(right_key).alias("_right_key")) \
                .where(F.col("_right_key").isNotNull()).distinct()
    unmatched = left.join(keys, left[left_key] == keys["_right_key"], "left_anti")
    unmatched = unmatched.select(
        *[F.col(c) for c in left.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return matched.select(*left.columns, *right.columns).unionByName(unmatched)


#: Rows of a key on the right side from which its matches are made in several parts.
CROWD = 64


def left_join_crowded(left: DataFrame, right: DataFrame, left_key: str, right_key: str, tasks: int) -> DataFrame:
    """Left outer join in which a key may have many rows on both sides.

    Such a key's matches are as many as the product of both, far more than the rows read.  So
    its left rows are dealt to parts, each of which gets all its right rows, and the
    parts to ``tasks`` tasks.  NULL keys never match, as in a left join.
    """
    crowded = broadcast_if_small(
        right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("_crowd"))
        .agg(F.ceil(F.count("*") / CROWD).cast("int").alias("_parts")).where("_parts > 1"))
    lefts = left.join(crowded, left[left_key] == crowded["_crowd"], "left").select(
        *left.columns, F.coalesce(F.pmod(F.xxhash64(*left.columns), "_parts"), F.lit(0)).cast("int").alias("_left_part"))
    rights = right.join(crowded, right[right_key] == crowded["_crowd"], "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_right_part"))
    return (lefts.repartition(tasks, left_key, "_left_part")
            .join(rights.repartition(tasks, right_key, "_right_part"),
                  (F.col(left_key) == F.col(right_key)) & (F.col("_left_part") == F.col("_right_part")), "left")
            .select(*left.columns, *right.columns))


def unpivot_positive(df: DataFrame, keep: list[str], counters: dict[str, str],
                     label_col: str, value_col: str) -> DataFrame:
    """One row per counter above 0: ``keep`` columns, the label and the value.

    ``counters`` maps a label to an integer column.  Rows with no positive
    counter are dropped before the generator runs.
    """
    any_positive = reduce(lambda a, b: a | b, [F.col(c) > 0 for c in counters.values()])
    pairs = F.array(*[F.struct(F.lit(label).alias(label_col), F.col(c).alias(value_col))
                      for label, c in counters.items()])
    return (df.where(any_positive)
              .select(*keep, F.inline(pairs))
              .where(F.col(value_col) > 0))
