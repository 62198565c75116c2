"""Tables that take small batches without rewriting what they hold.

``keyed`` rewrites every partition that a batch touches, which suits batches that bring most of
a partition anew.  A layered table suits the others, say a few changed rows among years of them:

* ``append`` stores a batch as a layer of its own;
* ``read`` merges all layers, by the same function that a table always uses;
* once ``FANOUT`` layers of a size have gathered, they are merged into one of the next size.  So a
  row is rewritten about once for every eightfold growth, and few layers have to be read.

The merging function must not care how often or in which order it is applied: the latest row
per key is such a function, or distinct rows.  The column ``LAYER`` tells it which batch a row
came with, where later batches are to win.

What counts is listed in a small file.  Layers are written first and listed afterwards, in
places that the last list does not name, so a run that stops anywhere leaves the table as it was;
the next run writes over what it left behind.  There may be one writer at a time.  A table that was
read must be used before the next batch is appended.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import read_text, write_text

#: Layers of a size that are merged into one of the next size.
FANOUT = 8
#: Number of the batch that a row came with.
LAYER = "_layer"
#: Parts of a table by the hash of ``cluster_by``; rows of a part lie in neighbouring files.
BUCKETS = 1024
BUCKET = "_bucket"


def bucket_of(column: str) -> Column:
    """The part of a clustered table that holds a value."""
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class _Listed:
    """The layers that make up a table, each as (size, place)."""

    version: int = 0
    layers: list[list[int]] = field(default_factory=list)
    schema: dict | None = None


@dataclass(frozen=True)
class LayeredTable:
    """A table below ``path`` whose layers ``merge`` combines.

    With ``cluster_by``, a column that ``merge`` never changes, readers can pick some
    buckets and skip the files and row groups of all others.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    cluster_by: str | None = None

    def _listed(self) -> _Listed:
        """The newest complete list.  Two files take turns, so one is always whole."""
        found = [_Listed()]
        for turn in (0, 1):
            text = read_text(self.spark, f"{self.path}/layers-{turn}.json")
            if text and text.endswith("\n"):
                found.append(_Listed(**json.loads(text)))
        return max(found, key=lambda listed: listed.version)

    def _list(self, listed: _Listed) -> None:
        write_text(self.spark, f"{self.path}/layers-{listed.version % 2}.json", json.dumps(vars(listed)) + "\n")

    def _place(self, size: int, place: int) -> str:
        return f"{self.path}/size={size}/place={place}"

    def _layers(self, listed: _Listed, layers: list[list[int]]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(listed.schema)).parquet(*[self._place(*x) for x in layers])

    def _write(self, rows: DataFrame, listed: _Listed, size: int) -> list[int]:
        """Write a layer to a free place of its size."""
        taken = {place for s, place in listed.layers if s == size}
        place = next(p for p in range(len(taken) + 1) if p not in taken)
        if self.cluster_by:
            rows = rows.repartitionByRange(BUCKET).sortWithinPartitions(BUCKET)
        rows.write.mode("overwrite").parquet(self._place(size, place))
        return [size, place]

    def append(self, rows: DataFrame) -> DataFrame:
        """Add a batch.  Adding it once more changes nothing, unless ``merge`` looks at ``LAYER``.

        Returns the batch as it was stored, so that nobody has to work it out again.
        """
        listed = self._listed()
        rows = rows.withColumn(LAYER, F.lit(listed.version + 1).cast("bigint"))
        if self.cluster_by:
            rows = rows.withColumn(BUCKET, bucket_of(self.cluster_by))
        fields = {f["name"]: f for s in (rows.schema.jsonValue(), listed.schema or {"fields": []}) for f in s["fields"]}
        schema = {"type": "struct", "fields": list(fields.values())}
        layer = self._write(self.merge(rows), listed, 0)
        listed = _Listed(listed.version + 1, [*listed.layers, layer], schema)
        self._list(listed)
        self._compact()
        return self._layers(listed, [layer])

    def _compact(self) -> None:
        """Merge layers of a size into one of the next, as long as ``FANOUT`` of them are there."""
        size = 0
        while True:
            listed = self._listed()
            full = [layer for layer in listed.layers if layer[0] == size]
            if len(full) < FANOUT:
                return
            layer = self._write(self.merge(self._layers(listed, full)), listed, size + 1)
            rest = [other for other in listed.layers if other not in full]
            self._list(_Listed(listed.version + 1, [*rest, layer], listed.schema))
            size += 1

    def exists(self) -> bool:
        """Whether any batch was appended."""
        return bool(self._listed().version)

    def read(self, buckets: list[int] | None = None,
             pick: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The merged rows, of ``buckets`` only if they are given.  There must have been a batch.

        ``pick`` may drop rows before they are merged, all of a key or none.
        """
        listed = self._listed()
        rows = self._layers(listed, listed.layers)
        if buckets is not None:
            rows = rows.where(F.col(BUCKET).isin(buckets))
        return self.merge(pick(rows)).drop(LAYER, BUCKET)
