"""Reading source tables for replication: files, catalog tables or JDBC.

A replication source is a table plus a column list and an optional
free-text condition.  The condition is written in the *source's* dialect
and is evaluated by the source:

* JDBC: the projection and the condition go into a derived table
  ``(SELECT cols FROM table WHERE cond) src`` that the database runs
  itself; with a numeric split column and bounds, Spark opens
  ``num_partitions`` connections that each read one key range.
* Files and catalog tables: the condition is Spark SQL and becomes a
  ``where`` that Catalyst pushes into the scan.

A flag ``is_all = "1"`` discards the condition (full copy).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SourceSpec:
    """Where to read a replicated table from, and what part of it."""

    table: str
    columns: list[str] | None = None
    condition: str | None = None
    is_all: bool = False
    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    split_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None

    @property
    def effective_condition(self) -> str | None:
        return None if self.is_all else self.condition

    def with_condition(self, condition: str | None, is_all: bool = False) -> "SourceSpec":
        return replace(self, condition=condition, is_all=is_all)


def jdbc_query(spec: SourceSpec) -> str:
    """The derived table the database evaluates: projection plus condition."""
    cols = ", ".join(spec.columns) if spec.columns else "*"
    where = f" WHERE {spec.effective_condition}" if spec.effective_condition else ""
    return f"(SELECT {cols} FROM {spec.table}{where}) src"


def jdbc_options(spec: SourceSpec) -> dict[str, str]:
    """Reader options for a (possibly parallel) JDBC read of ``spec``."""
    opts = dict(spec.options)
    opts["dbtable"] = jdbc_query(spec)
    if spec.split_column and spec.num_partitions:
        if spec.lower_bound is None or spec.upper_bound is None:
            raise ValueError("a parallel JDBC read needs lower and upper bounds")
        opts.update(partitionColumn=spec.split_column, lowerBound=str(spec.lower_bound),
                    upperBound=str(spec.upper_bound), numPartitions=str(spec.num_partitions))
    return opts


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """The projected, filtered source rows as a DataFrame."""
    if spec.format == "jdbc":
        return spark.read.format("jdbc").options(**jdbc_options(spec)).load()
    if spec.path is None:
        df = spark.table(spec.table)
    else:
        df = spark.read.format(spec.format).options(**spec.options).load(spec.path)
    if spec.effective_condition:
        df = df.where(F.expr(spec.effective_condition))
    if spec.columns:
        df = df.select(*spec.columns)
    return df


def read_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export with inferred types; malformed rows fail the read."""
    return spark.read.csv(path, header=True, inferSchema=True, mode="FAILFAST")


def settings_from_conf(spark: SparkSession, prefix: str, defaults: dict[str, str]) -> dict[str, str]:
    """Job settings ``<prefix><name>`` from the session, falling back to ``defaults``."""
    return {name: spark.conf.get(f"{prefix}{name}", value) for name, value in defaults.items()}
