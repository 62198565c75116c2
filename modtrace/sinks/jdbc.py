"""Writing to operational databases over JDBC.

* ``append_jdbc``: plain inserts in batches through Spark's JDBC writer,
  which binds values as parameters (quotes in values arrive intact).  A
  rerun appends the rows again.
* ``upsert_jdbc``: Spark's writer has no upsert mode, so rows go to a
  staging table first and one ``MERGE`` statement, run by the database,
  applies them by key.  The staging write is repeatable, and so is the
  ``MERGE``, which makes the whole upsert safe to rerun.

Identifiers are quoted, so configured column-name case is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .keyed import latest_update


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """Standard SQL ``MERGE`` applying ``staging`` to ``target`` by ``keys``."""
    on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
    sets = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in columns if c not in keys)
    cols = ", ".join(quote(c) for c in columns)
    vals = ", ".join(f"s.{quote(c)}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` with batched, parameter-bound inserts."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties)


def execute_statement(spark: SparkSession, url: str, properties: dict[str, str],
                      sql: str) -> None:
    """Run one statement on the database from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(sql)
        finally:
            stmt.close()
    finally:
        conn.close()


def upsert_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str, keys: list[str],
                properties: dict[str, str], staging: str | None = None,
                batch_size: int = 1000) -> None:
    """Upsert ``df`` into ``table`` by ``keys`` through a staging table and ``MERGE``.

    A ``MERGE`` fails on repeated keys, so one row per key is staged.
    """
    staging = staging or f"{table}_staging"
    (latest_update(df, keys).select(df.columns).write.mode("overwrite").option("batchsize", str(batch_size))
       .option("truncate", "true").jdbc(url, staging, properties=properties))
    execute_statement(spark, url, properties,
                      merge_statement(table, staging, keys, df.columns))
