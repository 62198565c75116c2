"""Reading the traceability tables.

Tables are named (``assembly_runs``, ``fp_tests`` ...) and resolved either
from a folder of Parquet files (``<folder>/<name>.parquet``) or, when no
folder is given, from the session catalog.  Reads are lazy: column pruning
and filters written later by the jobs reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str | None, name: str) -> DataFrame:
    """One named table: ``<folder>/<name>.parquet``, or the catalog table ``name``."""
    if folder is None:
        return spark.table(name)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, folder: str | None, names: list[str]) -> None:
    """Expose tables as temp views for SQL users."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


@dataclass(frozen=True)
class Lookups:
    """The five lookup tables of the defect report."""

    work_orders: DataFrame
    workshops: DataFrame
    error_codes: DataFrame
    module_serials: DataFrame
    serial_checks: DataFrame


class Tables:
    """Lazy handles on every table of one data folder or catalog.

    Each table is resolved once per instance; later uses share the same
    DataFrame (and its file listing and schema).
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    @property
    def assembly(self) -> DataFrame:
        return self("assembly_runs")

    @property
    def fp_tests(self) -> DataFrame:
        return self("fp_tests")

    @property
    def mod_tests(self) -> DataFrame:
        return self("mod_tests")

    def test_logs(self) -> dict[str, DataFrame]:
        """Both test logs under the tags that prefix their ids."""
        return {"FP": self.fp_tests, "MOD": self.mod_tests}

    def lookups(self) -> Lookups:
        return Lookups(self("work_orders"), self("workshops"), self("error_codes"),
                       self("module_serials"), self("serial_checks"))
