"""Loading the chain's tables from one folder.

``load_tables`` gives lazy DataFrames: nothing is read until a job runs, and each
job reads only the columns and row groups it needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.csv_import import scan_csv
from shelfcast.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one named table from ``base_dir`` with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    path = f"{base_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    raise ValueError(f"unknown table format {fmt!r}")


@dataclass
class Tables:
    """The chain's tables in one folder, read lazily on first use."""

    spark: SparkSession
    base_dir: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]

    def replace(self, **tables: DataFrame) -> Tables:
        """The same tables with the given ones in place of those in the folder."""
        return Tables(self.spark, self.base_dir, self.fmt, self._cache | tables)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Tables:
    """All named tables of ``base_dir`` as lazy DataFrames."""
    return Tables(spark, base_dir, fmt)
