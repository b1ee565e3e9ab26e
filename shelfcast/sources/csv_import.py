"""From CSV exports to typed Parquet tables that every job can read.

Columns are found by their header name, wherever they stand, and every value
must be written the way its column's type is: a value that does not fit ends the
import with an error and never becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.session import new_output_path, write_table
from shelfcast.sources.schemas import TABLE_SCHEMAS

EXPORTED_TABLES = ("stores", "store_sales", "store_sales_test", "store_transactions", "holiday_events", "oil_prices")

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
WRITTEN_AS = {
    T.IntegerType(): _WHOLE_NUMBER,
    T.LongType(): _WHOLE_NUMBER,
    T.DoubleType(): r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Inf(inity)?)$",
    T.DateType(): r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    T.BooleanType(): r"^([tT]rue|[fF]alse|TRUE|FALSE)$",
}


def typed_column(name: str, kind: T.DataType) -> Column:
    """The text column ``name`` as ``kind``; a text that is not such a value raises, NULL stays NULL."""
    text = F.col(f"`{name}`")
    if kind == T.StringType():
        return text
    value = text.try_cast(kind)
    if kind in WRITTEN_AS:
        value = F.when(text.rlike(WRITTEN_AS[kind]), value)
    wrong = F.raise_error(F.concat(F.lit(f"column {name}: not a {kind.simpleString()}: "), text))
    return F.when(text.isNotNull(), F.coalesce(value, wrong.cast(kind))).alias(name)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """The columns of ``schema`` from a CSV file, or a folder of files, with a header line.

    An empty field is NULL and ``""`` an empty text.  Quoted fields may hold
    commas, doubled quotes and line breaks; since a line break may then lie inside
    a field, each file is read by one task.  Without ``line_breaks`` large files are
    split among tasks.  Other columns are ignored; a missing one raises.
    """
    reader = spark.read.options(header=True, escape='"', nullValue=None, emptyValue="", multiLine=line_breaks,
                                mode="FAILFAST", enforceSchema=False, columnPruning=False)
    texts = reader.csv(path)
    missing = [name for name in schema.names if name not in texts.columns]
    if missing:
        raise KeyError(f"{path} has no columns {missing}")
    return texts.select(*[typed_column(field.name, field.dataType) for field in schema])


def import_csv_tables(spark: SparkSession, csv_dir: str, names: Sequence[str] = EXPORTED_TABLES) -> str:
    """Write ``<csv_dir>/<name>.csv`` of every name as a typed table; returns the folder that jobs read them from."""
    folder = new_output_path(spark, "imported")
    for name in names:
        write_table(scan_csv(spark, f"{csv_dir}/{name}.csv", TABLE_SCHEMAS[name]), name, f"{folder}/{name}.parquet")
    return folder


def load_report(spark: SparkSession, base_dir: str, names: Sequence[str] = EXPORTED_TABLES) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the tables in ``base_dir``."""

    def report(name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        table = spark.read.schema(schema).parquet(f"{base_dir}/{name}.parquet")
        counted = table.agg(F.count("*").alias("n"), *[f(c).alias(f"{kind}_{c}") for c in schema.names for kind, f in (
            ("filled", F.count), ("distinct", F.count_distinct))])
        return counted.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("n").alias("n_rows"),
                     (F.col("n") - F.col(f"filled_{c}")).alias("n_nulls"), F.col(f"distinct_{c}").alias("n_distinct"))
            for c in schema.names])))

    return reduce(DataFrame.unionByName, map(report, names))
