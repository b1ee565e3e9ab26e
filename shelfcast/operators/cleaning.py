"""Row and column cleaning: de-duplication, zero removal, missing values, labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_HOLIDAY = "No Event or Holiday"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType, T.BooleanType)


def unique_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row of each group of copies.

    The tables promise that rows equal in ``key`` are identical copies, so any
    projection that contains the key has one distinct row per key value.  A
    plain ``distinct`` is a hash aggregate with map-side partial aggregation,
    whereas de-duplicating on the key would pick the other columns with a
    sort-based ``first``.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise KeyError(f"the rows must keep their key columns {missing}")
    return df.distinct()


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric and boolean columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def _zero(col: str, df: DataFrame) -> Column:
    if isinstance(df.schema[col].dataType, T.BooleanType):
        return F.lit(False)
    return F.lit(0)


def all_zero_flags(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per numeric or boolean column: ``column_name`` and ``all_zero``.

    ``all_zero`` is true when every value equals 0 (``False`` counts as 0); a NULL
    or any non-zero value makes it false, and an empty table gives false.  One
    aggregation pass computes every flag.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, all_zero boolean")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [
        F.bool_and(F.coalesce(F.col(c) == _zero(c, df), F.lit(False))).alias(f"__z{i}")
        for i, c in enumerate(cols)
    ]
    flags = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.coalesce(F.col(f"__z{i}"), F.lit(False)) & (F.col("__rows") > 0)).alias("all_zero"))
        for i, c in enumerate(cols)
    ])).alias("f")
    return flags.select(stacked).select("f.column_name", "f.all_zero")


def drop_all_zero_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop each numeric or boolean column whose values all equal 0; rows are untouched.

    Columns in ``keep`` are never dropped.  Each candidate is checked with a
    ``limit(1)`` search for a value that is not 0, which stops at the first
    such row, so a column with an early non-zero value costs one small task.
    An empty table keeps all its columns.
    """
    keep = set(keep)
    candidates = [c for c in numeric_columns(df) if c not in keep]
    dropped = []
    for c in candidates:
        nonzero = df.select(c).where(~F.col(c).eqNullSafe(_zero(c, df))).limit(1)
        if not nonzero.take(1):
            if df.select(F.lit(1)).limit(1).take(1):
                dropped.append(c)
    return df.drop(*dropped) if dropped else df


def label_performance(value: str = "sales", benchmark: str = "sales_state_avg") -> Column:
    """``High`` if strictly above the benchmark, else ``Low``; ties and NULLs are ``Low``."""
    return F.when(F.col(value) > F.col(benchmark), F.lit("High")).otherwise(F.lit("Low"))


def collapse_categories(col: str, values: Iterable[str], other: str = "OTHERS") -> Column:
    """Replace each of a fixed list of values by one label."""
    return F.when(F.col(col).isin(list(values)), F.lit(other)).otherwise(F.col(col))


def zero_sales_groups(sales: DataFrame, keys: Sequence[str] = ("id", "store_nbr", "family")) -> DataFrame:
    """Groups whose summed sales equal 0, a NULL counting as 0 (GROUP BY ... HAVING)."""
    return (sales.groupBy(*keys)
            .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))
            .where(F.col("sales") == 0)
            .drop("sales"))


def remove_zero_sales(sales: DataFrame, keys: Sequence[str] = ("id", "store_nbr", "family")) -> DataFrame:
    """Remove every row of a group whose sales sum to 0.

    With the default keys each row is its own group, so this is a row filter and
    needs no shuffle; with coarser keys it is an anti join against the zero
    groups.
    """
    if "id" in keys:
        return sales.where(F.coalesce(F.col("sales"), F.lit(0.0)) != 0)
    return sales.join(zero_sales_groups(sales, keys), list(keys), "left_anti")
