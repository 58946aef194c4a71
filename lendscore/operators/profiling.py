"""Table profiles: value frequencies, column types and class balance.

Each profile is one aggregate over the whole table; only the small result
(one row per column, value or class) is reshaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIMPLE_TYPES = {
    T.StringType: "string", T.IntegerType: "int", T.LongType: "long", T.DoubleType: "double",
    T.DateType: "date", T.TimestampType: "timestamp", T.TimestampNTZType: "timestamp",
    T.BooleanType: "boolean", T.FloatType: "float", T.ShortType: "short", T.ByteType: "byte",
}


def simple_type_name(dt: T.DataType) -> str:
    return _SIMPLE_TYPES.get(type(dt), dt.simpleString())


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value, most frequent first (ties by value)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("value")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, simple type and non-null count of every column.

    One pass computes all counts; the single result row is unpivoted.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    meta = [(i, f.name, simple_type_name(f.dataType)) for i, f in enumerate(fields)]
    stack = ", ".join(f"{i}, '{name}', '{tname}', c{i}" for i, name, tname in meta)
    return counts.selectExpr(
        f"stack({len(meta)}, {stack}) as (position, column_name, data_type, non_null)",
        "__rows as rows",
    ).select(F.col("position").cast("int"), "column_name", "data_type",
             F.col("non_null").cast("long"), F.col("rows").cast("long"))


def class_balance(df: DataFrame, label: str = "defaulter") -> DataFrame:
    """Rows and percentage share per class of ``label``."""
    counts = df.groupBy(F.col(label).alias("defaulter")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_whole())
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def _whole():
    from pyspark.sql import Window
    # The grouped result has one row per class, so one window partition is tiny.
    return Window.partitionBy()
