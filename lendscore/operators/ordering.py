"""Global order without a single-partition window.

A window with no ``partitionBy`` moves every row to one task.  Running sums
and ranks over a whole table are instead computed in three steps:

1. cut the ordering key into contiguous ranges at approximate quantiles;
   the number of ranges grows with the row count (about
   ``ROWS_PER_BUCKET`` rows each), and rows are placed by ``Bucketizer``'s
   binary search;
2. total each range (one small row per range, collected to the driver) and
   turn the totals into per-range offsets, joined back as a broadcast table;
3. run the window per range and add the range's offset.

Ranges are contiguous in the key and equal keys share a range, so the
result equals the global running sum exactly; only the range sizes depend
on the approximation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscore.sources.tables import materialize

ROWS_PER_BUCKET = 1_000_000


def _buckets_for(n: int, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(8, math.ceil(n / ROWS_PER_BUCKET))


def running_sums(df: DataFrame, key: str, values: Sequence[str], descending: bool = False,
                 tiebreak: Sequence[str] = (), buckets: int | None = None, inclusive: bool = True) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over rows ordered before (and, when
    ``inclusive``, including) each row by ``key`` then ``tiebreak``.

    ``key`` must be numeric and non-null.  Rows with equal ``key`` fall in
    the same range, so ``tiebreak`` only orders rows inside a range.
    """
    spark = df.sparkSession
    sort_key = (-F.col(key) if descending else F.col(key)).cast("double")
    # Counted, cut, totalled and ranked: four passes over rows that are computed once.
    keyed = materialize(df.withColumn("__sk", sort_key), "keyed-rows")
    n = keyed.count()
    b = _buckets_for(n, buckets)
    probs = [i / b for i in range(1, b)]
    edges_row = keyed.agg(F.percentile_approx("__sk", probs, max(1000, 10 * b)).alias("e")).collect()[0]["e"]
    edges = sorted(set(float(e) for e in (edges_row or [])))
    splits = [-math.inf] + edges + [math.inf]
    bucketed = (Bucketizer(splits=splits, inputCol="__sk", outputCol="__bf").transform(keyed)
                .withColumn("__bucket", F.col("__bf").cast("int")).drop("__bf"))
    totals = bucketed.groupBy("__bucket").agg(*[F.sum(v).alias(v) for v in values]).collect()
    rows, running = [], {v: 0 for v in values}
    for r in sorted(totals, key=lambda r: r["__bucket"]):
        rows.append((r["__bucket"], *[running[v] for v in values]))
        for v in values:
            running[v] += r[v] or 0
    schema = "__bucket int, " + ", ".join(f"__off_{i} {df.schema[v].dataType.simpleString()}"
                                          for i, v in enumerate(values))
    offsets = spark.createDataFrame(rows, schema) if rows else spark.createDataFrame([], schema)
    # One row per range of ROWS_PER_BUCKET rows, so the broadcast stays small.
    out = bucketed.join(F.broadcast(offsets), "__bucket", "left")
    order = [F.col("__sk").asc()] + [F.col(t) for t in tiebreak]
    frame = Window.partitionBy("__bucket").orderBy(*order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    for i, v in enumerate(values):
        in_range = F.coalesce(F.sum(v).over(frame), F.lit(0))
        offset = F.coalesce(F.col(f"__off_{i}"), F.lit(0)).cast(df.schema[v].dataType)
        out = out.withColumn(f"cum_{v}", (in_range + offset).cast(df.schema[v].dataType))
    return out.drop("__bucket", "__sk", *[f"__off_{i}" for i in range(len(values))])


def global_rank(df: DataFrame, key: str, tiebreak: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``rank`` 0..n-1 by ``key`` then ``tiebreak`` (a total order)."""
    with_one = df.withColumn("__one", F.lit(1).cast("long"))
    out = running_sums(with_one, key, ["__one"], tiebreak=tiebreak, buckets=buckets, inclusive=False)
    return out.withColumnRenamed("cum___one", "rank").drop("__one")
