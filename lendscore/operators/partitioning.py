"""Partition sizing for iterative MLlib passes."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 20_000


def right_sized(df: DataFrame, rows: int | None = None, per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` with a partition per ``per_partition`` rows at most.

    Iterative fits make one pass over the data per step, so near-empty
    partitions only add task overhead.  The count follows from the rows alone,
    so a seeded fit draws the same samples on any cluster.  Only ``coalesce``
    is used, which never shuffles.
    """
    n = rows if rows is not None else df.count()
    target = max(1, -(-n // per_partition))
    return df.coalesce(target) if target < df.rdd.getNumPartitions() else df
