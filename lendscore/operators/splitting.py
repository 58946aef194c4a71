"""Person-level splits, stratified folds and class weights.

Labels are per person but examples are per account, so every split is made
on the person id: all of a person's accounts land on one side.  Draws are
seeded hashes of the person id (``functions.draws``), so they do not depend
on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.functions import person_key
from lendscore.functions.draws import uniform_draw
from lendscore.operators.ordering import global_rank
from lendscore.sources.tables import materialize

TEST_REMAINDERS = (0, 1, 2)


def person_split(df: DataFrame, id_col: str = "ID_NUMBER", remainders=TEST_REMAINDERS) -> DataFrame:
    """Add ``split``: 'test' when the person key mod 10 is in ``remainders``."""
    key = person_key(id_col)
    is_test = F.coalesce((key % 10).isin(*remainders), F.lit(False))
    return df.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def train_test_split(df: DataFrame, id_col: str = "ID_NUMBER", test_size: float = 0.3,
                     seed: int = 0) -> DataFrame:
    """Add ``split`` from a seeded per-person draw (unstratified)."""
    u = uniform_draw(seed, F.col(id_col))
    return df.withColumn("split", F.when(u < F.lit(test_size), F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(persons: DataFrame, label: str, k: int = 10, seed: int = 0,
                     id_col: str = "ID_NUMBER") -> DataFrame:
    """Assign each person (one row each) a fold 0..k-1, balanced per class.

    Persons are ordered by class, then by a seeded draw; the rank inside the
    class modulo ``k`` is the fold, so fold sizes in a class differ by at
    most one.  The global rank is computed by bucketed windows with offsets,
    never in a single task.
    """
    persons = materialize(persons, "persons")
    sizes = dict(persons.groupBy(label).agg(F.count(F.lit(1))).collect())
    classes = sorted(sizes)
    code = F.lit(0)
    for i, c in enumerate(classes):
        code = F.when(F.col(label) == F.lit(c), F.lit(i)).otherwise(code)
    keyed = (persons
             .withColumn("__class", code)
             .withColumn("__key", F.col("__class").cast("double") + uniform_draw(seed, F.col(id_col))))
    ranked = global_rank(keyed, "__key", tiebreak=[id_col])
    offset, start = F.lit(0), 0
    for i, c in enumerate(classes):
        offset = F.when(F.col("__class") == i, F.lit(start)).otherwise(offset)
        start += sizes[c]
    return (ranked.withColumn("fold", ((F.col("rank") - offset) % k).cast("int"))
            .drop("__class", "__key", "rank"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n / (2 * n_class) per label value."""
    from pyspark.sql import Window
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_class"))
    # One row per class: the window is over two rows.
    n = F.sum("n_class").over(Window.partitionBy())
    return counts.select("label", F.col("n_class").cast("long"),
                         (n.cast("double") / (F.lit(2.0) * F.col("n_class"))).alias("weight"))


def with_class_weight(df: DataFrame, label: str = "label", weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight of each row's label."""
    weights = class_weights(df, label).select(F.col("label").alias("__l"), F.col("weight").alias(weight_col))
    return (df.join(F.broadcast(weights), F.col(label) == F.col("__l"), "left").drop("__l"))
