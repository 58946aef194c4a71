"""Which predictors a model relies on: how far its scores move when one predictor's values change places.

Values are exchanged along one ring of all rows in random order: the first
predictor takes the values of the next row, the second those of the row after
it, and so on.  Every value is used exactly once, each row's donor is a random
other row, and one ordering serves all predictors.  The ring is cut into
blocks; a block borrows the first few rows of the next one, so no task holds
more than a block.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscore.functions.draws import uniform_draw
from lendscore.operators.models import ScoringModel, predict_vectors
from lendscore.operators.ordering import global_rank
from lendscore.sources.tables import materialize

BLOCK_ROWS = 20_000


def random_ring(rows: DataFrame, reach: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """(block, place, own, values) and the number of rows, for ``rows(values)`` in a random circular order.

    Each block is followed by the next ``reach`` rows of the ring, which are not its own.
    The order depends on the seed and the rows alone.
    """
    # Equal rows are told apart by a number, so that they get places of their own.
    numbered = (rows.groupBy("values").agg(F.count(F.lit(1)).alias("copies"))
                .select("values", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")))
    numbered = materialize(numbered.withColumn("draw", uniform_draw(seed, "values", "copy")), "numbered-rows")
    n = numbered.count()
    blocks = max(1, n // max(block_rows, reach))
    placed = global_rank(numbered, "draw", tiebreak=["values", "copy"]).select(
        F.col("rank").alias("place"), "values",
        F.least(F.floor(F.col("rank") / max(block_rows, reach)), F.lit(blocks - 1)).alias("block"))
    borrowed = placed.where(F.col("place") - F.col("block") * max(block_rows, reach) < reach).select(
        ((F.col("block") + blocks - 1) % blocks).alias("block"),
        F.when(F.col("block") == 0, F.col("place") + n).otherwise(F.col("place")).alias("place"),
        F.lit(False).alias("own"), "values")
    return placed.select("block", "place", F.lit(True).alias("own"), "values").union(borrowed), n


def permutation_importance(model: ScoringModel, accounts: DataFrame, seed: int = 0,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(predictor, importance, importance_rank) over all accounts, copies included.

    ``importance`` is the mean absolute change of the default probability when
    only that predictor's values are exchanged among the accounts.  Nothing is
    refitted.  Without accounts every importance is null.
    """
    columns, made_from = model.state.columns, model.state.made_from
    rows = model.state.transform(accounts, keep=[]).select(F.array(*[F.col(f"`{c}`") for c in columns]).alias("values"))
    ring, n = random_ring(rows, len(made_from), seed, block_rows)
    onwards = Window.partitionBy("block").orderBy("place")
    exchanged = []
    for i, (predictor, made) in enumerate(made_from.items()):
        first = columns.index(made[0]) + 1 if made else 1
        taken = F.lead(F.slice("values", first, len(made)), 1 + i % max(1, n - 1)).over(onwards)
        exchanged.append(F.struct(F.lit(predictor).alias("predictor"), taken.alias("taken"),
                                  F.lit(first).alias("first"), F.lit(len(made)).alias("width")))
    altered = ring.withColumn("exchanged", F.array(*exchanged)).where("own")
    before = predict_vectors(model.kind, model.model, altered.withColumn("features", array_to_vector("values")),
                             ["values", "exchanged"]).withColumnRenamed("default_prob", "before")
    each = before.select("before", "values", F.explode("exchanged").alias("e")).select("before", "e.predictor", F.expr(
        "concat(slice(values, 1, e.first - 1), e.taken, slice(values, e.first + e.width, size(values)))").alias("values"))
    after = predict_vectors(model.kind, model.model, each.withColumn("features", array_to_vector("values")),
                            ["before", "predictor"])
    # Decimals add up to the same sum in any order.
    moved = F.abs(F.col("default_prob") - F.col("before")).cast("decimal(20, 18)")
    means = after.groupBy("predictor").agg((F.sum(moved).cast("double") / F.count(F.lit(1))).alias("importance"))
    names = accounts.sparkSession.createDataFrame([(p,) for p in made_from], "predictor string")
    # One row per predictor.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "predictor"))
    return names.join(means, "predictor", "left").select("predictor", "importance", rank.alias("importance_rank"))
