"""Candidate default models on Spark MLlib, and the saved scoring model.

Each trainer fits on a prepared DataFrame (named double columns plus
``label``) and returns a fitted MLlib model; ``ScoringModel`` pairs it with
the feature state so any account table can be scored with one lazy plan:
projection -> ``VectorAssembler`` -> ``model.transform`` -> probability of
class 1.  Nothing is collected; scoring a row never depends on other rows.

Penalties follow the usual ``C`` convention: ``C * sum(loss) + |w|^2 / 2``
is the same optimum as MLlib's ``mean(loss) + regParam * |w|^2 / 2`` with
``regParam = 1 / (C * n)``, n being the (weighted) number of rows.
"""

from __future__ import annotations

import datetime as _dt
import json
import random
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml import classification as C
from pyspark.ml import regression as R
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.operators.partitioning import right_sized
from lendscore.operators.prepare import FeatureState
from lendscore.sources.tables import subfolders

MODEL_KINDS = ["logistic", "logistic_balanced", "linear_svm", "random_forest", "gradient_boosting",
               "subsampled_boosting", "mlp"]

_LOADERS = {
    "logistic": C.LogisticRegressionModel,
    "logistic_balanced": C.LogisticRegressionModel,
    "linear_svm": C.LinearSVCModel,
    "gradient_boosting": C.GBTClassificationModel,
    "subsampled_boosting": PipelineModel,
    "mlp": C.MultilayerPerceptronClassificationModel,
}


@dataclass
class ModelSettings:
    """Hyper-parameters of the candidate models."""
    c: float = 1.0
    forest_trees: int = 1000
    forest_depth: int = 30
    forest_seed: int = 0
    boosting_trees: int = 100
    boosting_depth: int = 3
    boosting_rate: float = 0.1
    small_boosting_trees: int = 10
    small_boosting_depth: int = 5
    small_boosting_columns: float = 0.3
    mlp_hidden: tuple = (25, 5)
    mlp_seed: int = 125
    mlp_max_iter: int = 100
    max_iter: int = 100


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def weighted_rows(df: DataFrame, label: str = "label") -> tuple[DataFrame, float]:
    """Rows with a balanced class weight, and the weight total."""
    from lendscore.operators.splitting import with_class_weight
    out = with_class_weight(df, label, "weight")
    return out, float(out.agg(F.sum("weight")).collect()[0][0] or 0.0)


def fit_model(kind: str, df: DataFrame, features: Sequence[str], settings: ModelSettings | None = None,
              label: str = "label", weight: str | None = None):
    """Fit one candidate model on the prepared rows of ``df``.

    ``weight`` names a column with row weights for a logistic model.
    """
    s = settings or ModelSettings()
    data = assemble(df, features)
    data = data.withColumn(label, F.col(label).cast("double"))
    if weight and kind != "logistic":
        raise ValueError(f"row weights need a logistic model, not {kind}")
    if weight:
        total = float(data.agg(F.sum(weight)).first()[0] or 0.0)
        return C.LogisticRegression(regParam=1.0 / (s.c * max(total, 1.0)), elasticNetParam=0.0, standardization=False,
                                    maxIter=s.max_iter, tol=1e-8, weightCol=weight, labelCol=label).fit(data)
    if kind in ("logistic", "linear_svm"):
        n = data.count()
        reg = 1.0 / (s.c * max(n, 1))
        if kind == "logistic":
            est = C.LogisticRegression(regParam=reg, elasticNetParam=0.0, standardization=False,
                                       fitIntercept=True, maxIter=s.max_iter, tol=1e-8, labelCol=label)
        else:
            est = C.LinearSVC(regParam=reg, standardization=False, fitIntercept=True,
                              maxIter=s.max_iter, tol=1e-8, labelCol=label)
        return est.fit(data)
    if kind == "logistic_balanced":
        data, total = weighted_rows(data, label)
        est = C.LogisticRegression(regParam=1.0 / (s.c * max(total, 1.0)), elasticNetParam=0.0,
                                   standardization=False, fitIntercept=True, maxIter=s.max_iter, tol=1e-8,
                                   weightCol="weight", labelCol=label)
        return est.fit(data)
    if kind == "random_forest":
        return _fit_forest(data, s, label)
    if kind == "gradient_boosting":
        est = C.GBTClassifier(maxIter=s.boosting_trees, maxDepth=s.boosting_depth, stepSize=s.boosting_rate,
                              lossType="logistic", seed=0, labelCol=label, checkpointInterval=-1)
        return est.fit(data)
    if kind == "subsampled_boosting":
        return _fit_column_boosting(data, len(features), s, label)
    if kind == "mlp":
        layers = [len(features), *s.mlp_hidden, 2]
        est = C.MultilayerPerceptronClassifier(layers=layers, seed=s.mlp_seed, maxIter=s.mlp_max_iter,
                                               solver="l-bfgs", tol=1e-6, labelCol=label)
        return est.fit(data)
    raise ValueError(f"unknown model kind {kind}")


GROVE_TREES = 100
FOREST_ROWS_PER_PARTITION = 100_000


def _fit_forest(data: DataFrame, s: ModelSettings, label: str) -> PipelineModel:
    """A random forest grown as groves of at most ``GROVE_TREES`` trees at the same time.

    A deep forest needs many short passes over few rows, which leave most cores
    idle when all trees grow in one fit.  Each grove adds its trees' summed
    class shares as a column ``votes_<i>``.

    Each partition sums up statistics for every open node of a grove, and a deep
    forest has more nodes than rows.  So the rows lie in few partitions, and the
    groves share the cores.
    """
    data = right_sized(data, per_partition=FOREST_ROWS_PER_PARTITION)
    sizes = [min(GROVE_TREES, s.forest_trees - at) for at in range(0, s.forest_trees, GROVE_TREES)]

    def grow(i: int):
        return C.RandomForestClassifier(
            numTrees=sizes[i], maxDepth=s.forest_depth, featureSubsetStrategy="sqrt", seed=s.forest_seed + 1_000_003 * i,
            impurity="gini", labelCol=label, rawPredictionCol=f"votes_{i}", probabilityCol="", predictionCol="",
            cacheNodeIds=True, checkpointInterval=-1).fit(data)

    cores = data.sparkSession.sparkContext.defaultParallelism
    with ThreadPoolExecutor(min(len(sizes), 2 * cores)) as pool:
        return PipelineModel(list(pool.map(grow, range(len(sizes)))))


def _forest_share(model) -> F.Column:
    """The mean class-1 share of all trees of a forest."""
    if not isinstance(model, PipelineModel):   # saved as one fit
        return F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    votes = [vector_to_array(grove.getRawPredictionCol()) for grove in model.stages]
    of_class = [sum((F.coalesce(F.get(v, c), F.lit(0.0)) for v in votes), F.lit(0.0)) for c in (0, 1)]
    return of_class[1] / (of_class[0] + of_class[1])


def _fit_column_boosting(data: DataFrame, n_features: int, s: ModelSettings, label: str) -> PipelineModel:
    """Boosted regression trees, each grown on its own seeded share of the columns.

    A tree fits what the trees before it left unexplained.  The trees, their
    columns and the weighted sum form one pipeline, so they are saved together.
    """
    base = float(data.agg(F.avg(label)).collect()[0][0] or 0.0)
    n_columns = max(1, int(s.small_boosting_columns * n_features))
    data = data.withColumn("boosted", F.lit(base))
    stages = []
    for i in range(s.small_boosting_trees):
        columns = sorted(random.Random(i).sample(range(n_features), n_columns))
        slicer = VectorSlicer(inputCol="features", outputCol=f"columns_{i}", indices=columns)
        data = slicer.transform(data).withColumn("residual", F.col(label) - F.col("boosted"))
        tree = R.DecisionTreeRegressor(featuresCol=f"columns_{i}", labelCol="residual", predictionCol=f"tree_{i}",
                                       maxDepth=s.small_boosting_depth, seed=i).fit(data)
        data = tree.transform(data).withColumn("boosted", F.col("boosted") + s.boosting_rate * F.col(f"tree_{i}"))
        stages += [slicer, tree]
    total = " + ".join(f"tree_{i}" for i in range(s.small_boosting_trees))
    stages.append(SQLTransformer(
        statement=f"SELECT *, {base!r}D + {s.boosting_rate!r}D * ({total}) AS prediction FROM __THIS__"))
    return PipelineModel(stages)


def predict(kind: str, model, df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``default_prob`` (null for the SVM) and
    ``predicted_status`` (1 when the probability is above 0.5; the SVM's
    own label)."""
    return predict_vectors(kind, model, assemble(df, features), keep)


def predict_vectors(kind: str, model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """As ``predict``, for rows whose predictors are already one vector, ``features``."""
    scored = model.transform(df)
    if kind == "linear_svm":
        prob = F.lit(None).cast("double")
        status = F.col("prediction").cast("int")
    elif kind == "subsampled_boosting":
        prob = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
        status = F.when(prob > 0.5, 1).otherwise(0).cast("int")
    elif kind == "random_forest":
        prob = _forest_share(model)
        status = F.when(prob > 0.5, 1).otherwise(0).cast("int")
    else:
        # A model fitted on one class only has a one-entry probability vector;
        # the unseen class then has probability 0.
        prob = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        status = F.when(prob > 0.5, 1).otherwise(0).cast("int")
    return scored.select(*[F.col(k) for k in keep], prob.alias("default_prob"), status.alias("predicted_status"))


@dataclass
class ScoringModel:
    """Feature state and fitted model: everything scoring needs."""
    kind: str
    state: FeatureState
    model: object

    def score(self, accounts: DataFrame, keep: Sequence[str] = ("ACCOUNT_NUM", "ID_NUMBER")) -> DataFrame:
        prepared = self.state.transform(accounts, keep=list(keep))
        return predict(self.kind, self.model, prepared, self.state.columns, list(keep))

    def save(self, path: str) -> str:
        """Write the state (JSON) and the model as a new version under ``path``.

        Each save adds a version folder named by UTC time; nothing already
        saved is replaced.  Returns the version folder.
        """
        spark = _active_session()
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{path.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"
        self.model.write().save(f"{version}/model")
        meta = json.dumps({"kind": self.kind, "columns": self.state.columns, "state": self.state.to_json()})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{version}/state")
        return version

    @classmethod
    def load(cls, spark, path: str) -> "ScoringModel":
        """Load a version folder, or the newest version under ``path``."""
        if not _exists(spark, f"{path}/state"):
            versions = sorted(v for v in subfolders(spark, path) if v.startswith("v"))
            if not versions:
                raise FileNotFoundError(f"no saved model under {path}")
            path = f"{path.rstrip('/')}/{versions[-1]}"
        meta = json.loads(spark.read.text(f"{path}/state").collect()[0][0])
        state = FeatureState.from_json(meta["state"])
        if state.columns != meta["columns"]:
            raise ValueError("saved predictor order does not match the saved state")
        if meta["kind"] == "random_forest":   # one fit or several groves
            model = DefaultParamsReader.loadParamsInstance(f"{path}/model", spark)
        else:
            model = _LOADERS[meta["kind"]].load(f"{path}/model")
        return cls(meta["kind"], state, model)


def _active_session():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


def _fs_path(spark, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark, path: str) -> bool:
    jpath, fs = _fs_path(spark, path)
    return bool(fs.exists(jpath))
