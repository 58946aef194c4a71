"""Training, comparison and cross-validation of default models.

Flow (split first, so nothing synthetic or held out leaks into training):

    labels -> examples -> person split -> fit feature state on train
           -> prepare train / test -> oversample train only -> fit -> evaluate
           on real test rows -> save state and model together

Prepared, oversampled and scored rows are written to the shared work folder,
so every MLlib pass and every metric reads finished rows instead of
recomputing the neighbour search or the predictions.  Cross-validation fits run in
a thread pool: each fit is itself a distributed MLlib job, and the pool only
keeps the cluster busy while small folds are scheduled.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore import config
from lendscore.operators import evaluation as EV
from lendscore.operators import labels as L
from lendscore.operators.models import (MODEL_KINDS, ModelSettings, ScoringModel, assemble, fit_model, predict,
                                        predict_vectors)
from lendscore.operators.prepare import ID_COLUMNS, FeatureState, fit_feature_state
from lendscore.operators.partitioning import right_sized
from lendscore.operators.sampling import kmeans_smote
from lendscore.operators.splitting import class_weights as weights_of
from lendscore.operators.splitting import person_split, stratified_folds as folds_of
from lendscore.operators.splitting import train_test_split as seeded_split
from lendscore.session import default_output_root, scratch_path, work_root
from lendscore.sources import read_table, write_delimited_run
from lendscore.sources.delimited import read_delimited
from lendscore.sources.tables import materialize, read_run_table, write_run_table

log = logging.getLogger(__name__)

PRODUCTION_MODEL = "mlp"
CV_MODELS = ["logistic_balanced", "random_forest", "gradient_boosting", "subsampled_boosting", "mlp"]


@dataclass
class TrainingData:
    state: FeatureState
    train: DataFrame          # prepared real training rows: ids, label, predictors
    test: DataFrame           # prepared real test rows
    oversampled: DataFrame    # prepared training rows plus synthetic defaulters
    fallback: bool


def examples(spark: SparkSession, tables_dir: str, also: tuple = ()) -> DataFrame:
    """Labelled account rows (label 1 for a defaulter) with the person split, and further columns in ``also``."""
    labels = L.default_labels(read_table(spark, tables_dir, "card_portfolio"))
    rows = L.with_label(L.training_rows(labels, read_table(spark, tables_dir, "customer_features"), also))
    return person_split(rows)


def oversample(prepared: DataFrame, state: FeatureState, seed: int = 0) -> tuple[DataFrame, bool]:
    """k-means SMOTE (100 clusters, k = 10) of prepared training rows."""
    result = kmeans_smote(prepared, state.columns, "label", 1, clusters=100, k=10, seed=seed)
    if result.fallback:
        log.info("no cluster was eligible; plain SMOTE over all defaulters was used")
    return result.rows, result.fallback


def prepare_training(spark: SparkSession, tables_dir: str, seed: int = 0) -> TrainingData:
    work_root(spark)  # checkpoints go to the session's shared folder
    rows = examples(spark, tables_dir)
    train_raw = rows.where(F.col("split") == "train")
    test_raw = rows.where(F.col("split") == "test")
    state = fit_feature_state(train_raw)
    keep = ID_COLUMNS + ["label"]
    train = materialize(state.transform(train_raw, keep=keep), "training-rows")
    test = materialize(state.transform(test_raw, keep=keep), "test-rows")
    over, fallback = oversample(train, state, seed)
    return TrainingData(state, train, test, right_sized(materialize(over, "oversampled-rows")), fallback)


FIT_MEMORY_BYTES = 700_000_000


def fit_workers(spark: SparkSession, tasks: int) -> int:
    """How many MLlib fits to run at once from the driver.

    Each fit (a 1,000-tree forest above all) holds its own aggregation
    buffers in the driver's heap, so concurrency is bounded by the heap as
    well as by the cores.
    """
    cores = spark.sparkContext.defaultParallelism
    heap = int(spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory())
    return max(1, min(tasks, max(1, cores * 3 // 4), heap // FIT_MEMORY_BYTES))


def _test_predictions(kind: str, model, data: TrainingData) -> DataFrame:
    return predict(kind, model, data.test, data.state.columns, ID_COLUMNS + ["label"]).select(
        "ACCOUNT_NUM", "ID_NUMBER", F.col("label").cast("int"), "default_prob", "predicted_status")


def holdout_metrics(pred: DataFrame, with_auc: bool = True) -> dict[str, float]:
    """Hold-out metrics as a small dict (aggregates only reach the driver).

    The rows are scored once, whatever the number of metrics.
    """
    p = materialize(pred.select(F.col("label").cast("int"), F.col("predicted_status").alias("prediction"),
                                F.col("default_prob").alias("score")), "test-predictions")
    rep = {r["class_name"]: r for r in EV.classification_report(p).collect()}
    acc = EV.accuracy(p).collect()[0]["accuracy"]
    hard = EV.hard_label_auc(p).collect()[0]["hard_auc"]
    out = {"accuracy": acc, "precision_0": rep["0"]["precision"], "recall_0": rep["0"]["recall"],
           "precision_1": rep["1"]["precision"], "recall_1": rep["1"]["recall"], "f1_1": rep["1"]["f1"],
           "weighted_f1": rep["weighted avg"]["f1"], "hard_label_auc": hard}
    if with_auc:
        out["roc_auc"] = EV.roc_auc(p).collect()[0]["auc"]
    return out


def default_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return f"{default_output_root(spark, tables_dir)}/models/default_model"


def train_default_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                        output_root: str | None = None, settings: ModelSettings | None = None,
                        as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Train the production network, evaluate it on held-out persons, save it.

    Returns (and writes) one row per metric over the real test rows.
    """
    data = prepare_training(spark, tables_dir)
    model = fit_model(PRODUCTION_MODEL, data.oversampled, data.state.columns, settings)
    scoring = ScoringModel(PRODUCTION_MODEL, data.state, model)
    scoring.save(model_dir or default_model_dir(spark, tables_dir))
    pred = _test_predictions(PRODUCTION_MODEL, model, data)
    m = holdout_metrics(pred, with_auc=True)
    counts = data.train.agg(F.count(F.lit(1))).collect()[0][0], data.test.agg(F.count(F.lit(1))).collect()[0][0]
    order = ["accuracy", "roc_auc", "hard_label_auc", "precision_0", "recall_0", "precision_1", "recall_1",
             "weighted_f1"]
    rows = [(k, _f(m[k])) for k in order] + [("n_train", float(counts[0])), ("n_test", float(counts[1]))]
    metrics = spark.createDataFrame(rows, "metric string, value double")
    root = output_root or default_output_root(spark, tables_dir)
    write_run_table(metrics, root, "default_model_metrics", as_of)
    return read_run_table(spark, root, "default_model_metrics", as_of)


def load_default_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> ScoringModel:
    """The newest saved production model; an error says so when there is none."""
    path = model_dir or default_model_dir(spark, tables_dir)
    try:
        return ScoringModel.load(spark, path)
    except FileNotFoundError as e:
        raise FileNotFoundError(f"{e}; run train_default_model first or name the model's folder") from e


def train_candidate(spark: SparkSession, tables_dir: str, kind: str, model_dir: str | None = None,
                    settings: ModelSettings | None = None, data: TrainingData | None = None) -> DataFrame:
    """Fit one candidate on the oversampled training split, save it, and
    return its predictions for the real test rows."""
    data = data or prepare_training(spark, tables_dir)
    model = fit_model(kind, data.oversampled, data.state.columns, settings)
    root = model_dir or f"{default_output_root(spark, tables_dir)}/models"
    ScoringModel(kind, data.state, model).save(f"{root}/{kind}")
    return _test_predictions(kind, model, data)


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2-penalised logistic regression (C = 1) held-out predictions."""
    return train_candidate(spark, tables_dir, "logistic")


def train_logistic_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted logistic regression held-out predictions."""
    return train_candidate(spark, tables_dir, "logistic_balanced")


def train_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM (hinge loss, C = 1) held-out labels."""
    return train_candidate(spark, tables_dir, "linear_svm")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000-tree random forest held-out predictions."""
    return train_candidate(spark, tables_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 x depth 3, rate 0.1) held-out predictions."""
    return train_candidate(spark, tables_dir, "gradient_boosting")


def train_subsampled_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small column-subsampled boosted regression held-out predictions."""
    return train_candidate(spark, tables_dir, "subsampled_boosting")


def train_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production network (hidden 25, 5) held-out predictions."""
    return train_candidate(spark, tables_dir, "mlp")


def export_test_predictions(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                            as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Held-out predictions of the production model beside their own ids and
    label, written as delimited text with a header."""
    data = prepare_training(spark, tables_dir)
    model = fit_model(PRODUCTION_MODEL, data.oversampled, data.state.columns)
    pred = _test_predictions(PRODUCTION_MODEL, model, data)
    path = write_delimited_run(pred, output_root or default_output_root(spark, tables_dir), "test_predictions", as_of)
    return read_delimited(spark, path, pred.schema, sep=",")


VOTERS = ("logistic", "random_forest", "linear_svm")


def hard_vote_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority vote of logistic regression, random forest and linear SVM.

    The three fitted models are applied one after another to the same
    prepared test rows, so each row's votes come from that row only.
    """
    data = prepare_training(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=fit_workers(spark, len(VOTERS))) as pool:
        models = dict(zip(VOTERS, pool.map(lambda k: fit_model(k, data.oversampled, data.state.columns), VOTERS)))
    out = assemble(data.test, data.state.columns).select(*ID_COLUMNS, "label", "features")
    votes = F.lit(0)
    for kind in VOTERS:
        out = (predict_vectors(kind, models[kind], out, out.columns).drop("default_prob")
               .withColumnRenamed("predicted_status", f"__p_{kind}"))
        votes = votes + F.col(f"__p_{kind}")
    return out.select("ACCOUNT_NUM", "ID_NUMBER", F.col("label").cast("int"), votes.cast("int").alias("votes"),
                      F.when(votes >= 2, 1).otherwise(0).cast("int").alias("predicted_status"))


def compare_models_holdout(spark: SparkSession, tables_dir: str, settings: ModelSettings | None = None) -> DataFrame:
    """Hold-out quality of every candidate on the same split, one row per
    (model, metric)."""
    data = prepare_training(spark, tables_dir)
    rows = []

    def one(kind):
        model = fit_model(kind, data.oversampled, data.state.columns, settings)
        pred = _test_predictions(kind, model, data)
        return kind, holdout_metrics(pred, with_auc=kind != "linear_svm")

    with ThreadPoolExecutor(max_workers=fit_workers(spark, len(MODEL_KINDS))) as pool:
        for kind, m in pool.map(one, MODEL_KINDS):
            for metric in ("accuracy", "precision_1", "recall_1", "f1_1", "hard_label_auc", "roc_auc"):
                if metric in m:
                    rows.append((kind, metric, _f(m[metric])))
    return spark.createDataFrame(rows, "model_name string, metric string, value double")


def cross_validate_models(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 0,
                          models=tuple(CV_MODELS), settings: ModelSettings | None = None,
                          output_root: str | None = None, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Ten-fold defaulter F1 per candidate on the training persons.

    Encoders, scaler, oversampling and model are fitted on the other folds
    only; the held-out fold's real rows are scored.  Written as the fold
    results table.
    """
    work_root(spark)  # checkpoints go to the session's shared folder
    rows = examples(spark, tables_dir).where(F.col("split") == "train")
    persons = rows.groupBy("ID_NUMBER").agg(F.max("label").alias("label"))
    folds = folds_of(persons, "label", k=k, seed=seed).select("ID_NUMBER", "fold")
    rows = materialize(rows.join(folds, "ID_NUMBER"), "fold-rows")
    keep = ID_COLUMNS + ["label"]

    def fold_data(i):
        fit_rows = rows.where(F.col("fold") != i)
        held = rows.where(F.col("fold") == i)
        state = fit_feature_state(fit_rows)
        over, _ = oversample(state.transform(fit_rows, keep=keep), state, seed)
        return (state, right_sized(materialize(over, "oversampled-rows")),
                materialize(state.transform(held, keep=keep), "held-out-rows"))

    def fit_and_score(kind, i):
        state, over, held = folds_data[i]
        pred = predict(kind, fit_model(kind, over, state.columns, settings), held, state.columns, keep)
        rep = {r["class_name"]: r for r in EV.classification_report(
            pred.select("label", F.col("predicted_status").alias("prediction"))).collect()}
        return kind, i, float(rep["1"]["f1"])

    # Small fits wait for job scheduling rather than for cores, so all of them
    # share one pool, slowest first.  Only forests need much driver memory.
    cores = spark.sparkContext.defaultParallelism
    with ThreadPoolExecutor(cores) as pool, ThreadPoolExecutor(fit_workers(spark, k)) as forests:
        folds_data = list(pool.map(fold_data, range(k)))
        fits = [(forests if kind == "random_forest" else pool).submit(fit_and_score, kind, i)
                for kind in sorted(models, key=lambda m: m != "gradient_boosting") for i in range(k)]
        results = [f.result() for f in as_completed(fits)]
    table = spark.createDataFrame(results, "model_name string, fold_idx int, f1 double")
    root = output_root or default_output_root(spark, tables_dir)
    write_run_table(table, root, "cv_fold_results", as_of)
    return read_run_table(spark, root, "cv_fold_results", as_of)


def model_leaderboard(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                      output_root: str | None = None, fold_results: DataFrame | None = None) -> DataFrame:
    """Mean cross-validated defaulter F1 per model, ranked (ties share a rank).

    Ranks ``fold_results`` of an earlier ``cross_validate_models`` run if
    given, and runs the cross-validation otherwise.
    """
    from pyspark.sql import Window
    cv = fold_results
    if cv is None:
        cv = cross_validate_models(spark, tables_dir, output_root=output_root, as_of=as_of)
    means = cv.groupBy("model_name").agg(F.avg("f1").alias("mean_f1"))
    # One row per model: the ranking window covers five rows.
    return means.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_f1"))).cast("int"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights on the real training-split rows."""
    rows = examples(spark, tables_dir).where(F.col("split") == "train")
    return weights_of(rows, "label")


def train_test_split(spark: SparkSession, tables_dir: str, test_size: float = 0.3, seed: int = 0) -> DataFrame:
    """Seeded 70/30 person-level split of the labelled accounts."""
    from lendscore.plans.portfolio import training_rows
    return seeded_split(training_rows(spark, tables_dir), "ID_NUMBER", test_size, seed).select(
        "ACCOUNT_NUM", "ID_NUMBER", "split")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    """Ten folds of labelled persons, balanced within each class."""
    from lendscore.plans.portfolio import training_rows
    persons = training_rows(spark, tables_dir).select("ID_NUMBER", "defaulter").dropDuplicates(["ID_NUMBER"])
    return folds_of(persons, "defaulter", k=k, seed=seed).select("ID_NUMBER", "defaulter", "fold")


def kmeans_smote_oversample(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                            as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The training split's prepared rows plus k-means SMOTE defaulters.

    Whether the plain-SMOTE fallback was used is logged and written beside
    the output as ``oversample_report``.
    """
    rows = examples(spark, tables_dir).where(F.col("split") == "train")
    state = fit_feature_state(rows)
    prepared = state.transform(rows, keep=ID_COLUMNS + ["label"])
    result = kmeans_smote(prepared, state.columns, "label", 1, clusters=100, k=10)
    report = json.dumps({"fallback": result.fallback, "eligible_clusters": result.eligible_clusters})
    log.info("k-means SMOTE: %s", report)
    root = output_root or default_output_root(spark, tables_dir)
    write_run_table(spark.createDataFrame([(report,)], "report string"), root, "oversample_report", as_of)
    return result.rows.select(*ID_COLUMNS, *state.columns, F.col("label").cast("int"), "synthetic", "cluster")


def score_customer_base(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                        model_dir: str | None = None, output_root: str | None = None,
                        customers_path: str | None = None) -> DataFrame:
    """Score every customer-feature row with the saved production model.

    Writes the ``scores`` run table for ``as_of``; a rerun replaces it.
    """
    from lendscore.functions import risk_tier
    model = load_default_model(spark, tables_dir, model_dir)
    customers = (spark.read.parquet(customers_path) if customers_path
                 else read_table(spark, tables_dir, "customer_features"))
    scores = model.score(customers).withColumn("risk_category", risk_tier("default_prob"))
    root = output_root or default_output_root(spark, tables_dir)
    write_run_table(scores, root, "scores", as_of)
    return read_run_table(spark, root, "scores", as_of)


def save_and_reload_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every account with the in-memory model and with a copy loaded
    from its saved folder in a new session.

    The new session loads the model and scores the accounts on its own; its
    scores are written to the shared work folder and paired with the
    in-memory scores by row content (identical rows score identically).
    """
    data = prepare_training(spark, tables_dir)
    model = fit_model(PRODUCTION_MODEL, data.oversampled, data.state.columns)
    scoring = ScoringModel(PRODUCTION_MODEL, data.state, model)
    path = model_dir or scratch_path(spark, "saved_model")
    scoring.save(path)

    fresh = spark.newSession()
    reloaded = ScoringModel.load(fresh, path)
    accounts = read_table(fresh, tables_dir, "customer_features")
    cols = accounts.columns
    after = (reloaded.score(accounts.withColumn("__k", _row_hash(cols)), keep=["__k"])
             .select("__k", F.col("default_prob").alias("prob_after")))
    after_path = scratch_path(spark, "reloaded_scores")
    after.write.parquet(after_path)

    customers = read_table(spark, tables_dir, "customer_features")
    before = (scoring.score(customers.withColumn("__k", _row_hash(cols)), keep=["__k", "ACCOUNT_NUM", "ID_NUMBER"])
              .withColumnRenamed("default_prob", "prob_before"))
    after_rows = spark.read.parquet(after_path).dropDuplicates(["__k"])
    return before.join(after_rows, "__k", "left").select("ACCOUNT_NUM", "ID_NUMBER", "prob_before", "prob_after")


def _row_hash(cols):
    return F.xxhash64(*[F.col(f"`{c}`") for c in cols])


def _f(v):
    return None if v is None else float(v)
