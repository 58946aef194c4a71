"""Run tables and the saved model: reruns, empty runs, several table folders."""

from __future__ import annotations

import pytest

from lendscore.plans import modeling
from lendscore.sources.tables import read_run_table, write_run_table


def test_empty_runs_replace_earlier_ones(spark, tmp_path):
    full = spark.createDataFrame([(1, "a")], "k long, v string")
    write_run_table(full.limit(0), str(tmp_path), "t", "2019-02-15")
    assert read_run_table(spark, str(tmp_path), "t", "2019-02-15").schema == full.schema
    write_run_table(full, str(tmp_path), "t", "2019-02-15")
    before = read_run_table(spark, str(tmp_path), "t", "2019-02-15")
    write_run_table(full.limit(0), str(tmp_path), "t", "2019-02-15")
    assert read_run_table(spark, str(tmp_path), "t", "2019-02-15").count() == 0
    assert before.count() == 1      # what was read earlier stays readable


def test_scoring_without_a_model_says_so(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_default_model"):
        modeling.score_customer_base(spark, tiny, model_dir=str(tmp_path / "none"))


def test_cross_validation_and_ranks(spark, small):
    """Small models; every fold and model has one result and the ranks follow the means."""
    quick = modeling.ModelSettings(mlp_max_iter=5, max_iter=10)
    folds = modeling.cross_validate_models(spark, small, k=3, models=("logistic_balanced", "mlp"), settings=quick)
    rows = folds.collect()
    assert sorted((r.model_name, r.fold_idx) for r in rows) == [(m, i) for m in ("logistic_balanced", "mlp") for i in range(3)]
    assert all(0 <= r.f1 <= 1 for r in rows)
    board = sorted(modeling.model_leaderboard(spark, small, fold_results=folds).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in board][0] == 1 and board[0].mean_f1 == max(r.mean_f1 for r in board)
