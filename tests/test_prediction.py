"""End-to-end tests of the prediction queries: metric consistency and holdout performance."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from buycast.models.boosted_trees import PurchaseModel
from buycast.operators.candidates import compute_baseline_scores
from buycast.queries import baseline, prediction, shop, shop_sql, streams
from buycast.sources.table import read_table_or_parquet
from tests.compare import assert_same_rows, run_sql
from tests.rows import get_file_mtimes, pairwise_auc


@pytest.fixture
def run(spark, sample_shop):
    return lambda query: query(spark, sample_shop).toPandas()


@pytest.fixture
def labels(sample_shop):
    """Return a function that loads the candidate labels for a cutoff, indexed by user ID."""

    def get_labels(cutoff: str | date) -> pd.Series:
        sql = f"FROM {shop_sql.candidates(shop_sql.cutoffs(str(cutoff)))} ORDER BY user_id"
        return run_sql(sql, sample_shop).to_pandas().set_index("user_id").label

    return get_labels


@pytest.fixture
def buyers(sample_shop):
    def get_buyer_ids(cutoff: str | date) -> list[int]:
        sql = f"FROM {shop_sql.buyers(shop_sql.cutoffs(str(cutoff)))}"
        return run_sql(sql, sample_shop)["user_id"].to_pylist()

    return get_buyer_ids


@pytest.fixture
def output(monkeypatch, tmp_path) -> Path:
    """Redirect query output to a temporary directory and return its path."""
    for module in (prediction, shop):
        for attr_name in ("output_folder", "reusable_folder"):
            monkeypatch.setattr(module, attr_name, lambda *_: str(tmp_path))
    return tmp_path


def sort_by_prob_desc(scores: pd.DataFrame) -> pd.DataFrame:
    return scores.sort_values(
        ["prob", "user_id"], ascending=[False, True], ignore_index=True
    )


def compute_holdout_auc(scores: pd.DataFrame, y_true: pd.Series) -> float:
    """Assert that ``scores`` covers exactly the candidates in ``y_true`` and return the AUC."""
    scores = scores.set_index("user_id").sort_index()
    assert scores.index.tolist() == y_true.index.tolist()
    assert scores.prob.between(0, 1).all()
    assert "label" not in scores or scores.label.tolist() == y_true.tolist()
    return pairwise_auc(scores.prob, y_true)


def assert_ranked(scores: pd.DataFrame) -> None:
    assert sort_by_prob_desc(scores).place.tolist() == list(range(1, len(scores) + 1))


def assert_submission_matches(
    top_k: pd.DataFrame, output_dir: Path, name: str = "submission.csv"
) -> None:
    lines = (output_dir / name).read_text().splitlines()
    assert lines == [
        "user_id,sku_id",
        *(f"{user},-1" for user in sort_by_prob_desc(top_k).user_id),
    ]


def test_forecast_selects_users_with_above_average_purchase_rate(run, labels, output):
    top_k = run(prediction.forecast_submission)
    y_true = labels("2016-04-16")
    assert top_k.user_id.nunique() == 1000
    assert y_true[top_k.user_id].mean() >= 1.4 * y_true.mean()
    assert_ranked(top_k)
    assert_submission_matches(top_k, output)


def test_forecast_from_files_ranks_all_candidates(spark, large_shop, output):
    ranked = prediction.forecast_from_files(spark, large_shop).toPandas()
    users = compute_baseline_scores(
        read_table_or_parquet(spark, str(output / "action_log")), [shop.FORECAST_CUTOFF]
    )
    y_true = (
        users.where("is_candidate").toPandas().set_index("user_id").label.sort_index()
    )
    assert compute_holdout_auc(ranked, y_true) >= 0.75
    assert ranked.submitted.tolist() == (ranked.place <= 1000).tolist()
    assert_ranked(ranked)
    assert_submission_matches(ranked[ranked.submitted], output)


def test_backtest_from_files_reuses_tables_loaded_by_forecast(
    spark, sample_shop, output
):
    prediction.forecast_from_files(spark, sample_shop)
    table_paths = [output / name for name in ("action_log", "profiles", "extract_8")]
    mtimes_before = [get_file_mtimes(path) for path in table_paths]

    from_files = prediction.backtest_from_files(spark, sample_shop)

    assert [get_file_mtimes(path) for path in table_paths] == mtimes_before
    tables = (read_table_or_parquet(spark, str(path)) for path in table_paths[:2])
    assert_same_rows(
        from_files, prediction.BACKTEST.from_tables(*tables, str(output / "other"))
    )


def test_each_submitted_user_has_explanations_ordered_by_magnitude(run):
    reasons = run(prediction.score_explanations).sort_values("strength")
    assert_ranked(reasons.drop_duplicates("user_id"))
    assert reasons.user_id.nunique() == 1000
    assert reasons.strength.between(1, 3).all()
    assert ((reasons.contribution > 0) == (reasons.direction == "raised")).all()
    magnitudes = reasons.contribution.abs().groupby(
        [reasons.user_id, reasons.direction]
    )
    assert magnitudes.is_monotonic_decreasing.all()


def test_backtest_reports_cumulative_hits_by_rank(run, labels, buyers, output):
    top_k = sort_by_prob_desc(run(prediction.backtest_f11))
    buyer_ids = buyers("2016-04-09")
    hits = top_k.user_id.isin(buyer_ids).cumsum()
    assert len(top_k) == 710
    assert top_k.hits.tolist() == top_k.is_hit.cumsum().tolist() == hits.tolist()
    np.testing.assert_allclose(top_k.recall_rate, hits / len(buyer_ids))
    np.testing.assert_allclose(top_k.f11, 6 * hits / (5 * top_k.place + len(buyer_ids)))
    assert top_k.precision_rate.iloc[-1] >= 1.8 * labels("2016-04-09").mean()
    assert_ranked(top_k)
    assert_submission_matches(top_k, output, "backtest.csv")


def test_model_f11_is_computed_for_every_list_size(run, labels, buyers):
    metrics = sort_by_prob_desc(run(prediction.model_f11_by_list_size))
    buyer_ids = buyers("2016-04-09")
    hits = metrics.user_id.isin(buyer_ids).cumsum()
    assert metrics.list_size.tolist() == list(range(1, len(metrics) + 1))
    assert metrics.hits.tolist() == metrics.is_buyer.cumsum().tolist() == hits.tolist()
    assert set(metrics.n_truth) == {len(buyer_ids)}
    np.testing.assert_allclose(
        metrics.f11, 6 * hits / (5 * metrics.list_size + len(buyer_ids))
    )
    assert metrics.index[metrics.is_best].tolist() == [metrics.f11.idxmax()]
    assert compute_holdout_auc(metrics, labels("2016-04-09")) >= 0.75


def test_f11_gain_is_measured_against_baseline_predictions(run, labels, buyers):
    (gain,) = run(prediction.f11_gain_interval).itertuples()
    buyer_ids = buyers("2016-04-09")
    assert gain.n_users == len({*labels("2016-04-09").index, *buyer_ids})
    assert gain.baseline_hits == (run(baseline.hits_and_misses).outcome == "hit").sum()
    extra_hits = gain.model_hits - gain.baseline_hits
    assert gain.f11_gain == pytest.approx(6 * extra_hits / (5 * 710 + len(buyer_ids)))
    assert gain.gain_low < gain.f11_gain < gain.gain_high


def test_recurring_forecast_is_point_in_time_correct(
    spark, sample_shop, run, buyers, output
):
    by_cutoff = run(prediction.recurring_forecast).groupby("cutoff")
    log = (
        shop.actions(spark, sample_shop)
        .where("cate = 8 AND user_id IS NOT NULL")
        .toPandas()
    )
    assert len(by_cutoff) == 3
    for cutoff, scores in by_cutoff:
        received = log[log.received_at < pd.Timestamp(cutoff)]
        age = (pd.Timestamp(cutoff) - received.action_time) / pd.Timedelta(days=1)
        action_counts = received.user_id[(age > 0) & (age <= 30)].value_counts()
        buyer_ids = received.user_id[
            (age > 0) & (age <= 5) & (received.action_type == 4)
        ]
        assert dict(zip(scores.user_id, scores.n_actions)) == action_counts.to_dict()
        train_user_ids = received.user_id[(age > 5) & (age <= 35)]
        assert set(scores.n_positive) == {len({*buyer_ids} & {*train_user_ids})}
        assert scores.bought.tolist() == scores.user_id.isin(buyers(cutoff)).tolist()
        assert pairwise_auc(scores.prob, scores.bought) >= 0.7
        assert_ranked(scores)
        assert_submission_matches(
            scores[scores.submitted], output, f"submissions/{cutoff}.csv"
        )


def test_rolling_backtest_metrics_match_saved_scores(
    spark, run, labels, buyers, output
):
    metrics = run(prediction.rolling_model_backtest)
    saved_scores = read_table_or_parquet(
        spark, str(output / "backtest_scores")
    ).toPandas()
    assert len(metrics) == 3
    for row in metrics.itertuples():
        scores = saved_scores[saved_scores.cutoff == row.cutoff]
        buyer_ids = buyers(row.cutoff)
        train_labels = labels(row.cutoff - pd.Timedelta(days=5))
        assert (row.n_candidates, row.n_predicted, row.n_truth) == (
            len(scores),
            710,
            len(buyer_ids),
        )
        assert row.hits == sort_by_prob_desc(scores).user_id[:710].isin(buyer_ids).sum()
        assert row.pos_weight == (train_labels == 0).sum() / 16 / train_labels.sum()
        assert row.auc == pytest.approx(compute_holdout_auc(scores, labels(row.cutoff)))
        assert row.auc >= 0.75


def test_batch_and_streaming_scores_match_and_meet_auc_threshold(run, labels):
    batch, streamed = map(
        run, (prediction.propensity_scores, streams.stream_propensity_scores)
    )
    assert compute_holdout_auc(batch, labels("2016-04-09")) >= 0.75
    assert dict(zip(streamed.user_id, streamed.prob)) == dict(
        zip(batch.user_id, batch.prob)
    )


def test_single_model_scores_all_categories(spark, run, labels, large_shop):
    scores = run(prediction.every_category_scores)
    assert compute_holdout_auc(scores[scores.cate == 8], labels("2016-04-09")) >= 0.75
    by_category = (
        prediction.every_category_scores(spark, large_shop).toPandas().groupby("cate")
    )
    assert len(by_category) == 10
    assert min(pairwise_auc(group.prob, group.label) for _, group in by_category) >= 0.8


def test_sliding_model_trains_on_rows_from_all_cutoffs(run, labels):
    scores = run(prediction.sliding_model_scores)
    train_cutoffs = ("2016-03-20", "2016-03-25", "2016-03-30", "2016-04-04")
    assert set(scores.n_train) == {sum(len(labels(cutoff)) for cutoff in train_cutoffs)}
    assert compute_holdout_auc(scores, labels("2016-04-09")) >= 0.75


def test_saved_model_meets_auc_threshold_at_later_cutoffs(run, labels):
    by_cutoff = run(prediction.saved_model_scores).groupby("cutoff")
    assert len(by_cutoff) == 3
    for cutoff, scores in by_cutoff:
        assert compute_holdout_auc(scores, labels(cutoff)) >= 0.75
        assert_ranked(scores)


def test_calibrated_probability_sum_approximates_buyer_count(run, labels):
    scores = run(prediction.probability_calibration).sort_values("raw_prob")
    assert scores.prob.is_monotonic_increasing
    assert 0.7 <= scores.prob.sum() / scores.label.sum() <= 1.4
    assert compute_holdout_auc(scores, labels("2016-04-09")) >= 0.75


def test_hyperparameter_search_saves_model_with_best_f11(spark, run, buyers, output):
    trials = run(prediction.model_settings_search).sort_values(
        ["f11", "max_depth", "min_child_weight"], ascending=[False, True, False]
    )
    assert trials.is_best.tolist() == [True, False, False, False]
    assert (trials.auc >= 0.75).all()
    np.testing.assert_allclose(
        trials.f11, 6 * trials.hits / (5 * 710 + len(buyers("2016-04-09")))
    )
    saved = PurchaseModel.load(spark, str(output)).settings
    best = trials.iloc[0]
    assert (saved.max_depth, saved.min_child_weight) == (
        best.max_depth,
        best.min_child_weight,
    )


def test_loss_curve_decreases_and_flags_minimum_validation_loss(run, labels):
    curve = run(prediction.boosting_round_curve).set_index("n_trees").sort_index()
    assert curve.index.tolist() == list(range(1, 21))
    assert curve.train_loss[20] < curve.train_loss[1]
    assert curve.index[curve.is_best].tolist() == [curve.valid_loss.idxmin()]
    assert set(curve.n_train) == {len(labels("2016-04-04"))}
    assert set(curve.n_valid) == {len(labels("2016-04-09"))}


def test_importances_sum_to_one_and_behavioural_features_dominate(run):
    features = run(prediction.feature_importance)
    sorted_features = features.sort_values(
        ["importance", "feature"], ascending=[False, True]
    )
    assert sorted_features.place.tolist() == list(range(1, 207))
    assert features.importance.min() >= 0
    assert features.importance.sum() == pytest.approx(1)
    assert features.importance[features.feature_block == "profile"].sum() < 0.5


def test_ablation_compares_each_dropped_block_with_full_model(run, labels):
    trials = run(prediction.feature_block_ablation).set_index("dropped_block")
    expected = {
        "none": 206,
        "day": 78,
        "hour": 185,
        "profile": 194,
        "cumulative": 164,
        "all_cate": 203,
    }
    assert trials.n_features.to_dict() == expected
    assert set(trials.n_scored) == {len(labels("2016-04-09"))}
    assert (trials.auc >= 0.7).all()
    np.testing.assert_allclose(trials.auc_change, trials.auc - trials.auc["none"])
