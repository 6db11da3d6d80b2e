"""Test tree models, model inspection and linear models against their definitions."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from buycast.features.assembly import scoring_set
from buycast.models.calibration import Calibration
from buycast.operators.frames import create_small_dataframe
from buycast.operators.slices import deliveries
from buycast.plans.forecast import Forecast
from buycast.plans.recurring import RecurringForecast
from buycast.queries import prediction, shop_sql
from buycast.settings import TreeSettings
from buycast.sources.scratch import materialize
from buycast.sources.table import VersionedTable
from tests.compare import assert_same_rows, run_sql
from tests.rows import collect_sorted
from tests.stops import SimulatedCrash, stop_before_publishing

SMALL_TREE_SETTINGS = TreeSettings(max_depth=3, n_trees=4)
TRAIN_CUTOFF = date(2016, 4, 4)
SCORE_CUTOFF = date(2016, 4, 9)


def test_calibration_never_inverts_ranking(spark):
    inverted_rows = [(user, user / 99, int(user < 20)) for user in range(100)]
    scored = create_small_dataframe(
        spark, inverted_rows, "user_id long, prob double, label int"
    )
    calibrated = Calibration.fit(scored).apply(scored).toPandas()
    assert calibrated.prob.tolist() == pytest.approx([0.2] * 100, abs=1e-3)


def test_logistic_baseline_matches_newtons_method_optimum(spark, sample_shop):
    def load_features_and_labels(cutoff: date) -> tuple[np.ndarray, np.ndarray]:
        count_exprs = ", ".join(
            f"ln(1 + count(*) FILTER (action_type = {kind} AND action_time >= cutoff - {days}))"
            for days in (5, 30)
            for kind in range(1, 7)
        )
        sql = f"""SELECT 1.0::DOUBLE, {count_exprs}, any_value(label)
            FROM {shop_sql.candidates(shop_sql.cutoffs(str(cutoff)))}
            JOIN {shop_sql.TARGET_ACTIONS} USING (user_id)
            WHERE action_time < cutoff GROUP BY user_id ORDER BY user_id"""
        data = run_sql(sql, sample_shop).to_pandas().to_numpy()
        return data[:, :-1], data[:, -1]

    x, y = load_features_and_labels(TRAIN_CUTOFF)
    weights = np.where(y == 1, (y == 0).sum() / 16 / y.sum(), 1)
    weights /= weights.sum()
    beta = np.zeros(13)
    penalty = np.diag([0] + [0.01] * 12)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)

    x, y = load_features_and_labels(SCORE_CUTOFF)
    actual = (
        prediction.logistic_baseline(spark, sample_shop).orderBy("user_id").toPandas()
    )
    np.testing.assert_allclose(actual.prob, 1 / (1 + np.exp(-x @ beta)), rtol=1e-6)
    assert actual.label.tolist() == y.tolist()


def test_forecast_drops_features_before_ranking(
    actions, profiles, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr("buycast.plans.forecast.materialize", explain_and_materialize)
    forecast = Forecast(TRAIN_CUTOFF, SCORE_CUTOFF, trees=SMALL_TREE_SETTINGS)
    forecast.from_tables(actions, profiles, str(tmp_path / "list.csv"))
    (top_k_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "TakeOrdered" in line
    )
    assert "features" not in top_k_node


def test_recurring_forecast_tolerates_crashes_and_replays(
    spark, actions, profiles, tmp_path
):
    def make_job(name: str) -> RecurringForecast:
        return RecurringForecast(spark, str(tmp_path / name), trees=SMALL_TREE_SETTINGS)

    early, late = deliveries(actions, [SCORE_CUTOFF])
    reference_job = make_job("smooth")
    reference_job.receive(early, "early")
    reference_job.run(profiles, SCORE_CUTOFF)
    published = reference_job.read()
    reference_job.receive(late, "late")
    assert_same_rows(reference_job.read().drop("bought"), published.drop("bought"))
    assert (
        reference_job.read().where("bought").count() > published.where("bought").count()
    )

    with pytest.raises(SimulatedCrash), stop_before_publishing("extract"):
        make_job("troubled").receive(early, "early")
    for batch, name in [(early, "early"), (late, "late"), (early, "early")]:
        make_job("troubled").receive(batch, name)
    with pytest.raises(SimulatedCrash), stop_before_publishing("buyers"):
        make_job("troubled").run(profiles, SCORE_CUTOFF)
    make_job("troubled").run(profiles, SCORE_CUTOFF)
    assert make_job("troubled").log.read().count() == actions.count()
    assert_same_rows(make_job("troubled").read(), reference_job.read())
