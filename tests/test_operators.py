"""Test distributed ranking, AUC and joins against brute force, with groups spanning partitions."""

import random

import pandas as pd
import pytest

from buycast.operators.frames import create_small_dataframe
from buycast.operators.ranking import with_running_totals, select_top_k, with_ranks
from buycast.operators.skew import lookup_join
from buycast.session import temporary_settings
from tests.compare import assert_same_rows
from tests.rows import collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

COLUMNS = ["team", "user_id", "score", "label"]


@pytest.fixture(scope="module")
def users() -> pd.DataFrame:
    """Users sorted by descending score, with many ties and heavy skew towards team 5."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([5] * 20 + list(range(12))),
            user,
            rng.choice([0, 0, 0, 1, 2, 7]),
            user % 2,
        )
        for user in range(1500)
    ]
    pdf = pd.DataFrame(rows, columns=COLUMNS)
    return pdf.sort_values(["score", "user_id"], ascending=[False, True])


@pytest.fixture(scope="module")
def scores(spark, users):
    return create_small_dataframe(
        spark, users.values.tolist(), "team int, user_id long, score int, label int"
    )


def test_ranks_within_groups(scores, users):
    expected = sorted(zip(users.user_id, users.groupby("team").cumcount() + 1))
    assert (
        collect_sorted(with_ranks(scores, "score", by=["team"]), "user_id", "place")
        == expected
    )


def test_global_ranks(scores, users):
    expected = list(enumerate(users.user_id, start=1))
    assert collect_sorted(with_ranks(scores, "score"), "place", "user_id") == expected


def test_running_sum_and_max_ignoring_nulls(scores, users):
    sorted_users = users.sort_values("user_id")
    sparse_ids = sorted_users.user_id.where(sorted_users.user_id % 400 == 7, -1)
    expected = zip(
        sorted_users.user_id,
        sorted_users.groupby("team").score.cumsum(),
        sparse_ids.groupby(sorted_users.team).cummax(),
    )
    totals = with_running_totals(
        scores,
        ["user_id"],
        by=["team"],
        sums={"total": "score"},
        maxima={"last_rare": "if(user_id % 400 = 7, user_id, NULL)"},
    )
    assert collect_sorted(totals.fillna(-1), "user_id", "total", "last_rare") == list(
        expected
    )


def test_running_totals_handle_empty_input(scores):
    assert with_ranks(scores.where("score < 0"), "score", by=["team"]).isEmpty()


@pytest.mark.parametrize("limit", ["1000", "5"])
def test_top_k_per_group_below_and_above_window_group_limit_threshold(
    spark, scores, users, limit
):
    best = users.groupby("team").head(40)
    expected = sorted(zip(best.team, best.groupby("team").cumcount() + 1, best.user_id))
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit}
    ):
        top_k = select_top_k(scores, "score", 40, by=["team"])
        assert collect_sorted(top_k, "team", "place", "user_id") == expected


def test_top_k_prunes_rows_before_shuffle(scores, capsys):
    select_top_k(scores, "score", 1000, by=["team"]).explain()
    assert "row_number(), 1000, Partial" in capsys.readouterr().out
    select_top_k(scores, "score", 1000).explain()
    assert "TakeOrderedAndProject" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
@pytest.mark.parametrize("spread_by", ["user_id", None])
def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, scores, how, broadcast_bytes, spread_by, capsys, monkeypatch
):
    monkeypatch.setattr("buycast.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    names = create_small_dataframe(
        spark, [(5, "five"), (1, "one"), (99, "unused")], "team int, name string"
    )
    joined = lookup_join(scores, names, ["team"], spread_by, how)
    joined.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (broadcast_bytes > 0)
    assert_same_rows(joined, scores.join(names, "team", how))
