"""How a ranking of candidates fares against the buyers.

Each report takes standings as ``operators.candidates.standings`` gives them: one row per candidate
or buyer with ``is_candidate``, ``score`` and ``label``. The score may as well be a model's.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from buycast.functions.columns import named
from buycast.functions.rates import list_rates
from buycast.operators.frames import for_every
from buycast.operators.metrics import list_quality
from buycast.operators.ranking import best_first, running_totals, top_list, with_places


def model_standings(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Standings from one cutoff's ``prob`` of each candidate and its distinct buyers."""
    ranked = scores.selectExpr("user_id", "prob AS score", "true AS is_candidate")
    users = ranked.join(truth.selectExpr("user_id", "1 AS label"), "user_id", "full")
    return users.fillna({"is_candidate": False, "label": 0})


def _ranked(standings: DataFrame) -> DataFrame:
    """Add ``place`` and the ``hits`` up to it. Buyers who are no candidates come last."""
    order = [desc("is_candidate"), *best_first("score")]
    return running_totals(standings, order, sums={"place": "1L", "hits": "label"})


def outcomes(standings: DataFrame, list_size: int) -> DataFrame:
    """For one cutoff, what became of each user who was listed or who bought."""
    outcome = f"""CASE
        WHEN NOT is_candidate THEN 'missed_outsider'
        WHEN place > {list_size} THEN 'missed_candidate'
        WHEN label = 1 THEN 'hit'
        ELSE 'false_alarm' END"""
    return (
        _ranked(standings)
        .filter(f"label = 1 OR place <= {list_size}")
        .select(
            "user_id", *named(outcome=outcome, place="if(is_candidate, place, NULL)")
        )
    )


def quality_by_list_size(standings: DataFrame) -> DataFrame:
    """For one cutoff, the figures of every possible list; ``is_best`` marks the shortest best."""
    ranked = _ranked(standings)
    rates = list_rates(listed="list_size")
    lists = (
        ranked.filter("is_candidate")
        .withColumn("n_truth", ranked.selectExpr("count_if(label = 1)").scalar())
        .selectExpr(
            "place AS list_size", "user_id", "score", "label", "n_truth", "hits"
        )
        .select("*", *named(**rates))
    )
    best_size = (
        lists.orderBy(desc("f11"), "list_size").limit(1).select("list_size").scalar()
    )
    return lists.withColumn("is_best", col("list_size") == best_size)


def decile_lift(standings: DataFrame) -> DataFrame:
    """For one cutoff, the buyers in each tenth of the ranking, against those in all of it."""
    ranked = with_places(standings.filter("is_candidate"), "score")
    return (
        ranked.withColumn("n_candidates", ranked.selectExpr("count(*)").scalar())
        .groupBy(*named(decile="int((place - 1) * 10 DIV n_candidates) + 1"))
        .agg(*named(n_users="count(*)", n_buyers="sum(label)", buy_rate="avg(label)"))
        .selectExpr(
            "*",
            "try_divide(buy_rate, sum(n_buyers) OVER () / sum(n_users) OVER ()) AS lift",
            "try_divide(sum(n_buyers) OVER (ORDER BY decile), sum(n_buyers) OVER ()) AS captured",
        )
    )


def quality_by_cutoff(
    scores: DataFrame,
    score: str,
    truth: DataFrame,
    cutoffs: Sequence[date],
    list_size: int,
) -> DataFrame:
    """Hits, precision, recall and F11 of each cutoff's top list; zeros where there is no data."""
    listed = top_list(scores, score, list_size, by=["cutoff"])
    return for_every(
        list_quality(listed, truth, by=["cutoff"]), "cutoff", cutoffs
    ).fillna(0)
