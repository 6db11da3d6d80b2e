"""The command line for the main jobs."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buycast.errors import RefusedInputError
from buycast.models.inspection import compute_feature_importances
from buycast.operators.metrics import list_quality
from buycast.operators.slices import filter_target_purchases
from buycast.plans.backtest import Backtest
from buycast.plans.forecast import Forecast
from buycast.plans.scoring import score_with_saved_model, train_and_save
from buycast.settings import (
    BACKTEST_LIST_SIZE,
    BACKTEST_TREE_SETTINGS,
    FORECAST_LIST_SIZE,
    FORECAST_TREE_SETTINGS,
    Task,
    TreeSettings,
)
from buycast.sources.submission import read_submission
from buycast.sources.table import read_table_or_parquet, fingerprint_stored_data

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Checkpoints that no result refers to any more are removed while the job runs.
SESSION_CONFIG = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}

_PATH_ARG_HELP = {
    "action-files": "CSV action files: a folder, a glob, or a .parquet archive of their lines",
    "profile-files": "GBK profile files: a folder, a glob, or a .parquet archive of their lines",
    "actions": "the action log: Parquet files, or a table that a job saved",
    "profiles": "the profiles: Parquet files, or a table that a job saved",
    "model": "the folder of the saved model",
    "submission": "a submission file",
    "data": "the folder of the shop's Parquet tables",
    "output": "the folder for the results",
}


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from raw files to <output>/submission.csv."""
    job = Forecast(
        args.train_cutoff, args.score_cutoff, args.list_size, args.trees, args.task
    )
    ranked = job.from_files(spark, args.action_files, args.profile_files, args.output)
    return ranked.filter("submitted").orderBy("place")


def _backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the list of a past cutoff with the purchases that followed."""
    log_state = fingerprint_stored_data(spark, args.actions)
    job = Backtest(
        args.train_cutoff, args.score_cutoff, args.list_size, args.trees, args.task
    )
    return _get_overall_metrics(
        job.from_tables(*_read_input_tables(spark, args), args.output, log_state)
    )


def _backtest_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest from raw files, reusing what a forecast saved from them in <output>."""
    job = Backtest(
        args.train_cutoff, args.score_cutoff, args.list_size, args.trees, args.task
    )
    return _get_overall_metrics(
        job.from_files(spark, args.action_files, args.profile_files, args.output)
    )


def _get_overall_metrics(places: DataFrame) -> DataFrame:
    whole_list = places.orderBy("place", ascending=False).limit(1)
    return whole_list.drop("user_id", "prob", "is_hit").withColumnRenamed(
        "place", "n_predicted"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a model on one or more cutoffs and save it."""
    model = train_and_save(
        *_read_input_tables(spark, args),
        args.cutoffs,
        args.model,
        args.trees,
        args.task,
    )
    return compute_feature_importances(spark, model)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score cutoffs with a saved model into the table at <output>."""
    scores = score_with_saved_model(
        *_read_input_tables(spark, args), args.cutoffs, args.model, args.output
    )
    return scores.orderBy("place", "cutoff")


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the hits, precision, recall and F11 of a submission file."""
    horizon = args.task.horizon(args.score_cutoff)
    truth = filter_target_purchases(
        read_table_or_parquet(spark, args.actions), horizon, args.task
    )
    return list_quality(read_submission(spark, args.submission), truth)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the standing queries and save its rows as Parquet in a new folder."""
    module, _, name = args.name.partition(".")
    query = getattr(importlib.import_module(f"buycast.queries.{module}"), name)
    query(spark, args.data).write.parquet(args.output)
    return spark.read.parquet(args.output)


def _read_input_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_table_or_parquet(spark, args.actions), read_table_or_parquet(
        spark, args.profiles
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="buycast", description="Purchase prediction on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *paths: str, dates: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_ARG_HELP[path]
            )
        for day in dates:
            nargs = "+" if day == "cutoffs" else None
            command.add_argument(
                f"--{day}",
                required=True,
                type=date.fromisoformat,
                nargs=nargs,
                metavar="DATE",
            )
        return command

    both = ("train-cutoff", "score-cutoff")
    forecast = add(_forecast, "action-files", "profile-files", "output", dates=both)
    forecast.add_argument("--list-size", type=int, default=FORECAST_LIST_SIZE)
    _add_settings_arguments(forecast, FORECAST_TREE_SETTINGS)
    for past in (
        add(_backtest, "actions", "profiles", "output", dates=both),
        add(_backtest_files, "action-files", "profile-files", "output", dates=both),
    ):
        past.add_argument("--list-size", type=int, default=BACKTEST_LIST_SIZE)
        _add_settings_arguments(past, BACKTEST_TREE_SETTINGS)
    _add_settings_arguments(
        add(_train, "actions", "profiles", "model", dates=["cutoffs"]),
        BACKTEST_TREE_SETTINGS,
    )
    add(_score, "actions", "profiles", "model", "output", dates=["cutoffs"])
    _add_settings_arguments(
        add(_evaluate, "actions", "submission", dates=["score-cutoff"])
    )
    add(_query, "data", "output").add_argument(
        "name", help="such as features.day_window_features"
    )
    return parser


def _add_settings_arguments(
    command: argparse.ArgumentParser, trees: TreeSettings | None = None
) -> None:
    def task(text: str) -> Task:
        return Task.from_json(json.loads(text))

    def tree_settings(text: str) -> TreeSettings:
        return replace(trees, **json.loads(text))

    command.add_argument(
        "--task",
        type=task,
        default=Task(),
        metavar="JSON",
        help='such as {"category": 4}',
    )
    if trees:
        command.add_argument(
            "--trees",
            type=tree_settings,
            default=trees,
            metavar="JSON",
            help='such as {"seed": 1}',
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("buycast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("buycast").config(map=SESSION_CONFIG).getOrCreate()
    )
    try:
        args.run(spark, args).show()
    except (RefusedInputError, FileNotFoundError) as error:
        raise SystemExit(f"buycast: {error}") from error
