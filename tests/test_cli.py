"""End-to-end CLI tests, from CSV files on disk to an evaluated submission."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from buycast.cli import main
from buycast.operators.candidates import buyers
from buycast.operators.slices import deliveries
from buycast.sources.table import VersionedTable
from tests.rows import get_file_mtimes
from tests.stops import SimulatedCrash, stop_before_publishing

pytestmark = pytest.mark.usefixtures("spark")

SMALL_TREE_SETTINGS_JSON = json.dumps({"n_trees": 2, "max_depth": 2})


@pytest.fixture
def raw_files(tmp_path) -> Path:
    """Write synthetic CSV files in which an action of type 2 always leads to a purchase."""
    rng = random.Random(3)
    actions = ["time,user_id,sku_id,cate,type"]
    profiles = ["user_id,age,sex,user_lv_cd"]
    for user_id in range(800):
        profiles.append(f"{user_id},26-35岁,0,{rng.randint(1, 5)}")
        for cutoff in (datetime(2016, 4, 11), datetime(2016, 4, 16)):
            is_buyer = rng.random() < 0.2
            actions.append(
                f"{cutoff - timedelta(hours=2)},{user_id}.0,1,8,{2 if is_buyer else 1}"
            )
            if is_buyer:
                actions.append(f"{cutoff + timedelta(days=1)},{user_id}.0,1,8,4")
    (tmp_path / "actions.csv").write_text("\n".join(actions))
    (tmp_path / "profiles.csv").write_text("\n".join(profiles), encoding="gbk")
    return tmp_path


def run(command: str, *args: str, **options: object) -> None:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([command, *args, *flags])


def parse_first_output_row(capsys) -> dict[str, str]:
    rows = [
        line.split("|")[1:-1]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    return {name.strip(): value.strip() for name, value in zip(rows[0], rows[1])}


def test_forecast_resumes_after_crash_and_detects_changed_files(raw_files, capsys):
    output = raw_files / "output"

    def run_forecast() -> None:
        run(
            "forecast",
            action_files=raw_files / "actions.csv",
            profile_files=raw_files / "profiles.csv",
            output=output,
            train_cutoff="2016-04-11",
            score_cutoff="2016-04-16",
            list_size=40,
            trees=SMALL_TREE_SETTINGS_JSON,
        )

    with pytest.raises(SimulatedCrash), stop_before_publishing("scores/2016-04-16"):
        run_forecast()
    mtimes_at_crash = get_file_mtimes(output)
    run_forecast()
    new_outputs = {
        path.relative_to(output).parts[0]
        for path in get_file_mtimes(output).keys() - mtimes_at_crash
    }
    assert new_outputs - {".submission.csv.crc"} == {"scores", "submission.csv"}

    capsys.readouterr()
    submission = output / "submission.csv"
    run(
        "evaluate",
        actions=output / "action_log",
        submission=submission,
        score_cutoff="2016-04-16",
    )
    metrics = parse_first_output_row(capsys)
    assert (metrics["n_predicted"], metrics["hits"]) == ("40", "40")

    (raw_files / "profiles.csv").write_text("user_id,age,sex,user_lv_cd")
    with pytest.raises(SimulatedCrash), stop_before_publishing(
        "scoring_sets/2016-04-16"
    ):
        run_forecast()
    assert (output / "profiles" / "_versions" / "version=2").exists()
    assert not (output / "action_log" / "_versions" / "version=2").exists()


def test_train_and_score_run_separately(messy_shop, tmp_path, capsys):
    paths = {
        "actions": f"{messy_shop}/user_actions.parquet",
        "profiles": f"{messy_shop}/user_profiles.parquet",
        "model": tmp_path / "model",
    }
    run(
        "train",
        **paths,
        cutoffs="2016-04-04",
        trees=SMALL_TREE_SETTINGS_JSON,
        task='{"category": null}',
    )
    assert parse_first_output_row(capsys)["place"] == "1"
    run("score", **paths, cutoffs="2016-04-09", output=tmp_path / "scores")
    assert parse_first_output_row(capsys).keys() == {
        "cutoff",
        "cate",
        "user_id",
        "prob",
        "place",
    }


def test_backtest_reuses_ground_truth_until_log_changes(
    spark, actions, messy_shop, tmp_path, capsys
):
    def run_backtest() -> int:
        run(
            "backtest",
            actions=tmp_path / "log",
            profiles=f"{messy_shop}/user_profiles.parquet",
            output=tmp_path,
            train_cutoff="2016-04-04",
            score_cutoff="2016-04-09",
            list_size=10,
            trees=SMALL_TREE_SETTINGS_JSON,
        )
        metrics = parse_first_output_row(capsys)
        assert metrics["n_predicted"] == "10"
        return int(metrics["n_truth"])

    log_table = VersionedTable(spark, str(tmp_path / "log"))
    early_batch, late_batch = deliveries(actions, [date(2016, 4, 11)])
    log_table.append(early_batch)
    partial_truth_count = run_backtest()
    mtimes = get_file_mtimes(tmp_path / "truth")
    assert (run_backtest(), get_file_mtimes(tmp_path / "truth")) == (
        partial_truth_count,
        mtimes,
    )
    log_table.append(late_batch)
    assert (
        partial_truth_count
        < run_backtest()
        == buyers(actions, [date(2016, 4, 9)]).count()
    )


def test_backtest_runs_from_raw_files(raw_files, capsys):
    run(
        "backtest-files",
        action_files=raw_files / "actions.csv",
        profile_files=raw_files / "profiles.csv",
        output=raw_files / "output",
        train_cutoff="2016-04-11",
        score_cutoff="2016-04-16",
        list_size=40,
        trees=SMALL_TREE_SETTINGS_JSON,
    )
    assert parse_first_output_row(capsys)["hits"] == "40"


def test_named_query_writes_parquet(spark, messy_shop, tmp_path):
    run("query", "baseline.lift_by_decile", data=messy_shop, output=tmp_path / "lift")
    assert spark.read.parquet(str(tmp_path / "lift")).count() == 10


def test_invalid_input_exits_with_error_message(tmp_path):
    paths = dict.fromkeys(["action_files", "profile_files", "output"], tmp_path)
    with pytest.raises(
        SystemExit, match="labels end on 2016-04-16, after the scoring cutoff"
    ):
        run("forecast", **paths, train_cutoff="2016-04-11", score_cutoff="2016-04-12")
