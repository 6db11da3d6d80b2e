"""Tests for streaming jobs with late or out-of-order data, clock skew and mid-batch crashes."""

import os
import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from buycast.errors import SettingsMismatchError
from buycast.operators.frames import create_small_dataframe
from buycast.operators.slices import deliveries
from buycast.queries import streams, streams_sql
from buycast.settings import Task
from buycast.sources.table import MAX_LAYERS, VersionedTable
from buycast.streaming.features import DailyUserCounts, TrailingHourFeatures, UserState
from buycast.streaming.ingest import ActionFileIngest, CategoryExtract
from buycast.streaming.outcomes import DailyLabels, SubmissionTracker
from buycast.streaming.sources import read_action_stream, read_csv_file_stream
from tests.compare import assert_matches_sql
from tests.rows import action, action_log, collect_sorted
from tests.stops import stop_before_publishing

user_state = partial(UserState, period=streams.HISTORY_PERIOD)
hour_features = partial(TrailingHourFeatures, period=streams.HISTORY_PERIOD)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends actions to the landing directory and runs a job on it."""

    def append_and_process(job, actions) -> None:
        actions.write.parquet(str(tmp_path / "landing"), mode="append")
        job.catch_up(read_action_stream(spark, str(tmp_path / "landing")))

    return append_and_process


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (user_state, streams_sql.STATE_PER_USER),
        (hour_features, streams_sql.COUNTS_PER_SLIDING_WINDOW),
        (DailyUserCounts, streams_sql.ON_TIME_COUNTS_PER_DAY),
    ],
    ids=["user state", "hour features", "daily counts"],
)
def test_state_is_correct_after_out_of_order_arrival_and_mid_batch_crash(
    spark, actions, messy_shop, path, deliver, job, statement
):
    earlier_df, later_df = deliveries(actions, [date(2016, 4, 5)])
    deliver(job(spark, path), later_df)
    with pytest.raises(StreamingQueryException), stop_before_publishing():
        deliver(job(spark, path), earlier_df)
    deliver(job(spark, path), action_log(spark))
    assert_matches_sql(job(spark, path).read(), statement, messy_shop)


@pytest.mark.parametrize(
    ("job", "total"), [(CategoryExtract, "1"), (DailyUserCounts, "n_actions")]
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, path, deliver, job, total
):
    for _ in range(2):
        deliver(job(spark, path), action_log(spark, action(1, "2016-04-01")))
    for commit_file in Path(path).glob("checkpoints/*/commits/*1*"):
        commit_file.unlink()
    deliver(job(spark, path), action_log(spark, action(1, "2016-04-01")))
    assert collect_sorted(
        job(spark, path).read().selectExpr(f"sum({total}) AS total")
    ) == [(3,)]


def test_file_with_year_old_mtime_is_ingested_exactly_once(spark, tmp_path):
    extract = CategoryExtract(spark, str(tmp_path / "extract"))
    ingest = ActionFileIngest(spark, str(tmp_path / "ingest"))
    parquet_dir = tmp_path / "parquet"
    csv_dir = tmp_path / "csv"
    parquet_dir.mkdir()
    csv_dir.mkdir()
    for user, age_days in [(1, 0), (2, 365), (3, 0)]:
        pq.write_table(
            action_log(spark, action(user, "2016-04-01")).toArrow(),
            parquet_dir / str(user),
        )
        (csv_dir / str(user)).write_text(
            f"user_id,sku_id,time,type,cate\n{user},1,,1,8"
        )
        for source_dir in (parquet_dir, csv_dir):
            os.utime(source_dir / str(user), (0, time.time() - age_days * 86_400))
        extract.catch_up(read_action_stream(spark, str(parquet_dir)))
        ingest.catch_up(read_csv_file_stream(spark, str(csv_dir)))
    for job in (extract, ingest):
        assert collect_sorted(job.read(), "user_id") == [(1,), (2,), (3,)]


def test_future_event_and_arrival_times_do_not_drop_other_rows(spark, path, deliver):
    job = DailyUserCounts(spark, path)
    late_row = action(4, "2016-04-01", received="2016-04-09")
    for row in (
        action(1, "2017-06-01"),
        action(2, "2016-04-02"),
        action(3, "2016-04-03"),
        late_row,
    ):
        deliver(job, action_log(spark, row))
    assert collect_sorted(job.read(), "user_id", "n_actions") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted(job.read_set_aside()) == [late_row]


def test_jobs_reject_restart_with_changed_settings(spark, tmp_path):
    day = date(2016, 4, 9)

    def create_tracker(spark, path, users=(1,), cutoff=day):
        return SubmissionTracker(
            create_small_dataframe(spark, zip(users), "user_id bigint"), path, cutoff
        )

    other_task = {"task": Task(category=4)}
    other_period = {"period": Task().history(day)}
    cases = [
        (ActionFileIngest, [other_task]),
        (CategoryExtract, [other_task]),
        (DailyUserCounts, [other_task, {"max_delay_hours": 1}]),
        (user_state, [other_task, other_period, {"user_buckets": 2}]),
        (hour_features, [other_period, {"hours": 8}]),
        (
            partial(DailyLabels, first=day, last=day),
            [other_task, {"first": date(2016, 4, 1)}],
        ),
        (create_tracker, [{"users": (2,)}, {"cutoff": date(2016, 4, 1)}]),
    ]
    (tmp_path / "landing").mkdir()
    stream = read_action_stream(spark, str(tmp_path / "landing"))
    for index, (job_factory, overrides) in enumerate(cases):
        job_factory(spark, f"{tmp_path}/{index}").catch_up(stream)
        for override in overrides:
            with pytest.raises(SettingsMismatchError):
                job_factory(spark, f"{tmp_path}/{index}", **override).catch_up(stream)


def test_batches_do_not_read_or_rewrite_unaffected_partitions(spark, path, tmp_path):
    def write_input_file(index: int, day: str) -> None:
        pq.write_table(
            action_log(spark, action(index % 3, day)).toArrow(),
            landing_dir / str(index),
        )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = DailyUserCounts(spark, path)
    stream = read_action_stream(spark, str(landing_dir), files_per_batch=1)
    write_input_file(0, "2016-04-01")
    job.catch_up(stream)
    # Corrupt the file so that any batch reading this date partition fails.
    (partition_file,) = Path(path, "daily_counts").rglob("*.parquet")
    partition_file.write_bytes(b"not Parquet")

    for index in range(1, 41):
        write_input_file(index, "2016-04-02")
    job.catch_up(stream)

    table = VersionedTable(spark, f"{path}/daily_counts")
    assert table.layers()["2016-04-01"] == [2]
    assert len(table.layers()["2016-04-02"]) <= MAX_LAYERS
    assert collect_sorted(table.read(["2016-04-02"]), "user_id", "n_actions") == [
        (0, 13),
        (1, 14),
        (2, 13),
    ]


def test_ingest_table_layer_counts_stay_bounded(spark, path, tmp_path, monkeypatch):
    monkeypatch.setattr("buycast.sources.table.MAX_LAYERS", 2)
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()
    for user in range(6):
        csv_text = (
            f"user_id,sku_id,time,type,cate\n{user},1,2016-04-01 10:00:00,1,8\n\n"
        )
        (landing_dir / f"{user}.csv").write_text(csv_text)
    job = ActionFileIngest(spark, path)
    job.catch_up(read_csv_file_stream(spark, str(landing_dir), files_per_batch=1))
    for table in (job.log, job.quarantine):
        assert [len(layers) for layers in table.layers().values()] == [2]
        assert table.read().count() == 6


def test_clock_skewed_and_late_rows_are_quarantined_without_dropping_others(
    spark, path, deliver
):
    job = DailyUserCounts(spark, path)
    future_row = action(2, "2030-01-01", received="2016-04-03 23:59:59")
    deliver(
        job,
        action_log(spark, action(1, "2016-04-01"), action(1, "2016-04-03 23:59:59")),
    )
    deliver(job, action_log(spark, future_row))
    at_max_delay = action(1, "2016-04-01 23:59:59", received="2016-04-03 23:59:59")
    over_max_delay = action(3, "2016-04-01 23:59:58", received="2016-04-03 23:59:59")
    deliver(job, action_log(spark, at_max_delay, over_max_delay))

    counts = collect_sorted(job.read(), "action_date", "user_id", "n_actions")
    assert counts == [(date(2016, 4, 1), 1, 2), (date(2016, 4, 3), 1, 1)]
    assert collect_sorted(job.read_set_aside()) == [future_row, over_max_delay]


def test_labels_are_independent_of_purchase_and_activity_arrival_order(
    spark, path, deliver
):
    cutoff = date(2016, 4, 2)
    job = DailyLabels(spark, path, cutoff, cutoff)
    deliver(
        job, action_log(spark, action(1, "2016-04-01"), action(2, "2016-04-06", kind=4))
    )
    assert collect_sorted(job.read()) == [(cutoff, 1, None, 0)]
    deliver(
        job, action_log(spark, action(1, "2016-04-02", kind=4), action(2, "2016-04-01"))
    )
    assert collect_sorted(job.read()) == [
        (cutoff, 1, datetime(2016, 4, 2), 1),
        (cutoff, 2, datetime(2016, 4, 6), 1),
    ]


def test_submission_metrics_update_with_each_batch(spark, path, deliver):
    submission_df = create_small_dataframe(spark, [(1,), (2,)], "user_id bigint")
    job = SubmissionTracker(submission_df, path, date(2016, 4, 9))
    deliver(job, action_log(spark, action(1, "2016-04-09 02:00:00", kind=4)))
    metrics = collect_sorted(job.read())
    assert len(metrics) == 120
    assert metrics[1:3] == [(2, 2, 0, 0, 0.0), (3, 2, 1, 1, 6 / 11)]
    deliver(
        job, action_log(spark, *(action(user, "2016-04-09", kind=4) for user in (1, 9)))
    )
    assert set(collect_sorted(job.read(), "n_truth", "hits", "f11")) == {(2, 1, 0.5)}


def test_csv_lines_are_ingested_exactly_once_despite_crash(spark, path, tmp_path):
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()
    job = ActionFileIngest(spark, path)
    stream = read_csv_file_stream(spark, str(landing_dir))
    job.catch_up(stream)
    assert job.summary().isEmpty()

    # The malformed lines are synthetic test data.
    (landing_dir / "a.csv").write_text(
        "user_id,sku_id,time,type,cate\n7,1,,4,8\nbroken\n7.0,1,,1,3\n"
    )
    job.catch_up(stream)
    (landing_dir / "b.csv").write_text(
        "time,cate,type,user_id,sku_id\n\n2016-04-01 10:00:00,8,1,5,6\n"
    )
    with pytest.raises(StreamingQueryException), stop_before_publishing("action_log"):
        job.catch_up(stream)
    job.catch_up(stream)

    assert collect_sorted(job.summary()) == [
        ("a.csv", "unknown", 2, 1, 1, 1),
        ("b.csv", "2016-04-01", 1, 1, 1, 0),
    ]
    assert collect_sorted(job.quarantine.read().drop("batch_run")) == [
        ("a.csv", 3, "bad_shape", "broken"),
        ("b.csv", 2, "blank", ""),
    ]
