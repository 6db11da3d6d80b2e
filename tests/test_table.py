"""Tests for atomic versioned table writes and scratch paths in the shared directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import expr, lit

from buycast.operators.frames import create_small_dataframe
from buycast.session import temporary_settings
from buycast.sources.scratch import new_scratch_path, get_shared_dir
from buycast.sources.table import VersionedTable, read_table_or_parquet
from tests.rows import get_file_mtimes, collect_sorted

MONDAY, TUESDAY, WEDNESDAY = (date(2016, 4, day) for day in (4, 5, 6))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, "day date, amount int")


def test_failed_write_preserves_previous_version(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows((MONDAY, 1)), step=1)
    failing_df = spark.range(4).select(
        lit(MONDAY).alias("day"), expr("int(1 / id) AS amount")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, step=2)
    assert (collect_sorted(table.read()), table.notes()) == ([(MONDAY, 1)], {"step": 1})


def test_files_without_manifest_are_ignored(spark, tmp_path, rows):
    rows((MONDAY, 99)).write.parquet(str(tmp_path / "_versions" / "version=1"))
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_table_or_parquet(spark, str(tmp_path))
    assert collect_sorted(table.ensure(lambda: rows((MONDAY, 1)))) == [(MONDAY, 1)]
    assert table.unused_folders() == [str(tmp_path / "_versions" / "version=1")]


def test_plain_parquet_read_fails_rather_than_mixing_versions(spark, tmp_path, rows):
    for amount in (1, 2):
        VersionedTable(spark, str(tmp_path)).replace(rows((MONDAY, amount)))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_sequential_writers_see_each_others_commits(spark, tmp_path, rows):
    writer_a, writer_b = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    for amount, writer in enumerate([writer_a, writer_b, writer_b, writer_a]):
        writer.append(rows((MONDAY, amount)))
    assert collect_sorted(writer_b.read(), "amount") == [(0,), (1,), (2,), (3,)]


def test_table_is_reused_only_when_metadata_matches(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    table.ensure(lambda: rows((MONDAY, 1)), cutoffs=(MONDAY,))
    assert collect_sorted(
        table.ensure(lambda: rows((MONDAY, 2)), cutoffs=(MONDAY,))
    ) == [(MONDAY, 1)]
    assert collect_sorted(
        table.ensure(lambda: rows((MONDAY, 3)), cutoffs=(TUESDAY,))
    ) == [(MONDAY, 3)]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), partition_by="day")
    table.replace(rows((None, 0), (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace_partitions(rows((TUESDAY, 20)), [TUESDAY, WEDNESDAY])

    assert collect_sorted(read_table_or_parquet(spark, str(tmp_path))) == [
        (None, 0),
        (MONDAY, 1),
        (TUESDAY, 20),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert table.read([WEDNESDAY]).isEmpty()
    assert table.layers()[str(WEDNESDAY)] == []


def test_upsert_replaces_by_key_and_compacts_above_max_layers(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("buycast.sources.table.MAX_LAYERS", 2)
    table = VersionedTable(spark, str(tmp_path), key=["day"])
    table.upsert(rows((MONDAY, 5), (TUESDAY, 2)))
    table.upsert(rows((MONDAY, None)))
    assert collect_sorted(table.read()) == [(MONDAY, None), (TUESDAY, 2)]
    table.upsert(rows((WEDNESDAY, 3)))
    assert collect_sorted(table.read()) == [
        (MONDAY, None),
        (TUESDAY, 2),
        (WEDNESDAY, 3),
    ]
    assert len(table.unused_folders()) == 3


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path, second_path = (Path(new_scratch_path(spark, "trial")) for _ in range(2))
    assert first_path != second_path
    assert first_path.parent == Path(get_shared_dir(spark))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_are_reverted_after_error(spark):
    with pytest.raises(KeyError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_only_partitions_above_max_layers_are_compacted(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("buycast.sources.table.MAX_LAYERS", 2)
    table = VersionedTable(spark, str(tmp_path), partition_by="day", key=["day"])
    table.upsert(rows((MONDAY, 1), (TUESDAY, 1)))
    for amount in (2, 3):
        table.upsert(rows((TUESDAY, amount)))
    assert collect_sorted(table.read()) == [(MONDAY, 1), (TUESDAY, 3)]
    assert table.layers() == {str(MONDAY): [1], str(TUESDAY): [4]}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_partitioned_write_avoids_one_file_per_task_per_partition(
    spark, tmp_path, adaptive
):
    unclustered_df = spark.range(0, 2000, numPartitions=10).selectExpr(
        "id", "int(id % 10) AS bucket"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        VersionedTable(spark, str(tmp_path), partition_by="bucket").replace(
            unclustered_df
        )
    assert 10 <= len(list(tmp_path.rglob("*.parquet"))) < 20
