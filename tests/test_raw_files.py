"""Test reading and writing files on disk. The malformed lines are synthetic."""

import gzip

import pytest

from buycast.errors import DuplicateKeyError
from buycast.operators.frames import create_small_dataframe
from buycast.plans.ingest import Warehouse
from buycast.queries import ingest, shop
from buycast.session import temporary_settings
from buycast.sources.action_files import parse_action_lines
from buycast.sources.lines import read_lines, checkpoint_with_line_numbers
from buycast.sources.profile_files import decode_gbk
from buycast.sources.scratch import materialize
from buycast.sources.submission import read_submission, write_submission
from tests.compare import assert_same_rows
from tests.messy_shop import ACTION_FILES, LINES_WITH_VERDICTS, PROFILE_FILES
from tests.rows import collect_sorted

LOADED_PROFILES = [
    (1, "56岁以上", 1, 3),
    (2, None, None, None),
    (3, ' 未填, "x"', 9, -1),
    (4, "-1", 2, 2),
    (900, "-1", 2, 2),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def incoming(tmp_path):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    return input_dir


def test_each_line_gets_first_matching_validation_status(spark, messy_shop):
    lines = shop.read_action_lines(spark, messy_shop).filter("file_name = 'judged.csv'")
    statuses = [
        status
        for _, status in collect_sorted(parse_action_lines(lines), "line_no", "verdict")
    ]
    assert statuses == ["header", *(status for _, status in LINES_WITH_VERDICTS)]


def test_line_numbering_handles_splits_line_endings_and_compression(spark, incoming):
    lines = [f"line {line_no}".encode() * (line_no % 4) for line_no in range(1, 402)]
    (incoming / "a b+c.csv").write_bytes(b"\n".join(lines) + b"\n")
    (incoming / "windows.csv").write_bytes(b"\xef\xbb\xbf" + b"\r\n".join(lines))
    (incoming / "zipped.csv.gz").write_bytes(gzip.compress(b"\n".join(lines)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_sorted(
            checkpoint_with_line_numbers(read_lines(spark, str(incoming)))
        )
    assert actual == [
        (name, line_no, line)
        for name in ("a b+c.csv", "windows.csv", "zipped.csv.gz")
        for line_no, line in enumerate(lines, start=1)
    ]


def test_rejects_duplicate_file_names_across_directories(spark, incoming):
    for month in ("march", "april"):
        (incoming / month).mkdir()
        (incoming / month / "log.csv").write_text("x")
    with pytest.raises(ValueError, match="different names"):
        read_lines(spark, f"{incoming}/*")


def test_load_reconciles_line_counts_and_is_idempotent(spark, warehouse, incoming):
    for name in ("judged.csv", "other order+.csv"):
        (incoming / name).write_text("\n".join(ACTION_FILES[name]), encoding="utf-8")
    lines = read_lines(spark, str(incoming))
    first_load = warehouse.load_actions(lines)
    second_load = warehouse.load_actions(lines)

    assert_same_rows(second_load.rows, first_load.rows)
    assert second_load.rows.count() + second_load.n_bad_lines + 2 == lines.count()
    assert collect_sorted(warehouse.action_quarantine.read()) == [
        ("judged.csv", line_no, status, text)
        for line_no, (text, status) in enumerate(LINES_WITH_VERDICTS, start=2)
        if not status.endswith("complete")
    ]
    partition = warehouse.action_log.read(["2016-04-01"])
    assert collect_sorted(partition, "user_id", "sku_id", "action_type", "cate") == [
        (6, 5, 4, 8)
    ]


def test_extract_materializes_only_required_lines_once(
    spark, warehouse, incoming, monkeypatch
):
    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    materialized = []
    monkeypatch.setattr("buycast.sources.lines.materialize", materialize_spy)
    lines = ["user_id,sku_id,time,type,cate", *["1,2,,3,4"] * 200, "5,6,,1,8", "broken"]
    (incoming / "a.csv").write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result = warehouse.load_extract(read_lines(spark, str(incoming)), category=8)

    assert collect_sorted(result.rows, "user_id") == [(5,)]
    assert collect_sorted(warehouse.action_quarantine.read()) == [
        ("a.csv", 203, "bad_shape", "broken")
    ]
    assert [df.filter("content IS NOT NULL").count() for df in materialized] == [3]


def test_gbk_decoding_matches_python_for_all_characters(spark):
    def try_decode(raw: bytes) -> str | None:
        try:
            return raw.decode("gbk")
        except UnicodeDecodeError:
            return None

    sequences = [bytes([lead]) for lead in range(256)]
    sequences += [
        bytes([lead, trail]) for lead in range(128, 256) for trail in range(256)
    ]
    df = decode_gbk(create_small_dataframe(spark, zip(sequences), "line_bytes binary"))
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
    assert {bytes(raw): text for raw, text in df.collect()} == {
        s: try_decode(s) for s in sequences
    }


def test_profile_load_keeps_last_valid_record_per_user(spark, warehouse, incoming):
    for name, lines in PROFILE_FILES.items():
        (incoming / name).write_bytes(b"\r\n".join(lines))
    result = warehouse.load_profiles(read_lines(spark, str(incoming)))

    assert collect_sorted(result.rows) == LOADED_PROFILES
    assert (result.n_bad_lines, result.n_repeated_users) == (6, 2)
    statuses = [
        "bad_encoding",
        "bad_encoding",
        "missing_key",
        "bad_number",
        "bad_shape",
    ]
    assert collect_sorted(warehouse.profile_quarantine.read()) == [
        *(
            ("a.csv", 8 + i, s, PROFILE_FILES["a.csv"][7 + i])
            for i, s in enumerate(statuses)
        ),
        ("c.csv", 2, "no_header", b"6,-1,0"),
    ]


def test_archived_profile_load_matches_file_load(spark, messy_shop):
    assert (
        collect_sorted(ingest.profile_files_load(spark, messy_shop)) == LOADED_PROFILES
    )


def test_upsert_replaces_matched_profiles_and_preserves_unmatched(
    spark, messy_shop, profiles
):
    merged = ingest.profile_upsert(spark, messy_shop)
    change_kinds = ["updated", "unchanged", "inserted", "updated", "inserted"]
    expected = [
        (*profile, kind) for profile, kind in zip(LOADED_PROFILES, change_kinds)
    ]
    assert collect_sorted(merged.filter("change_kind <> 'kept'")) == expected
    unmatched = merged.filter("change_kind = 'kept'").drop("change_kind")
    assert_same_rows(unmatched, profiles.filter("user_id NOT IN (1, 2, 4)"))


def test_profile_upsert_is_idempotent(spark, messy_shop, warehouse, profiles):
    warehouse.profiles.replace(profiles)
    lines = shop.read_profile_lines(spark, messy_shop)
    first_run, second_run = (warehouse.upsert_profiles(lines).rows for _ in range(2))
    assert_same_rows(second_run.drop("change_kind"), first_run.drop("change_kind"))
    assert set(collect_sorted(second_run, "change_kind")) == {("kept",), ("unchanged",)}


def test_upsert_rejects_duplicate_keys_in_target(
    spark, messy_shop, warehouse, profiles
):
    warehouse.profiles.replace(profiles.union(profiles))
    with pytest.raises(DuplicateKeyError):
        warehouse.upsert_profiles(shop.read_profile_lines(spark, messy_shop))


def test_write_submission_overwrites_single_file_in_rank_order(spark, tmp_path):
    ranked = create_small_dataframe(
        spark, [(2, 7), (3, 5), (1, 2**40)], "place long, user_id long"
    )
    path = tmp_path / "out" / "submission.csv"

    assert write_submission(ranked, str(path)) == 3
    assert path.read_text() == "user_id,sku_id\n1099511627776,-1\n7,-1\n5,-1\n"
    assert collect_sorted(read_submission(spark, str(path))) == [
        (5, -1),
        (7, -1),
        (2**40, -1),
    ]

    assert write_submission(ranked.filter("place > 3"), str(path)) == 0
    assert path.read_text() == "user_id,sku_id\n"
    assert [entry for entry in path.parent.iterdir() if entry.suffix != ".crc"] == [
        path
    ]
