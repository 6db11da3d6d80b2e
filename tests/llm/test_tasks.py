import pyarrow as pa

from buycast.llm.tasks import (
    ARROW_BATCH_BYTES_KEY,
    SLICE_BYTES,
    map_partitions,
    prepare_session,
    slice_batches,
)
from buycast.session import temporary_settings


def test_slices_contain_each_row_once_and_split_after_reaching_max_bytes():
    texts = ["aa", "bb", "c" * 9, "", "d", "e" * 9, "f"]
    slices = slice_batches([pa.record_batch({"text": texts})], "text", max_bytes=4)
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:2],
        texts[2:3],
        texts[3:6],
        ["f"],
    ]


def test_map_partitions_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(0, 30, numPartitions=1).selectExpr(
        "repeat('x', 500000 + id) AS text"
    )
    batch_sizes_df = map_partitions(
        texts_df, lambda batches: ([[b.nbytes]] for b in batches), "bytes long"
    )
    assert max(row.bytes for row in batch_sizes_df.collect()) < SLICE_BYTES + 600_000


def test_prepare_session_preserves_configured_arrow_batch_size(spark):
    with temporary_settings(spark, {ARROW_BATCH_BYTES_KEY: "1m"}):
        prepare_session(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"
