"""Read and write a corpus as bit-packed token ids. See ``token_shard`` for the file format."""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from buycast.llm import shard_files
from buycast.llm.frames import TEXT_KEY, checkpoint_and_free_shuffles, select_texts
from buycast.llm.tasks import Columns, map_partitions, slice_batches
from buycast.llm.token_shard import ShardReader, ShardWriter
from buycast.llm.tokenizing import Encoder, task_encoder
from buycast.operators.ranking import with_running_totals

TOKENS_PER_SHARD = 1 << 28
DOCS_PER_SHARD = 1 << 21
READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and write the token ids in ``doc_id`` order.

    Ids are packed at the minimum bit width for the vocabulary. ``tokenizer_file`` is a ``tokenizers``
    JSON file on the driver. Each task rolls over to a new file after about ``shard_tokens`` tokens.

    Returns the manifest: each file's ``path``, ``first_doc_id``, ``last_doc_id``, ``n_docs``,
    ``n_tokens`` and ``start``, its token offset in the corpus. Null or empty text is written as
    just ``end_id``. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are
    all written consecutively. Other columns are ignored, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit 32 bits without a sign")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    write_partition = partial(
        _write_shards,
        folder=shard_files.prepare_output_folder(spark, folder),
        definition=spark.sparkContext.broadcast(definition),
        bits=max(Encoder(definition).largest_id, end_id, 1).bit_length(),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions(*TEXT_KEY)
    )
    shards = map_partitions(
        sorted_docs,
        write_partition,
        "name string, number int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long",
    )
    with_offsets = with_running_totals(
        checkpoint_and_free_shuffles(shards),
        ["first_doc_id", "number"],
        sums={"stop": "n_tokens"},
    )
    manifest = with_offsets.withColumn("start", expr("stop - n_tokens")).drop(
        "number", "stop"
    )
    shard_files.commit_shards(manifest, folder)
    return shard_files.read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    files = shard_files.read_manifest(spark, folder).select("path", "start")
    return map_partitions(
        shard_files.repartition_by_file(files),
        _read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    bits: int,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Columns]:
    remaining_batches = slice_batches(batches, "text")
    for shard_index, first_batch in enumerate(remaining_batches):
        encoder = task_encoder(definition.value)
        name = shard_files.new_shard_name(".tokens")
        with shard_files.create(f"{folder}/{name}") as sink:
            writer = ShardWriter(sink, bits)
            for batch in chain([first_batch], remaining_batches):
                token_ids, end_offsets = encoder.encode(batch["text"])
                offsets_with_eos = end_offsets + np.arange(1, len(batch) + 1)
                writer.add(
                    batch["doc_id"].to_numpy(),
                    np.insert(token_ids, end_offsets, end_id),
                    offsets_with_eos,
                )
                if writer.n_tokens >= shard_tokens or writer.n_docs >= DOCS_PER_SHARD:
                    break
            writer.finish()
        first_doc_id = first_batch["doc_id"][0].as_py()
        last_doc_id = batch["doc_id"][-1].as_py()
        yield [name], [shard_index], [first_doc_id], [last_doc_id], [writer.n_docs], [
            writer.n_tokens
        ]


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with shard_files.open_file(file["path"]) as source:
            for doc_ids, bounds, token_ids in ShardReader(source).runs(
                READ_BATCH_TOKENS
            ):
                documents = [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(token_ids, bounds[1:-1] - bounds[0])
                ]
                yield doc_ids, file["start"] + bounds[:-1], np.diff(bounds), documents
