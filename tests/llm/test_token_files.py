import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buycast.llm import shard_files
from buycast.llm.corpus import get_tokenizer_path
from buycast.llm.token_files import read_token_files, write_token_files
from buycast.llm.token_shard import ShardReader, ShardWriter, pack, unpack
from buycast.llm.tokenizing import Encoder
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text, normalize_docs

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　aZ7.é東😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(Path(get_tokenizer_path()).read_text(), remembered_words=20)


def encode_texts(encoder, texts):
    ids, end_offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    return [part.tolist() for part in np.split(ids, end_offsets[:-1])]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_bit_packing_layout_and_round_trip(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=150, dtype=np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == 192 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        int(v) << i * bits for i, v in enumerate(ids)
    )
    assert unpack(packed, bits)[:150].tolist() == ids.tolist()


@pytest.mark.parametrize("n_ids", [12_288, 13_001])
def test_shard_supports_random_access_by_range_and_document(n_ids):
    ids = np.random.default_rng(0).integers(2**17, size=n_ids, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, bits=17)
    writer.add(np.array([3, 5]), ids[:5000], np.array([1, 5000]))
    writer.add(np.array([8]), ids[5000:], np.array([n_ids - 5000]))
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))

    for start, stop in [(0, 0), (0, n_ids), (4095, 4097), (4096, 8192), (n_ids, n_ids)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(5).tolist() == ids[1:5000].tolist()
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(pa.BufferReader(content[:-1]))


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(forgetful_encoder, texts) == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Some  WORDS\nhere", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(Encoder(Path(path).read_text()), texts) == [
        encoding.ids for encoding in expected
    ]


def test_token_files_contain_all_documents_in_id_order(
    spark, many_partitions, tokenizer, tmp_path
):
    rng = random.Random(5)
    docs = [
        (doc_id, generate_text(rng, rng.randrange(300)))
        for doc_id in rng.sample(range(1000), 40)
    ]
    docs += [*EDGE_CASE_DOCS, (5000, "something longer " * 260_000)]
    output_dir = f"{tmp_path}/with space"

    manifest = write_token_files(
        documents(spark, docs), output_dir, get_tokenizer_path(), shard_tokens=500
    )
    Path(output_dir, "shard-of-a-lost-attempt.tokens").write_bytes(b"half")
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    expected = [
        (doc_id, [*tokenizer.encode(text).ids, 0])
        for doc_id, text in normalize_docs(docs)
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual) == sorted(expected)
    assert [row.doc_id for row in rows] == sorted(doc_id for doc_id, _ in expected)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    assert manifest.count() > 8
    with shard_files.open_file(manifest.first().path) as file:
        assert ShardReader(file).bits == 16


def test_empty_input_commits_empty_dataset(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_path())
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_path())
