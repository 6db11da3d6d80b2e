import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from buycast.llm import corpus
from buycast.operators.frames import create_small_dataframe
from buycast.session import temporary_settings
from buycast.sources.scratch import WORKSPACE_CONF_KEY
from tests.llm.corpora import EDGE_CASE_DOCS, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
UNLABELLED, EXACT_COPY, NEAR_COPY, LEAK, NO_LETTERS = range(5000, 5005)


def write_tables(spark, folder, sample_shop, rows):
    with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{folder}/documents.parquet")
    corpus.table(spark, sample_shop, "benchmark").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, sample_shop, tmp_path_factory):
    """Each stage's output for the sample documents plus injected test cases and edge-case rows."""
    rows = [
        tuple(row) for row in corpus.table(spark, sample_shop, "documents").collect()
    ]
    english_texts = sorted(
        (text for _, text, lang, _, _ in rows if lang == "en"), key=len
    )
    item = corpus.table(spark, sample_shop, "benchmark").first().text
    reversed_texts = [
        " ".join(reversed(text.split())) for text in english_texts[300:302]
    ]
    injected_docs = {
        UNLABELLED: reversed_texts[0],
        EXACT_COPY: english_texts[200],
        NEAR_COPY: f"{english_texts[-1]} the",
        LEAK: f"{reversed_texts[1]} {item}",
        NO_LETTERS: "404 -- 500",
    }
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_docs.items(), *EDGE_CASE_DOCS]
    ]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), sample_shop, rows)

    results = {"input": (docs_df := corpus.table(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{data_dir}/{name}")
    return results


def ids(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_each_filter_drops_targeted_documents_and_few_others(stages):
    input_ids, lang_filtered_ids, deduped_ids, clean_ids = (
        ids(df) for df in list(stages.values())[:4]
    )
    assert {NO_LETTERS, 9001, 9002, None} <= set(input_ids - lang_filtered_ids)
    assert {EXACT_COPY, NEAR_COPY} <= set(lang_filtered_ids - deduped_ids)
    assert LEAK in deduped_ids - clean_ids
    assert len(input_ids - lang_filtered_ids) < 25
    assert len(clean_ids) > 0.8 * len(input_ids)
    assert (lang_filtered_ids[9008], deduped_ids[9008]) == (2, 1)


def test_fills_in_missing_language(stages):
    assert (
        stages["benchmark_decontamination"]
        .filter(f"doc_id = {UNLABELLED}")
        .first()
        .lang
        == "en"
    )


def test_mixing_rebalances_languages_towards_target_weights(stages):
    def compute_english_share(docs_df):
        share_expr = "sum(length(text)) FILTER (WHERE lang = 'en') / sum(length(text))"
        return docs_df.selectExpr(share_expr).first()[0]

    assert compute_english_share(stages["benchmark_decontamination"]) > 0.55
    assert compute_english_share(stages["source_mixing"]) == pytest.approx(
        0.45, abs=0.08
    )
    assert set(ids(stages["source_mixing"])) < set(
        ids(stages["benchmark_decontamination"])
    )


def test_token_files_match_tokenized_mixed_documents(stages):
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path())
    start = 0
    expected = []
    mixed_df = stages["source_mixing"].selectExpr(
        "doc_id", "text", "xxhash64(text) AS tie"
    )
    for row in mixed_df.sort("doc_id", "tie").collect():
        tokens = np.array([*tokenizer.encode(row.text).ids, 0], "<u4")
        expected.append((row.doc_id, start, len(tokens), zlib.crc32(tokens.tobytes())))
        start += len(tokens)
    assert stages["token_id_files"].sort("start").collect() == expected


def test_pipeline_handles_empty_corpus(spark, sample_shop, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, sample_shop, [])
    )
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.collect() == []


def test_run_resumes_from_workspace_unless_settings_changed(
    spark, sample_shop, tmp_path, monkeypatch
):
    def make_spy_stage(name):
        def stage(spark, docs_df, sf_dir):
            calls.append(name)
            return docs_df.filter(
                "isnull(raise_error('stopped'))" if len(calls) == 2 else "doc_id > 1"
            )

        return name, stage

    calls = []
    stages = [
        make_spy_stage("first"),
        make_spy_stage("second"),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    rows = [(doc_id, "a text", "en", "src0", 6) for doc_id in (1, 2)]
    data_dir = write_tables(spark, tmp_path, sample_shop, rows)

    with temporary_settings(spark, {WORKSPACE_CONF_KEY: f"{tmp_path}/workspace"}):
        with pytest.raises(PySparkException, match="stopped"):
            corpus_pipeline.run(spark, data_dir)
        assert ids(corpus_pipeline.run(spark, data_dir)) == {2: 1}
        assert calls == ["first", "second", "second"]

        monkeypatch.setattr(corpus, "MIN_LANGUAGE_SCORE", 0.9)
        corpus_pipeline.run(spark, data_dir)
        assert calls[3:] == ["first", "second"]
    assert len(list(tmp_path.glob("workspace/tokens/*/manifest"))) == 2


def test_stage_output_is_plain_parquet_and_reused_only_with_success_marker(
    spark, sample_shop, tmp_path, monkeypatch
):
    def stage(spark, docs_df, sf_dir):
        calls.append(sf_dir)
        return docs_df

    calls = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stage) for name in "abc"])
    data_dir = write_tables(
        spark, tmp_path, sample_shop, [(1, "a text", "en", "src0", 6)]
    )

    with temporary_settings(spark, {WORKSPACE_CONF_KEY: f"{tmp_path}/workspace"}):
        corpus_pipeline.run(spark, data_dir)
        (success_marker,) = tmp_path.glob("workspace/corpus-*/b/**/_SUCCESS")
        assert ids(spark.read.parquet(str(success_marker.parent))) == {1: 1}
        success_marker.unlink()
        assert ids(corpus_pipeline.run(spark, data_dir)) == {1: 1}
    assert len(calls) == 3 + 2
    assert list(success_marker.parent.glob("*.parquet"))
    assert not list(tmp_path.rglob("*.json"))
