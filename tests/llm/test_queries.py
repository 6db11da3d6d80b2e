"""Tests for the predefined corpus queries on sample tables and the plans of SQL-only operators."""

import re

import pytest
import xxhash

from buycast.llm import corpus, queries, queries_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents, collect_sorted

REFERENCE_SQL_BY_QUERY = {
    queries.embedding_near_dedup: queries_sql.EMBEDDING_DEDUP_SQL,
    queries.line_dedup: queries_sql.LINE_DEDUP_SQL,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.warc_round_trip: queries_sql.WARC_RECORDS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_shop, query):
    assert_matches_sql(
        query(spark, sample_shop), REFERENCE_SQL_BY_QUERY[query], sample_shop
    )


def test_license_scan_base_phrases_match_reference_sql(spark, sample_shop):
    base_matches_df = queries.license_scan(spark, sample_shop).drop("labels", "score")
    assert_matches_sql(base_matches_df, queries_sql.LICENSE_SCAN_SQL, sample_shop)


@pytest.mark.parametrize(
    "query",
    [
        *REFERENCE_SQL_BY_QUERY,
        queries.simhash_near_dedup,
        queries.source_mixing,
        queries.benchmark_decontamination,
    ],
)
def test_results_are_unchanged_when_lookups_exceed_broadcast_threshold(
    spark, sample_shop, query, monkeypatch
):
    expected_df = query(spark, sample_shop)
    monkeypatch.setattr("buycast.operators.skew.BROADCAST_BYTES", -1)
    assert_same_rows(query(spark, sample_shop), expected_df)


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.source_mixing, queries.license_scan]
)
def test_sql_operators_run_without_python_on_executors(
    spark, sample_shop, query, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert query(spark, sample_shop).collect()


def test_flags_exactly_the_sample_documents_containing_verbatim_items(
    spark, sample_shop
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    docs, items = (
        {
            row[0]: normalize_text(row.text)
            for row in corpus.table(spark, sample_shop, name).collect()
        }
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc_id,)
        for doc_id, text in docs.items()
        if any(item in text for item in items.values())
    }
    contaminated_df = queries.benchmark_decontamination(spark, sample_shop).filter(
        "contaminated"
    )
    assert set(collect_sorted(contaminated_df, "doc_id")) == expected != set()


def test_licenses_and_fingerprints_use_documented_output_format(spark, tmp_path):
    texts = [
        "CC BY-NC or under the MIT License. All rights reserved. cc by nc",
        None,
        "a",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(queries.license_scan(spark, str(tmp_path))) == [
        (0, 14, 3, 0, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1),
        (1, 0, 0, None, None, "", "", 0),
        (2, 1, 0, None, None, "", "", 0),
    ]
    assert collect_sorted(queries.simhash_near_dedup(spark, str(tmp_path)))[1:] == [
        (1, "0" * 16, 1),
        (2, xxhash.xxh64_hexdigest("a", seed=42), 2),
    ]
