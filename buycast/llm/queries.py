"""Queries that run each corpus operator on its full table, as functions of ``(spark, data_dir)``.

Texts and token ids are reported as digests so that runs can be compared at any scale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, sha2

from buycast.functions.columns import to_aliased_columns
from buycast.llm import corpus
from buycast.llm.decontamination import build_contamination_report
from buycast.llm.embedding_dedup import cluster_embeddings
from buycast.llm.frames import checkpoint_and_free_shuffles
from buycast.llm.language_id import identify_languages, train_language_model
from buycast.llm.license_scan import scan_licenses
from buycast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from buycast.llm.mixing import plan_mix, sample_documents, count_words
from buycast.llm.simhash import cluster_by_simhash
from buycast.llm.substring_dedup import remove_repeated_spans
from buycast.llm.token_files import read_token_files, write_token_files
from buycast.llm.warc_reader import read_warc, resolve_revisits
from buycast.llm.warc_writer import write_warc


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and cluster within its label at cosine similarity >= 0.98."""
    return cluster_embeddings(
        corpus.table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and read back a summary of each document."""
    return round_trip_token_files(corpus.table(spark, data_dir, "documents"))


def round_trip_token_files(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, by default to a new release, and read back checksums."""
    spark = docs.sparkSession
    folder = folder or corpus.new_release_folder(spark, "tokens")
    write_token_files(docs, folder, corpus.get_tokenizer_path(), corpus.END_OF_DOCUMENT)
    tokenized = read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarize each document's result."""
    docs = corpus.table(spark, data_dir, "documents")
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents=10, min_length=1)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    docs = corpus.table(spark, data_dir, "documents")
    return cluster_by_simhash(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    ).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document copy in the training mix, with its leaf, epoch and word count."""
    token_counts = count_words(corpus.table(spark, data_dir, "documents"))
    return sample_documents(
        token_counts,
        plan_mix(token_counts, corpus.DEFAULT_MIXTURE),
        corpus.DEFAULT_MIXTURE,
    ).select("row.doc_id", "domain", "row.lang", "row.source", "epoch", "row.n_tokens")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    files = write_warc(
        corpus.table(spark, data_dir, "pages"), corpus.new_release_folder(spark, "warc")
    )
    return resolve_revisits(
        checkpoint_and_free_shuffles(read_warc(files, with_payloads=False))
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its best match."""
    docs, benchmark = (
        corpus.table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document and summarize each result."""
    deduplicated = remove_repeated_spans(
        corpus.table(spark, data_dir, "documents"), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    docs = corpus.table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~corpus.held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id",
        corpus.held_out("row.doc_id").alias("held_out"),
        "lang_pred",
        "score",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses and the positions of the three base phrases."""
    scanned = scan_licenses(corpus.table(spark, data_dir, "documents"))
    return scanned.withColumn("base", expr("filter(spans, span -> span.base)")).select(
        "doc_id",
        "n_words",
        *to_aliased_columns(
            n_base="bigint(size(base))",
            first_word="array_min(base.start)",
            last_word="array_max(base.start)",
            base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
            labels="array_join(sort_array(array_distinct(spans.label)), ',')",
            score="coalesce(array_max(spans.score), 0D)",
        ),
    )
