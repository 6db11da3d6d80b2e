"""From raw documents to packed token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the folder containing the corpus tables. All stages except the last preserve the
columns of ``docs``, including any extra ones. Rows with a null ``doc_id`` are dropped, null text is
treated as empty, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py TABLES``.
"""

import argparse
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from buycast.llm import corpus
from buycast.llm.decontamination import drop_contaminated_docs
from buycast.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from buycast.llm.mixing import mix_documents
from buycast.llm.queries import round_trip_token_files
from buycast.llm.simhash import drop_near_copies
from buycast.queries.shop import table_path
from buycast.sources.files import FileSystemClient
from buycast.sources.scratch import output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low-confidence language, and fill in missing ``lang``.

    The model is trained on labelled documents outside the holdout set. If there are none, language
    detection is skipped and every document containing a letter is kept. Duplicate rows are kept or
    dropped together, and ties between languages are broken alphabetically.
    """
    model = train_language_model(docs.filter(~corpus.held_out()))
    if not model.languages:
        return docs.filter(col("doc_id").isNotNull() & col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(docs, model).filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= corpus.MIN_LANGUAGE_SCORE)
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return identified_df.select(labelled_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to a single row with the smallest ``doc_id``.

    All documents with no words form one group.
    """
    return drop_near_copies(docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text contains a copy of an item from the ``benchmark`` table.

    Empty documents are never contaminated, and an empty benchmark flags nothing. Duplicate rows are
    kept or dropped together.
    """
    return drop_contaminated_docs(docs, corpus.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match the target domain, language and source weights.

    A null language or source gets the same weight as an unlisted one. Duplicate rows are counted
    individually.
    """
    return mix_documents(docs, corpus.DEFAULT_MIXTURE)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token ids, and read each back from the files.

    Rows with the same id are stored contiguously, and empty text is encoded as just the end token.
    """
    return round_trip_token_files(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_id_files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, saving each result as Parquet.

    With a workspace, an interrupted run resumes after the last stage completed for the same tables
    and settings. Without one, every run starts from scratch in the shared folder.
    """
    table_paths = (table_path(sf_dir, name) for name in ("documents", "benchmark"))
    output_dir = output_folder(spark, "corpus", *table_paths)
    docs = corpus.table(spark, sf_dir, "documents")
    lineage_key = corpus.settings()
    for name, stage in STAGES:
        attempts_dir = f"{output_dir}/{name}/{hashlib.sha256(lineage_key.encode()).hexdigest()[:16]}"
        stage_path = _find_completed_attempt(spark, attempts_dir)
        if stage_path is None:
            stage_path = f"{attempts_dir}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
        lineage_key = stage_path
    return docs


def _find_completed_attempt(spark: SparkSession, attempts_dir: str) -> str | None:
    """Return the first attempt folder with a ``_SUCCESS`` marker, ignoring incomplete attempts."""
    fs = FileSystemClient(spark, attempts_dir)
    folders = (f"{attempts_dir}/{name}" for name in sorted(fs.names(attempts_dir)))
    return next((folder for folder in folders if fs.exists(f"{folder}/_SUCCESS")), None)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    tables_dir = parser.parse_args().tables
    logging.basicConfig(level=logging.INFO)
    result_df = run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), tables_dir
    )
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
