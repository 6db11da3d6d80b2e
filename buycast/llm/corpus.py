"""Table access and shared settings for the predefined corpus jobs."""

import logging
import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from buycast.llm.mixing import Mixture
from buycast.queries.shop import table_path
from buycast.sources.scratch import output_folder

log = logging.getLogger(__name__)

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
END_OF_DOCUMENT = 0

# Below this calibrated probability, no language is more likely than all others combined.
MIN_LANGUAGE_SCORE = 0.5

# The tables have no domain column, so source numbers are mapped to domains here.
_SOURCES = {
    "web": range(8),
    "forums": range(8, 12),
    "books": range(12, 16),
    "wiki": range(16, 20),
}

DEFAULT_MIXTURE = Mixture(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCES.items()
        for source_id in source_ids
    },
    domain_weights={"web": 40, "forums": 10, "books": 25, "wiki": 25},
    lang_weights={"en": 45, "de": 20, "fr": 20, "es": 15},
    source_weights={"src0": 2},
    max_epochs=2,
    seed=42,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def new_release_folder(spark: SparkSession, output_name: str) -> str:
    """Return a unique, timestamped output path for one run, in the workspace if there is one."""
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = f"{output_folder(spark, output_name)}/{run_id}"
    log.info("writing %s to %s", output_name, folder)
    return folder


def settings() -> str:
    """Serialise the settings above to a string used to detect stale saved stages."""
    return repr(
        (
            SHINGLE_WORDS,
            MAX_BIT_DISTANCE,
            END_OF_DOCUMENT,
            MIN_LANGUAGE_SCORE,
            DEFAULT_MIXTURE,
        )
    )


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the vocabulary file path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(id_column: str = "doc_id") -> Column:
    """Return a predicate for the holdout split: the third of documents never used for training."""
    return crc32(col(id_column).cast("string")) % 3 == 1
