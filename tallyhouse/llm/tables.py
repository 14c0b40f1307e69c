"""Corpus table readers and tokenizer path resolution."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per document, with `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_corpus_table(spark, data_dir, "documents")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
