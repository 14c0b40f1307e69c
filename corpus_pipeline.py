"""Build a tokenized training mix from raw documents in five materialized stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return the documents table schema, with `n_chars` updated when the text changes; other columns are dropped. Every
stage accepts nulls in any column, duplicate rows and empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.line_rules import assess_quality
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.queries import RANK_FILE, MIX_CONFIG
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import COLUMNS, read_documents, resolve_tokenizer_path
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import materialize_step, release


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS["documents"])


def _replace_text(df: DataFrame, text_col: str) -> DataFrame:
    return _select_document_columns(
        df.withColumns(
            {"text": F.col(text_col), "n_chars": F.length(text_col).cast("long")}
        )
    )


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty ones."""
    return _replace_text(
        assess_quality(_select_document_columns(docs)).filter("kept"), "clean_text"
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(_select_document_columns(docs))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document. Drop a document only if this removes all of its words."""
    deduped = remove_repeated_passages(_select_document_columns(docs))
    return _replace_text(
        deduped.filter(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
        ),
        "text",
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight, in training order. Documents appear at most twice; those with no words are excluded."""
    return mix_documents(_select_document_columns(docs), MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` (empty for null) and flag whether decoding reproduces the text."""
    vocabulary = bpe.Vocabulary.from_file(resolve_tokenizer_path(RANK_FILE))
    encoded = bpe.encode(_select_document_columns(docs), vocabulary, round_trip=True)
    round_trips = (
        F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ).alias("round_trips")
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", drop_copies),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the token table.

    Each stage is written as Parquet to the cluster's shared directory and read back, so losing an executor only
    reruns that executor's tasks. A stage's output is deleted once the next stage completes.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token table"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
