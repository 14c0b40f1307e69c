"""Jobs that run each corpus operator on a data directory with production settings. Large outputs become digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.line_rules import assess_quality
from tallyhouse.llm.mixing import MixConfig, plan_mix
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import (
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.vector_search import build_index, quantise, top_k
from tallyhouse.llm.words import utf8_bytes, words
from tallyhouse.sources.scratch import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "size")
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
MIX_CONFIG = MixConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    return bpe.encode(_texts(spark, data_dir), vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, with a third of the labels held out from training."""
    docs = _texts(spark, data_dir)
    held_out = F.crc32(utf8_bytes(F.col("doc_id").cast("string"))) % 3 == 1
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards have equal row counts and cluster by language, source and size."""
    size = F.length(utf8_bytes("text")).cast("long") + RECORD_OVERHEAD_BYTES
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialize(metadata),
        SHARD_DIMENSIONS,
        NUM_SHARDS,
        tie_break=("text_crc32", "doc_id"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        _texts(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product after quantisation."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(build_index(vectors), queries, NUM_NEIGHBOURS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document, and hash the remaining words."""
    kept_sha256 = F.sha2(F.concat_ws(" ", words("text")), 256)
    deduplicated = remove_repeated_passages(_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_mix(read_documents(spark, data_dir), MIX_CONFIG).taken()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and how much the line rules remove."""
    assessed = assess_quality(_texts(spark, data_dir))
    n_removed_lines = F.size("removed_lines").cast("long")
    return assessed.withColumn("n_removed_lines", n_removed_lines).drop(
        "text", "clean_text", "removed_lines"
    )
