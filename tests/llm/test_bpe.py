import base64
import hashlib
import itertools
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.tables import resolve_tokenizer_path
from tests.helpers import frame, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    read_texts,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def read_ranks(name):
    lines = resolve_tokenizer_path(name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_texts(vocabulary, texts):
    return vocabulary.encode(pa.array(texts, pa.binary())).to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library():
    return reference_encoder(read_ranks(queries.RANK_FILE))


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n'sta")
        ),
        min_size=1,
    )
)
def test_encode_matches_tiktoken_on_arbitrary_text(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts) == [library(text) for text in texts]


def test_encode_matches_tiktoken_at_bucket_width_boundaries(vocabulary, library):
    rng = random.Random(1)
    sizes = [width + delta for width in bpe.BUCKET_WIDTHS for delta in (-1, 0, 1)] + [
        30_000
    ]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in sizes
        for alphabet in ("a", "etaoin", " ", "=-")
    ]
    assert encode_texts(vocabulary, texts) == [library(text) for text in texts]


@pytest.mark.parametrize("seed", range(4))
def test_encode_matches_tiktoken_with_non_monotonic_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token)
        for size in (2, 3, 4)
        for token in itertools.product(b"abc", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: 256 + rank for rank, token in enumerate(rng.sample(tokens, 70))
    }
    texts = [
        "".join(rng.choices("abc", k=size)) for size in [*range(1, 200), 600, 2000]
    ]
    assert encode_texts(bpe.Vocabulary(ranks), texts) == list(
        map(reference_encoder(ranks), texts)
    )


def test_equal_rank_pairs_merge_left_to_right():
    assert encode_texts(bpe.Vocabulary(BYTE_RANKS | {b"aa": 256}), ["aaaaa"]) == [
        [256, 256, ord("a")]
    ]


def test_encode_matches_tiktoken_with_multilingual_vocabulary():
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    texts = [*EDGE_CASE_TEXTS[1:], prose(1, 300)]
    assert encode_texts(bpe.Vocabulary(ranks), texts) == list(
        map(reference_encoder(ranks), texts)
    )


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(2, 700_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows), "token_ids", "N_Tokens"),
        vocabulary,
    )
    actual = sorted_rows(
        bpe.decode(encoded_df, vocabulary),
        "text",
        "token_ids",
        "n_tokens",
        "decoded",
        "odd.name",
    )
    assert len(actual) == len(rows)
    for text, token_ids, n_tokens, decoded, extra in actual:
        assert token_ids == library(text or "")
        assert (n_tokens, decoded, extra) == (
            len(token_ids),
            (text or "").encode(),
            "extra",
        )


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    docs_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.encode(docs_df, vocabulary, round_trip=True).select("decoded").first()[0]
        == "a�b".encode()
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[64], [], None, [64, None], [-1], [50256]]
    decoded_df = bpe.decode(
        frame(spark, "n int, token_ids array<int>", enumerate(token_id_lists)),
        vocabulary,
    )
    assert [decoded for _, decoded in sorted_rows(decoded_df, "n", "decoded")] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(numbered(spark, []), vocabulary, round_trip=True).collect() == []


def test_job_hashes_token_ids_and_decoded_bytes(spark, small_data, library):
    def count_and_hash(text):
        ids = library(text)
        return len(ids), *[
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]

    expected = sorted(
        (doc_id, *count_and_hash(text or ""))
        for doc_id, text in read_texts(small_data).items()
    )
    assert sorted_rows(queries.bpe_round_trip(spark, small_data)) == expected
