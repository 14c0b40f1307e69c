import random
from unittest.mock import patch

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from tallyhouse.llm import queries, token_counts
from tallyhouse.llm.batches import slice_by_size
from tallyhouse.llm.tables import resolve_tokenizer_path
from tallyhouse.llm.token_counts import TOKENIZER_BACKENDS, count_tokens, chunk_text
from tests.helpers import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    read_texts,
    with_conflicting_columns,
)


def make_reference_token_counter(name):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def generate_random_texts(count):
    rng = random.Random(5)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "́",
        "▁",
        "'s",
        "a",
        "The",
        "7",
        "!",
        "東",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *generate_random_texts(1500),
                prose(1, 40_000),
                "x" * 5000,
            ]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "n_bytes")
    actual = sorted_rows(
        count_tokens(docs, resolve_tokenizer_path(name), batch_bytes=64),
        "text",
        "n_bytes",
        "n_tokens",
    )
    reference_count = make_reference_token_counter(name)
    assert len(actual) == len(rows)
    for text, n_bytes, n_tokens in actual:
        assert (n_bytes, n_tokens) == (
            len((text or "").encode()),
            reference_count(text or ""),
        ), repr(text)


def test_latin_fast_path_matches_reference_and_skips_tokenizer_pipeline():
    rng, name = random.Random(3), "word_bpe_49k.json"
    fragments = [
        *map(chr, [*range(9, 14), *range(32, 127), *range(0xC0, 0x100)]),
        *["'S", "'ll", "'re", "the", "ing"] * 9,
    ]
    latin_texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(20_000)),
    ]
    fallback_texts = [
        "ΟΔΟΣ",
        "e\u0301",
        "a\x1cb",
        "²",
        "İ",
        "a<|endoftext|>b",
        "x" * 500,
    ]
    with patch.object(
        token_counts, "_encoded_lengths", wraps=token_counts._encoded_lengths
    ) as pipeline_spy:
        actual = token_counts._WORD_LEVEL_BACKEND.open(
            resolve_tokenizer_path(name).read_bytes()
        )(latin_texts + fallback_texts)
    assert actual == list(
        map(make_reference_token_counter(name), latin_texts + fallback_texts)
    )
    assert [
        text for call in pipeline_spy.call_args_list for text in call.args[1]
    ] == fallback_texts
    assert token_counts._is_word_level(resolve_tokenizer_path(name).read_bytes())
    assert not token_counts._is_word_level(
        resolve_tokenizer_path("byte_bpe_50k.json").read_bytes()
    )


def test_chunk_text_splits_before_whitespace():
    assert list(
        chunk_text("aaa  bb c dddddd", TOKENIZER_BACKENDS[".json"].boundary, 4)
    ) == ["aaa  bb", " c dddddd"]


def test_slice_by_size_batches_by_bytes_and_isolates_oversized_rows():
    batches = slice_by_size(np.array([4, 6, 1, 25, 0, 0, 10]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
    ]


def test_rejects_tokenizer_whose_tokens_span_whitespace(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )
    with pytest.raises(ValueError, match="other tokens"):
        count_tokens(numbered(spark, ["a b"]), tmp_path / "whole.json")


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            numbered(spark, []), resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_job_flags_documents_over_token_limit(spark, small_data):
    reference_count = make_reference_token_counter(queries.COUNTING_TOKENIZER)
    texts = sorted(read_texts(small_data).items())
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_count(text),
            reference_count(text) > 2048,
        )
        for doc_id, text in texts
    ]
    assert sorted_rows(queries.token_counts(spark, small_data)) == expected
    assert {row[-1] for row in expected} == {True, False}
