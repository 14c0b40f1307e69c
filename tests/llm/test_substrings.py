import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.count_min import filter_candidate_duplicates
from tallyhouse.llm.substrings import remove_repeated_passages, find_candidate_runs
from tallyhouse.sources.scratch import materialize
from tests.helpers import assert_tables_equal, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    split_words,
    run_reference_sql,
    with_conflicting_columns,
)


def reference_substring_dedup(rows, window):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in docs:
        for ngram in extract_ngrams(words):
            first_seen[ngram] = min(first_seen.get(ngram, sort_key), sort_key)
    for doc_id, sort_key, words in docs:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if first_seen[ngram] < sort_key
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )


def assert_equals_brute_force(docs_df, rows, window, **options):
    actual = sorted_rows(
        remove_repeated_passages(docs_df, window, **options),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert Counter(
        (*row[:3], " ".join(split_words(row[3]))) for row in actual
    ) == Counter(reference_substring_dedup(rows, window))


@pytest.mark.parametrize(("window", "keys_per_block"), [(1, 8), (6, 8), (6, 10**9)])
def test_small_vocabulary_matches_brute_force_with_sparse_or_saturated_sketch(
    spark, window, keys_per_block
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "b", "A", "ab"], k=rng.randint(0, 40))))
        for n in range(150)
    ]
    assert_equals_brute_force(
        documents(spark, rows), rows, window, keys_per_block=keys_per_block
    )


def test_matches_brute_force_with_edge_cases_window_boundaries_and_skew(
    spark, as_if_large
):
    shared_passage = prose(1, 60)
    long_text = prose(2, 30_000)
    at_threshold, below_threshold = (
        " ".join(split_words(long_text)[500 : 500 + size]) for size in (50, 49)
    )
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"x {at_threshold} y",
                f"x {below_threshold} y",
                long_text,
                "z " * 300,
                "z " * 50,
            ]
        )
    ]
    rows += [
        (
            100 + n,
            f"{prose(100 + n, n % 30)}\t{shared_passage}\n\n{prose(400 + n, n % 7)}",
        )
        for n in range(120)
    ]
    rows += [
        (50, prose(3, 70)),
        (50, prose(3, 70)),
        (50, prose(3, 90)),
        (None, prose(3, 90)),
        (None, prose(4, 70)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "runs", "starts", "n_words", "n_removed"
    )
    assert_equals_brute_force(docs_df, rows, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " Title\n\na  b\tc\nkept  line\na b c", None, "a b\n"]
    assert sorted_rows(
        remove_repeated_passages(numbered(spark, texts), 3),
        "doc_id",
        "text",
        "removed_spans",
    ) == [
        (0, "a b c", []),
        (1, " Title\n\nkept  line\n", [{"start": 1, "end": 4}, {"start": 6, "end": 9}]),
        (2, None, []),
        (3, "a b\n", []),
    ]


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = materialize(
        spark.range(0, 21_000, numPartitions=5).select(
            (F.col("id") % 20_000).alias("key")
        )
    )
    candidate_counts = Counter(
        key
        for (key,) in sorted_rows(
            filter_candidate_duplicates(keys_df, "key", blocks_per_shard=300)
        )
    )
    assert all(candidate_counts[key] == 2 for key in range(1000))
    assert len(candidate_counts) < 1000 + 0.01 * 19_000


def test_unique_text_yields_few_second_pass_candidates(spark):
    candidates_df = find_candidate_runs(
        numbered(spark, [prose(n, 1000) for n in range(50)])
    )
    assert (
        sum(run["windows"] for row in candidates_df.collect() for run in row.runs)
        < 0.01 * 50 * 1000
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(numbered(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_data):
    assert_tables_equal(
        queries.repeated_passages(spark, small_data),
        run_reference_sql(small_data, "repeated_passages"),
    )
