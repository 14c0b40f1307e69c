import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.pigeonring import Ring, find_hamming_components
from tallyhouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from tallyhouse.sources.scratch import materialize
from tests.helpers import frame, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    read_texts,
    split_words,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance):
    """Map each distinct fingerprint to its connected component using brute-force breadth-first search."""
    clusters, unvisited = {}, set(fingerprints)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            cluster += neighbors
        clusters |= dict.fromkeys(cluster, frozenset(cluster))
    return clusters


def reference_simhash_result(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = reference_clusters(
        [fingerprint for _, fingerprint in doc_fingerprints], 4
    )
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_id
                    if other_fingerprint in clusters[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def flip_random_bits(rng, value, n_flips, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_flips))


@pytest.mark.parametrize(
    ("distance", "length"),
    [(0, 1), (2, 1), (2, 3), (3, 2), *[(4, length) for length in range(1, 6)]],
)
def test_bucketing_and_chain_filter_have_no_false_negatives(distance, length):
    ring = Ring(distance)
    bits = [1 << bit for bit in range(64)]
    xor_masks = np.fromiter(map(sum, combinations(bits, distance)), np.uint64)
    is_matched = np.zeros(len(xor_masks), bool)
    for start, mask in ring.patterns(length):
        (candidate_indices,) = (xor_masks & np.uint64(mask) == 0).nonzero()
        chain_distances = np.bitwise_count(
            xor_masks[candidate_indices, None] & ring.chain_masks()[start]
        )
        is_matched[candidate_indices] |= (
            chain_distances <= [ring.budget(n + 1) for n in range(ring.size)]
        ).all(axis=1)
    assert is_matched.all()


def test_pattern_count_grows_with_corpus_size():
    assert [
        len(Ring(4).patterns_for(count, 64)) for count in (10**5, 10**7, 10**9, 10**10)
    ] == [5, 10, 25, 70]


@pytest.mark.parametrize(
    ("block_size", "chance_bucket_size"), [(2048, 64), (12, 64), (12, 0.0001)]
)
def test_components_match_brute_force_across_block_and_bucket_sizes(
    spark, block_size, chance_bucket_size
):
    rng = random.Random(3)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 20 == 19 else 4))
    dense_cluster = [
        flip_random_bits(rng, center, rng.randint(0, 7), range(0, 40, 2))
        for _ in range(500)
    ]
    fingerprints = {
        value - (value >> 63 << 64)
        for value in [
            *chain,
            *dense_cluster,
            *[rng.getrandbits(64) for _ in range(100)],
        ]
    }

    fingerprints_df = materialize(
        frame(spark, "fingerprint long", [(value,) for value in fingerprints])
    )
    expected = {
        value: min(cluster)
        for value, cluster in reference_clusters(fingerprints, 4).items()
        if value != min(cluster)
    }
    assert sorted_rows(
        find_hamming_components(fingerprints_df, 4, block_size, chance_bucket_size)
    ) == sorted(expected.items())


def test_matches_brute_force_with_edge_cases_and_many_duplicates(spark, as_if_large):
    long_text = prose(1, 20_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text.upper().replace("É", "é") + " more",
                "two words",
            ]
        )
    ]
    rows += [(100 + n, prose(2, 30)) for n in range(200)]
    rows += [
        (3, "one"),
        (3, prose(3, 30)),
        (None, "one"),
        (None, prose(4, 30)),
        (None, prose(5, 30)),
        (-5, ""),
    ]
    actual = sorted_rows(
        find_near_duplicates(
            with_conflicting_columns(
                documents(spark, rows), "fingerprint", "component_id", "member"
            )
        )
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == Counter(reference_simhash_result(rows))
    assert (11, 10) in {(doc_id, cluster_id) for doc_id, _, cluster_id in actual}


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = prose(1, 3000)
    rows = [
        (7, text),
        (4, text + " tail"),
        (4, text + " tail"),
        (None, text),
        (9, None),
        (8, ""),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "leader")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (4, text + " tail"),
        (8, ""),
        (None, "alone"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(numbered(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_data):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in reference_simhash_result(
            read_texts(small_data).items()
        )
    ]
    assert sorted_rows(queries.simhash_groups(spark, small_data)) == sorted(expected)
