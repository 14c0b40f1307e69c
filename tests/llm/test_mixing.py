from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.helpers import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig((5, 2, 1), total_share=1.5, max_epochs=2, block_words=16)
SOURCES = ["hot", "hot", "hot", "Z", "é", None, "", "😀", "￿"]
ROWS = [(n, prose(n, n * 7 % 60), SOURCES[n % len(SOURCES)]) for n in range(180)]
ROWS += [(200 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (300, prose(1, 5000), "long"),
    (301, None, "blank"),
    (None, "no id", "Z"),
    ROWS[1],
    ROWS[1],
]


def reference_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at their epoch limit and redistributing the rest."""
    targets = {}
    while uncapped_sources := [source for source in sizes if source not in targets]:
        per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        over_limit = [
            source
            for source in uncapped_sources
            if per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_limit:
            return targets | {
                source: per_weight * weights[source] for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in over_limit}
    return targets


def assert_meets_targets(allocations):
    sizes, sampled_words = Counter(), Counter()
    for row in allocations:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert abs(sampled_words[row.source] - row.target) <= 0.5


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        with_conflicting_columns(
            documents(spark, ROWS, SCHEMA), "size", "row_no", "slot", "taken"
        ),
        RECIPE,
    )


@pytest.fixture(scope="module")
def blocks(mix):
    by_slot = defaultdict(list)
    for segment in mix.pieces.orderBy("slot", "offset").collect():
        by_slot[segment.slot].append(segment)
    return list(by_slot.values())


def test_plan_covers_all_rows_and_meets_source_targets(mix):
    allocations = mix.taken().collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    assert Counter((row.doc_id, row.size) for row in allocations) == expected_sizes
    assert_meets_targets(allocations)


def test_blocks_are_fully_packed_from_single_source(blocks):
    lengths_by_source = defaultdict(list)
    for segments in blocks:
        (source,) = {segment.source for segment in segments}
        assert [segment.offset for segment in segments] == [
            0,
            *[segment.offset + segment.n_words for segment in segments[:-1]],
        ]
        lengths_by_source[source].append(sum(segment.n_words for segment in segments))
    assert all(
        set(lengths[:-1]) <= {16} and 0 < lengths[-1] <= 16
        for lengths in lengths_by_source.values()
    )


def test_every_schedule_prefix_approximates_source_proportions(blocks):
    schedule = [segments[0].source for segments in blocks]
    totals = Counter(schedule)
    running_counts = Counter()
    for prefix_length, block_source in enumerate(schedule, 1):
        running_counts[block_source] += 1
        assert all(
            abs(running_counts[source] - prefix_length * total / len(schedule)) < 4
            for source, total in totals.items()
        )


def test_epochs_are_sequential_and_reshuffled(blocks):
    doc_starts = [
        segment
        for segments in blocks
        for segment in segments
        if segment.source == "" and segment.first_word == 0
    ]
    assert [segment.epoch for segment in doc_starts] == sorted(
        segment.epoch for segment in doc_starts
    )
    first, second = (
        [segment.doc_id for segment in doc_starts if segment.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second) != first


def test_plan_is_independent_of_row_order_and_partitioning(spark, mix, as_if_large):
    reordered_mix = plan_mix(
        documents(spark, ROWS[::-1], SCHEMA).repartition(5), RECIPE
    )
    assert sorted_rows(reordered_mix.taken()) == sorted_rows(mix.taken())


def test_mixed_documents_are_intact_and_in_schedule_order(spark, blocks):
    docs_df = with_conflicting_columns(documents(spark, ROWS, SCHEMA), "slot", "offset")
    mixed_df = mix_documents(docs_df, RECIPE)
    actual = [tuple(row[:3]) for row in mixed_df.collect()]
    expected_ids = [
        segment.doc_id
        for segments in blocks
        for segment in segments
        if segment.first_word == 0 and segment.mostly_taken
    ]
    assert mixed_df.columns == docs_df.columns
    assert [row[0] for row in actual] == expected_ids
    assert set(actual) <= set(ROWS)


def test_named_weights_with_oversized_budget_are_capped_at_max_epochs(spark):
    rows = [(1, "a b c", "web"), (2, "a b", None), (3, "a b c d", "unnamed")]
    allocations_df = plan_mix(
        documents(spark, rows, SCHEMA),
        MixConfig({"web": 9, None: 1}, total_share=50, max_epochs=3),
    ).taken()
    assert sorted_rows(allocations_df, "doc_id", "target", "taken") == [
        (1, 9.0, 9),
        (2, 6.0, 6),
        (3, 0.0, 0),
    ]


@pytest.mark.parametrize(
    "wrong",
    [{"weights": ()}, {"weights": {"web": -1}}, {"max_epochs": 0}, {"block_words": 0}],
)
def test_invalid_config_is_rejected(wrong):
    with pytest.raises(ValueError, match="must be"):
        replace(RECIPE, **wrong)


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(documents(spark, [], SCHEMA), RECIPE).taken().collect() == []


def test_job_meets_source_targets(spark, small_data):
    assert_meets_targets(queries.source_mix(spark, small_data).collect())
