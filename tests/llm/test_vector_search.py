import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import mtree, queries
from tallyhouse.llm.vector_search import build_index, top_k
from tests.helpers import assert_tables_equal, frame, sorted_rows
from tests.llm.corpus import run_reference_sql, with_conflicting_columns


def reference_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(
            sorted(pair for pair in candidates if abs(pair[0]) < 2**63)[:k], 1
        ):
            yield query_id, rank, vec_id, -neg_score


def to_arrow_table(rows, id_column):
    ids, vectors = zip(*rows)
    return pa.table({id_column: ids, "vector": pa.array(vectors, pa.list_(pa.int64()))})


def assert_tree_matches_brute_force(rows, query_rows, k, page_size):
    tree = mtree.MTree(mtree.bulk_load(to_arrow_table(rows, "vec_id"), page_size), 0)
    expected = sorted(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(rows, query_rows, k)
    )
    assert (
        sorted_rows(tree.search(to_arrow_table(query_rows, "query_id"), k)) == expected
    )
    return tree


@pytest.mark.parametrize(
    ("width", "spread", "page_size"),
    [(1, 3, 2), (3, 1, 4), (8, 100, 8), (4, 10**9, 5), (2, 0, 3)],
)
def test_tree_matches_brute_force_with_ties_and_large_values(width, spread, page_size):
    rows = list(
        enumerate(
            np.random.default_rng(width)
            .integers(-spread, spread + 1, (400, width))
            .tolist()
        )
    )
    assert_tree_matches_brute_force(rows, rows[::10], 5, page_size)


def test_search_includes_large_magnitude_vectors_when_score_fits_bigint():
    rng = random.Random(2)
    rows = [
        (n, [rng.randint(-(2 ** (n % 56)), 2 ** (n % 56)) for _ in range(4)])
        for n in range(400)
    ]
    assert_tree_matches_brute_force(rows, rows[::3], 5, 4)


def test_clustered_vectors_need_few_inner_products():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (40, 16))[
        rng.integers(0, 40, 5000)
    ] + rng.integers(-9, 10, (5000, 16))
    rows = list(enumerate(vectors.tolist()))
    tree = assert_tree_matches_brute_force(rows, rows[::250], 5, 16)
    assert tree.products_computed < 0.3 * 20 * 5000


def test_bulk_load_respects_page_size_and_stores_each_vector_once():
    rows = list(
        enumerate(
            [[1, 1]] * 300
            + np.random.default_rng(1).integers(-50, 50, (300, 2)).tolist()
        )
    )
    entries = mtree.bulk_load(to_arrow_table(rows, "vec_id"), 6).to_pylist()
    assert np.bincount([entry["page"] for entry in entries]).max() <= 6
    assert sorted(
        entry["vec_id"] for entry in entries if entry["child"] == mtree.NO_CHILD
    ) == list(range(600))


def create_vectors_df(spark, rows, id_column="vec_id"):
    return with_conflicting_columns(
        frame(spark, f"{id_column} long, vector array<long>", rows),
        "shard",
        "block",
        "score",
        "rank",
    )


def test_top_k_handles_edge_cases_across_shards_and_query_blocks(spark, as_if_large):
    rng = random.Random(4)
    rows = [
        (n, [9, 9, 9] if n % 3 == 0 else [rng.randint(-9, 9) for _ in range(3)])
        for n in range(-50, 400)
    ]
    rows += [
        (400, []),
        (410, [20]),
        (420, [1, 2, 3, 4, 5]),
        (431, [-30, 0, 0]),
        (431, [-30, 0, 0]),
    ]
    rows += [(460, [2**40, 0, 0])]
    invalid_rows = [(None, [99, 99, 99]), (440, None), (450, [99, None, 99])]
    query_rows = [row for row in rows if row[0] % 10 == 0]
    index = build_index(
        create_vectors_df(spark, rows + invalid_rows), shard_vectors=100, page_size=4
    )
    actual = top_k(
        index,
        create_vectors_df(
            spark, query_rows + query_rows[:3] + invalid_rows, "query_id"
        ),
        5,
        block_queries=20,
    )
    assert index.shards == 5
    assert sorted_rows(actual) == sorted(reference_top_k(rows, query_rows, 5))


@pytest.mark.parametrize("rows", [[], [(0, [])], [(0, [1]), (1, [-2]), (2, [-2])]])
def test_top_k_handles_fewer_than_k_candidates(spark, rows):
    actual = top_k(
        build_index(create_vectors_df(spark, rows)),
        create_vectors_df(spark, [(0, [1])], "query_id"),
        5,
    )
    assert sorted_rows(actual) == list(reference_top_k(rows, [(0, [1])], 5))


def test_job_matches_reference_sql(spark, small_data, tmp_path):
    table = pq.read_table(
        f"{small_data}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    valid_vector = table["embedding"][0].as_py()
    edge_cases = [
        None,
        valid_vector,
        *[
            [invalid, *valid_vector[1:]]
            for invalid in (None, float("nan"), float("inf"), -float("inf"))
        ],
    ]
    edge_case_table = pa.table(
        [[10**6 + 50 * n for n in range(len(edge_cases))], edge_cases], table.schema
    )
    pq.write_table(
        pa.concat_tables([table, edge_case_table]), tmp_path / "embeddings.parquet"
    )
    assert_tables_equal(
        queries.nearest_embeddings(spark, str(tmp_path)),
        run_reference_sql(str(tmp_path), "nearest_embeddings"),
    )
