import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    assign_shards,
    hilbert_index,
    find_overlapping_shards,
    write_shards,
)
from tests.helpers import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    write_documents,
)


def assert_balanced_contiguous_shards(rows, n_shards):
    ordered_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    slots_by_shard = defaultdict(list)
    for row in ordered_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert {len(slots_by_shard[shard]) for shard in range(n_shards)} <= {
        len(rows) // n_shards,
        len(rows) // n_shards + 1,
    }
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(ordered_rows)
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        F.shiftright("id", axis * bits) % (1 << bits) for axis in range(dimensions)
    ]
    curve = sorted(
        spark.range(1 << dimensions * bits)
        .select(hilbert_index(coordinates, bits), F.array(*coordinates))
        .collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev, curr)) == 1
        for (_, prev), (_, curr) in pairwise(curve)
    )


def test_range_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "pow(2, id % 64) AS size",
        "date'2020-01-01' + int(id / 64) AS day",
    )
    path = str(tmp_path / "shards")
    manifest = write_shards(
        assign_shards(grid_df, ["size", "day"], 16), path, ["size", "day"]
    )
    assert sorted_rows(manifest, "shard", "n_rows") == [
        (shard, 256) for shard in range(16)
    ]
    for column, low, high in (
        ("size", 2.0**20, 2.0**30),
        ("day", "2020-01-02", "2020-01-10"),
    ):
        shards = find_overlapping_shards(manifest, {column: (low, high)})
        matching_shards_df = (
            spark.read.parquet(path)
            .filter(F.col(column).between(low, high))
            .select("shard")
            .distinct()
        )
        assert len(shards) == 4 and [(shard,) for shard in shards] == sorted_rows(
            matching_shards_df
        )


@pytest.mark.parametrize("count", [0, 3, 500])
def test_shards_are_balanced_with_nulls_duplicates_and_skew(spark, as_if_large, count):
    rows = [
        (n, f"s{n % 7}" if n % 5 else None, None) if n % 2 else (None, "hot", None)
        for n in range(count)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows, "doc_id long, source string, lang string"),
        "shard",
        "position",
        "axis",
    )
    actual = assign_shards(docs_df, ["source", "lang"], 7).collect()
    assert Counter(tuple(row[:3]) for row in actual) == Counter(rows)
    assert all(row.position == "extra" for row in actual)
    assert_balanced_contiguous_shards(actual, 7)


def test_job_computes_metadata_and_assigns_shards_deterministically(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 200_000),
        *[prose(n % 50, n % 50) for n in range(200)],
    ]
    data_dir = write_documents(
        tmp_path,
        [(n, text, ["en", None][n % 2], f"s{n % 9}") for n, text in enumerate(texts)],
    )
    first_run, second_run = (
        sorted(queries.hilbert_shards(spark, data_dir).collect()) for _ in range(2)
    )
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in first_run] == [
        (len(encoded) + 16, zlib.crc32(encoded)) for encoded in encoded_texts
    ]
    assert {(row.law, row.grown_shard) for row in first_run} == {("rows", None)}
    assert_balanced_contiguous_shards(first_run, 40)
    assert first_run == second_run
