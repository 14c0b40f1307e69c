"""A distributed count-min sketch that is sized to its input and never collected.

The sketch is divided into blocks. Each key hashes to one block and increments one of 64 counters in each of its
`DEPTH` rows, so a single join retrieves all counters for a key. Each partition builds a local sketch and shuffles
only its nonzero counters. These are then summed by shard, with one task handling each shard.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

DEPTH = 3
# At this load, the false positive rate (unique keys reported as duplicates) is about 0.3%.
KEYS_PER_BLOCK = 8
BLOCKS_PER_SHARD = 1 << 16
KEYS_PER_PARTITION_SKETCH = 1 << 20
# Counters saturate at this value, since they only need to show whether a key occurs more than once.
REPEAT_THRESHOLD = 2

_COLUMN_BITS = 6
_WIDTH = 1 << _COLUMN_BITS
_BLOCK_COUNTERS = DEPTH * _WIDTH
_SKETCH_ROW_COLUMNS = [f"_row_{row}" for row in range(DEPTH)]


def _block(key: str, num_blocks: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), DEPTH * _COLUMN_BITS) % num_blocks


def _sketch_column_index(key: str, row: int) -> Column:
    return (
        F.shiftright(F.xxhash64(key), row * _COLUMN_BITS)
        .bitwiseAND(_WIDTH - 1)
        .cast("int")
    )


def _buffer_counter_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Buffer a partition's counter indices into as few bounded-size arrays as possible."""
    buffer, num_keys = [], 0
    for batch in batches:
        buffer += [column.to_numpy() for column in batch.columns]
        num_keys += len(batch)
        if num_keys >= KEYS_PER_PARTITION_SKETCH:
            yield np.concatenate(buffer)
            buffer, num_keys = [], 0
    if num_keys:
        yield np.concatenate(buffer)


def _build_partition_sketches(
    df: DataFrame, key: str, num_blocks: int, shard_blocks: int
) -> DataFrame:
    """Build sparse sketches per partition, split by `shard`, with the nonzero `counters` and their `counts`."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for indices in _buffer_counter_indices(batches):
            counters, counts = np.unique(indices, return_counts=True)
            shard_ids, local_indices = np.divmod(
                counters, shard_blocks * _BLOCK_COUNTERS
            )
            shards, shard_starts = np.unique(shard_ids, return_index=True)
            offsets = pa.array(np.append(shard_starts, len(shard_ids)), pa.int32())
            yield pa.record_batch(
                {
                    "shard": shards,
                    "counters": pa.ListArray.from_arrays(
                        offsets, local_indices.astype(np.int32)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        offsets, np.minimum(counts, REPEAT_THRESHOLD).astype(np.int8)
                    ),
                }
            )

    counters = [
        _block(key, num_blocks) * _BLOCK_COUNTERS
        + row * _WIDTH
        + _sketch_column_index(key, row)
        for row in range(DEPTH)
    ]
    return (
        df.select(*counters)
        .toDF(*_SKETCH_ROW_COLUMNS)
        .mapInArrow(
            sketch_partition, "shard long, counters array<int>, counts array<byte>"
        )
    )


def _merge_sketches(sketches: DataFrame, shard_blocks: int) -> DataFrame:
    """Sum the sketches and encode each block row as a bitmask of the counters that reach `REPEAT_THRESHOLD`."""

    def merge_shard(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shard_blocks * _BLOCK_COUNTERS, np.uint32)
        for batch in batches:
            counts = batch["counts"].flatten().to_numpy().astype(np.uint32)
            np.add.at(totals, batch["counters"].flatten().to_numpy(), counts)
        masks = (
            np.packbits(totals >= REPEAT_THRESHOLD, bitorder="little")
            .view("<i8")
            .reshape(-1, DEPTH)
        )
        (candidate_blocks,) = masks.all(axis=1).nonzero()
        yield pa.record_batch(
            [
                shard[0].as_py() * shard_blocks + candidate_blocks,
                *masks[candidate_blocks].T,
            ],
            ["_block", *_SKETCH_ROW_COLUMNS],
        )

    return sketches.groupBy("shard").applyInArrow(
        merge_shard,
        ", ".join(f"{name} long" for name in ["_block", *_SKETCH_ROW_COLUMNS]),
    )


def filter_candidate_duplicates(
    df: DataFrame,
    key: str,
    keys_per_block: int = KEYS_PER_BLOCK,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
) -> DataFrame:
    """Return all rows with a duplicate `key`, plus a few false positives. `df` should already be materialized."""
    num_blocks = df.count() // keys_per_block + 1
    shard_blocks = min(num_blocks, blocks_per_shard)
    sketch = materialize(
        _merge_sketches(
            _build_partition_sketches(df, key, num_blocks, shard_blocks), shard_blocks
        )
    )
    threshold_checks = [
        F.getbit(name, _sketch_column_index(key, row)) == 1
        for row, name in enumerate(_SKETCH_ROW_COLUMNS)
    ]
    joined = lookup(
        df.withColumn("_block", _block(key, num_blocks)), sketch, ["_block"], "inner"
    )
    return joined.filter(reduce(and_, threshold_checks)).select(*df.columns)
