"""Byte-level BPE encoding and decoding. Token ids match tiktoken for the same ranks and split pattern.

Each task pre-tokenizes a batch of texts into pieces and encodes each distinct piece once. Pieces are bucketed by
length into padded matrices, one piece per row. Each iteration merges the leftmost lowest-ranked pair in every row,
compacts the rows and removes those with no merges left. No shuffle is required.
"""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    apply_kernel,
    lengths,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.words import utf8_bytes

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matrix width of each length bucket. A piece is assigned to the smallest bucket that fits it.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 512)
# Sentinel used for row padding and as the rank of a pair that is not in the vocabulary.
NO_TOKEN = np.iinfo(np.int32).max

_EMPTY_SLOT = -1
_GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class PairRanks:
    """A linear-probing hash table that maps a token pair to the rank of its merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, NO_TOKEN, np.int32)

        keys = _pair_keys(left, right)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `NO_TOKEN` if it cannot be merged."""
        keys = _pair_keys(left, right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


def merge_rows(pieces: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply all BPE merges to each row of a token matrix. Input and output rows are padded with `NO_TOKEN`."""
    result = np.full_like(pieces, NO_TOKEN)
    source_rows = np.arange(len(pieces))
    # Pad one column on each side so that every merge has two neighbours to look up.
    tokens = np.pad(pieces, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = pair_ranks(tokens[:, :-1], tokens[:, 1:])
    while len(source_rows):
        width = tokens.shape[1]
        merge_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = merged != NO_TOKEN
        result[source_rows[~can_merge], : width - 2] = tokens[~can_merge, 1:-1]

        keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
        source_rows = source_rows[can_merge]
        merge_pos = merge_pos[can_merge]
        merged = merged[can_merge]
        rows = np.arange(len(source_rows))
        tokens = tokens[keep_mask].reshape(len(rows), width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)
        tokens[rows, merge_pos] = merged
        ranks[rows, merge_pos - 1] = pair_ranks(tokens[rows, merge_pos - 1], merged)
        ranks[rows, merge_pos] = pair_ranks(merged, tokens[rows, merge_pos + 1])
    return result


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in the same order as `merge_rows`, using a heap to avoid quadratic cost on long pieces."""
    size = len(piece)
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        end = token_ends[token_ends[start]]
        if end <= size and piece[start:end] in ranks:
            heapq.heappush(
                heap, (ranks[piece[start:end]], start, token_ends[start], end)
            )

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            push_candidate(start)
            if start:
                push_candidate(prev_starts[start])
    return [
        ranks[piece[start:end]] for start, end in enumerate(token_ends[:size]) if end
    ]


def _to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


class Vocabulary:
    """A BPE vocabulary of ranked byte strings and its pre-tokenization pattern. There are no special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank each of the 256 bytes")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = PairRanks(ranks)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = [
            line.split() for line in Path(path).read_bytes().splitlines() if line
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def _merge_bucket(self, pieces: pa.Array, width: int) -> pa.ListArray:
        matrix = np.full((len(pieces), width), NO_TOKEN, np.int32)
        flat_indices = concat_ranges(np.arange(len(pieces)) * width, lengths(pieces))
        matrix.flat[flat_indices] = self._byte_ranks[
            np.frombuffer(b"".join(pieces.to_numpy(False)), np.uint8)
        ]
        merged = merge_rows(matrix, self._pair_ranks)
        return _to_list_array(
            merged[merged != NO_TOKEN], (merged != NO_TOKEN).sum(axis=1)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, skipping merges for pieces already in the vocabulary."""
        vocab_ids = pc.index_in(pieces, self._tokens)
        bucket = np.where(
            vocab_ids.is_valid(), -1, np.searchsorted(BUCKET_WIDTHS, lengths(pieces))
        )
        long_pieces = pieces.filter(bucket == len(BUCKET_WIDTHS)).to_pylist()
        ids_by_bucket = [
            _to_list_array(
                vocab_ids.drop_null(), np.ones(len(vocab_ids) - vocab_ids.null_count)
            ),
            *[
                self._merge_bucket(pieces.filter(bucket == n), width)
                for n, width in enumerate(BUCKET_WIDTHS)
            ],
            pa.array(
                [merge_long_piece(piece, self._ranks) for piece in long_pieces],
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(ids_by_bucket).take(
            bucket.argsort(stable=True).argsort()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        split_texts = [
            pa.array(self._pattern.findall(text.decode(errors="replace")), pa.binary())
            for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(split_texts).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(sizes_to_offsets([len(x) for x in split_texts])),
            ids.values,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(_to_list_array(tokens, lengths(id_lists)), b""),
            None,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full `text`, adding `token_ids`, `n_tokens` and, if `round_trip` is set, `decoded`.

    Null or empty text produces no tokens. Invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently
    and never dropped. Other columns are unconstrained, and empty input produces empty output.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        decoded = {"decoded": vocabulary.decode(ids)} if round_trip else {}
        return struct_array(token_ids=ids, n_tokens=pa.array(lengths(ids)), **decoded)

    return_type = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return with_struct_fields(
        docs, apply_kernel(lambda: kernel, return_type, utf8_bytes("text"))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, which is null if the list is null or has a null or unknown id.

    The result is binary because a token sequence may end in the middle of a multi-byte character.
    """
    return df.withColumn(
        "decoded", apply_kernel(lambda: vocabulary.decode, "binary", F.col("token_ids"))
    )
