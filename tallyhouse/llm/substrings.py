"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Hash each sliding window of words to an anchor (minimizer), the minimum hash of its shingles. Identical windows
   have the same anchor and adjacent windows usually share one, so each row represents a run of about 18 windows.
2. Build a count-min sketch of the anchors to get an upper bound on each window's document frequency. A window with
   an estimate of one is guaranteed to be unique.
3. In a second pass over the texts, group the remaining windows by a 128-bit digest of all their words, and mark
   those that also occur in a document with a smaller id.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    SLICE_BYTES,
    apply_kernel,
    lengths,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    struct_array,
)
from tallyhouse.llm.count_min import KEYS_PER_BLOCK, filter_candidate_duplicates
from tallyhouse.llm.rows import DOCUMENT_KEY, pack_documents, unpack
from tallyhouse.llm.words import utf8_bytes
from tallyhouse.sources.scratch import materialize, release

WINDOW_WORDS = 50

_RUN_SCHEMA = "id_order long, text_hash long, start int, windows int, anchor long"
_WINDOW_SCHEMA = "high long, low long, id_order long, text_hash long, beaten boolean, starts array<int>"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield size-bounded slices of packed documents, each with its texts as bytes."""
    for batch in batches:
        texts = batch["row"].field("text").cast(pa.large_binary()).fill_null(b"")
        for row_slice in slice_by_size(lengths(texts), SLICE_BYTES):
            yield batch[row_slice], texts[row_slice].to_pylist()


def _repeat_document_keys(
    docs: pa.RecordBatch, repeats: list[int]
) -> dict[str, np.ndarray]:
    return {name: np.repeat(docs[name].to_numpy(), repeats) for name in DOCUMENT_KEY}


def _find_anchor_runs(text: bytes, window: int, multipliers: np.ndarray) -> np.ndarray:
    """Return one (start, windows, anchor) row per run of consecutive windows with the same anchor."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    if len(word_hashes) < window:
        return np.empty((0, 3), np.int64)
    shingle_hashes = (
        sliding_window_view(word_hashes, len(multipliers)) @ multipliers
    ).view(np.int64)
    anchors = sliding_window_view(shingle_hashes, window - len(multipliers) + 1).min(
        axis=1
    )
    (boundaries,) = np.concatenate(
        [[True], anchors[1:] != anchors[:-1], [True]]
    ).nonzero()
    return np.column_stack(
        [boundaries[:-1], np.diff(boundaries), anchors[boundaries[:-1]]]
    )


def _iter_run_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shingle_size = window // 3 + 1
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(shingle_size)],
        np.uint64,
    )
    for docs, texts in _iter_text_slices(batches):
        runs_per_doc = [_find_anchor_runs(text, window, multipliers) for text in texts]
        start, windows, anchor = np.concatenate(runs_per_doc).T
        run_columns = {
            "start": start.astype(np.int32),
            "windows": windows.astype(np.int32),
            "anchor": anchor,
        }
        yield pa.record_batch(
            _repeat_document_keys(docs, [len(runs) for runs in runs_per_doc])
            | run_columns
        )


def _hash_windows(text: bytes, starts: np.ndarray, window: int) -> bytes:
    words = text.split()
    joined = b" ".join(words)
    offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    spans = zip(offsets[starts].tolist(), (offsets[starts + window] - 1).tolist())
    return b"".join([xxhash.xxh3_128_digest(joined[begin:end]) for begin, end in spans])


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )


def _collapse_duplicates(
    columns: dict[str, np.ndarray], starts: np.ndarray, indices: np.ndarray
) -> pa.RecordBatch:
    """Collapse each run of identical rows at `indices` into one row, collecting its `starts`.

    The result is restored to document order so that the document keys compress well in the shuffle.
    """
    (offsets,) = _change_mask(
        *[column[indices] for column in columns.values()]
    ).nonzero()
    lists = pa.ListArray.from_arrays(
        np.append(offsets, len(indices)).astype(np.int32),
        starts[indices].astype(np.int32),
    )
    batch = pa.record_batch(
        {name: column[indices[offsets]] for name, column in columns.items()}
        | {"starts": lists}
    )
    return batch.take(indices[offsets].argsort())


def _iter_candidate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the windows in each document's `runs` as digests (`high`, `low`) with their `starts` in that document.

    Within a slice, only the earliest document containing a window needs comparing with other slices. Occurrences in
    later documents are known duplicates, so they are flagged `beaten` and shuffled as one row per document. This
    limits skew: even a very common window contributes only about one row per slice to its group.
    """
    for docs, texts in _iter_text_slices(batches):
        runs = [doc_runs.values for doc_runs in docs["runs"]]
        doc_starts = [
            concat_ranges(r.field("start").to_numpy(), r.field("windows").to_numpy())
            for r in runs
        ]
        digests = b"".join(
            _hash_windows(text, offsets, window)
            for text, offsets in zip(texts, doc_starts)
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        keys = _repeat_document_keys(docs, [len(offsets) for offsets in doc_starts])
        starts = np.concatenate(doc_starts)

        order = np.lexsort((keys["id_order"], high))
        is_group_start = _change_mask(high[order], low[order])
        ids = keys["id_order"][order]
        is_dup = np.empty(len(order), bool)
        is_dup[order] = ids > ids[is_group_start][is_group_start.cumsum() - 1]
        digest = {
            "high": np.where(is_dup, keys["id_order"], high),
            "low": np.where(is_dup, keys["text_hash"], low),
        }
        columns = digest | keys | {"beaten": is_dup}
        for indices in (order[~is_dup[order]], np.flatnonzero(is_dup)):
            if len(indices):
                yield _collapse_duplicates(columns, starts, indices)


def _windows_to_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word spans. `starts` must be sorted."""
    (gaps,) = (np.diff(starts) > window).nonzero()
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            (starts[np.append(gaps, -1)] + window).tolist(),
        )
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace from the text."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts = np.append((is_space[:-1] & ~is_space[1:]).nonzero(), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
    )


def _remove_windows(window: int, texts: pa.Array, starts: pa.Array) -> pa.Array:
    originals = texts.to_pylist()
    doc_spans = [
        _windows_to_spans(np.sort(s.values.to_numpy()), window) if s.is_valid else []
        for s in starts
    ]
    deduplicated = [
        _remove_spans(text, spans) if spans else text
        for text, spans in zip(originals, doc_spans)
    ]
    return struct_array(
        text=pa.array(deduplicated, pa.binary()).view(pa.string()),
        n_words=pa.array([len(text.split()) for text in originals], pa.int64()),
        n_removed=pa.array(
            [sum(end - start for start, end in spans) for spans in doc_spans],
            pa.int64(),
        ),
        removed_spans=pa.array(doc_spans, _SPANS_TYPE),
    )


def find_candidate_runs(
    docs: DataFrame, window: int = WINDOW_WORDS, keys_per_block: int = KEYS_PER_BLOCK
) -> DataFrame:
    """Return each document's `runs` of windows that the sketch flags as possible duplicates (the first pass)."""
    runs = materialize(
        pack_documents(docs.select("doc_id", "text")).mapInArrow(
            partial(_iter_run_batches, window), _RUN_SCHEMA
        )
    )
    candidate_runs = filter_candidate_duplicates(runs, "anchor", keys_per_block)
    candidates = candidate_runs.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "windows")).alias("runs")
    )
    candidates = materialize(candidates)
    release(runs)
    return candidates


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, keys_per_block: int = KEYS_PER_BLOCK
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller id.

    Adds `n_words` (before removal), `n_removed` and `removed_spans` (zero-based word offsets, end exclusive).
    Windows are matched against the original input, and the remaining text keeps its whitespace. No rows are dropped.
    Null texts and texts shorter than a window are unchanged. Rows with the same id, including duplicate rows, are
    not deduplicated against each other, and null ids sort last. A higher sketch load (`keys_per_block`) increases
    run time but does not affect the result.
    """
    join_keys = list(DOCUMENT_KEY)
    # Both joins use the same packed rows, so the documents are shuffled once and read twice.
    packed = pack_documents(docs)
    candidates = packed.join(
        find_candidate_runs(docs, window, keys_per_block), join_keys
    )
    windows = candidates.mapInArrow(
        partial(_iter_candidate_windows, window), _WINDOW_SCHEMA
    )
    duplicates = (
        windows.withColumn(
            "first_id", F.min("id_order").over(Window.partitionBy("high", "low"))
        )
        .filter(F.col("beaten") | (F.col("id_order") > F.col("first_id")))
        .select(*join_keys, F.explode("starts").alias("start"))
        .groupBy(*join_keys)
        .agg(F.collect_set("start").alias("starts"))
    )

    removal = apply_kernel(
        lambda: partial(_remove_windows, window),
        _REMOVAL_SCHEMA,
        utf8_bytes("row.text"),
        F.col("starts"),
    )
    deduplicated = packed.join(duplicates, join_keys, "left").select(
        "row", F.inline(F.array(removal))
    )
    result_columns = {name: F.col(name) for name in deduplicated.drop("row").columns}
    return unpack(
        deduplicated,
        result_columns | {"text": F.when(F.col("row.text").isNotNull(), F.col("text"))},
    )
