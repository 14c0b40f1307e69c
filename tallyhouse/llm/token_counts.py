"""Token counting with each tokenizer's native library, returning only the counts from Python workers.

Long texts are split at safe boundaries, which no token crosses, and the chunks are packed into batches of similar
byte size. Each batch is split again at every safe boundary, so each distinct segment is encoded only once.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import apply_kernel, slice_by_size
from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.words import utf8_bytes

BATCH_BYTES = 1 << 20
# Each task clears its cache of segment token counts when it reaches roughly this size.
CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 96
_PROBE_TEXT = (
    "It's 12.5 degrees,  isn't it?\n\n In New York\tthe end of the day: ΟΔΟΣ 東京 "
)

# Preprocessing in word-level BPE tokenizers: lowercase the text, then split it into pieces without whitespace.
_WORD_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PIECE},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Text made of these characters is already NFC, with the same case mappings and classes in every Unicode version.
_LATIN = "\t-\r -~À-ÿ"
_LATIN_PIECE = re.compile(
    _WORD_PIECE.replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")
)
# Code points that byte-level vocabularies use to represent non-printable bytes.
_BYTE_TO_CODEPOINT = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}
_MAX_CACHED_PIECES = 1 << 18
_MAX_WORD_LENGTH = 64

BatchLengths = Callable[[Sequence[str]], list[int]]


def _load_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded_lengths(
    tokenizer: tokenizers.Tokenizer, texts: Sequence[str]
) -> list[int]:
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_json_counter(content: bytes) -> BatchLengths:
    return partial(_encoded_lengths, _load_tokenizer(content))


def _is_word_level(content: bytes) -> bool:
    """Check that a .json tokenizer matches `_WORD_TOKENIZER_CONFIG` and no added token is normalized or has whitespace."""
    config = json.loads(content)
    return all(
        config.get(name) == step for name, step in _WORD_TOKENIZER_CONFIG.items()
    ) and not any(
        token["normalized"] or re.search(r"\s", token["content"])
        for token in config.get("added_tokens", [])
    )


def _load_word_level_counter(content: bytes) -> BatchLengths:
    """Build a counter that passes Latin word pieces directly to the model and uses the full pipeline for other text.

    The pipeline tracks every character's offset, which for a single word costs several times as much as the BPE merges.
    """
    tokenizer = _load_tokenizer(content)
    added_tokens = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    needs_fallback = re.compile("|".join([f"[^{_LATIN}]", *added_tokens])).search
    tokenize = tokenizer.model.tokenize

    @lru_cache(_MAX_CACHED_PIECES)
    def count_piece_tokens(piece: str) -> int:
        return len(
            tokenize(
                piece
                if piece.isascii()
                else piece.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
        )

    def count_batch_tokens(texts: Sequence[str]) -> list[int]:
        fallback_texts = [
            text
            for text in texts
            if len(text) > _MAX_WORD_LENGTH or needs_fallback(text)
        ]
        counts = dict(zip(fallback_texts, _encoded_lengths(tokenizer, fallback_texts)))
        return [
            (
                counts[text]
                if text in counts
                else sum(map(count_piece_tokens, _LATIN_PIECE.findall(text.lower())))
            )
            for text in texts
        ]

    return count_batch_tokens


def _load_sentencepiece_counter(content: bytes) -> BatchLengths:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [
        len(token_ids) for token_ids in processor.encode(texts, num_threads=1)
    ]


@dataclass(frozen=True)
class TokenizerBackend:
    """The loader for a tokenizer file format, and the boundaries where splitting text leaves its tokens unchanged."""

    open: Callable[[bytes], BatchLengths]
    boundary: re.Pattern
    drops_space: bool = False

    def segments(self, text: str) -> list[str]:
        """Split the text into short segments whose token counts sum to that of the full text."""
        return (
            text.replace("\n", " ").split(" ")
            if self.drops_space
            else self.boundary.split(text)
        )


TOKENIZER_BACKENDS = {
    # Pre-tokenizers end a piece where whitespace begins.
    ".json": TokenizerBackend(_load_json_counter, re.compile(r"(?=[ \t-\r])(?<=\S)")),
    # SentencePiece prepends a space to every input, which replaces the single space consumed by this split.
    ".model": TokenizerBackend(
        _load_sentencepiece_counter, re.compile(r" (?<=[^\s▁] )(?=[^\s▁])")
    ),
}
_WORD_LEVEL_BACKEND = TokenizerBackend(
    _load_word_level_counter, TOKENIZER_BACKENDS[".json"].boundary, drops_space=True
)


def chunk_text(text: str, boundary: re.Pattern, size: int) -> Iterator[str]:
    """Yield chunks that end at the first boundary after `size` characters. Text with no boundary is not split."""
    start = 0
    while match := boundary.search(text, start + size):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


class _CachedTokenCounter:
    """A per-task token counter that caches the counts of recently seen segments."""

    def __init__(self, backend: TokenizerBackend, content: bytes, batch_bytes: int):
        self._lengths = backend.open(content)
        self._boundary = backend.boundary
        self._segments = backend.segments
        self._batch_bytes = batch_bytes
        self._memo: dict[str, int] = {}
        self._memo_bytes = 0

    def _count_batch(self, chunks: Sequence[str]) -> list[int]:
        if self._memo_bytes > CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        segments = [self._segments(chunk) for chunk in chunks]
        if uncached := list(set().union(*segments).difference(self._memo)):
            self._memo.update(zip(uncached, self._lengths(uncached)))
            self._memo_bytes += sum(map(len, uncached)) + _BYTES_PER_ENTRY * len(
                uncached
            )
        return [
            sum(map(self._memo.__getitem__, chunk_segments))
            for chunk_segments in segments
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        row_indices, chunks = [], []
        for i, text in enumerate(texts.to_pylist()):
            # A UTF-8 character is at most four bytes, so a chunk is at most about one batch in size.
            for chunk in chunk_text(
                text.decode(errors="replace"),
                self._boundary,
                self._batch_bytes // 4 + 1,
            ):
                row_indices.append(i)
                chunks.append(chunk)
        counts = np.zeros(len(texts), np.int64)
        for batch in slice_by_size(
            np.array([len(chunk.encode()) for chunk in chunks]), self._batch_bytes
        ):
            np.add.at(counts, row_indices[batch], self._count_batch(chunks[batch]))
        return pa.array(counts)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full `text`, using a tokenizers .json or SentencePiece .model file.

    No BOS or EOS tokens are added, and nothing is truncated or padded. Null or empty text counts as 0. Rows are
    counted independently of each other and of other columns. No rows are dropped, and empty input gives empty output.
    Raises ValueError if a probe text shows that the tokenizer's tokens cross whitespace.
    """
    path = Path(tokenizer_path)
    if path.suffix not in TOKENIZER_BACKENDS:
        raise ValueError(f"{path.name} is none of {', '.join(TOKENIZER_BACKENDS)}")
    backend, content = TOKENIZER_BACKENDS[path.suffix], path.read_bytes()
    if path.suffix == ".json" and _is_word_level(content):
        backend = _WORD_LEVEL_BACKEND
    full_count, *segment_counts = backend.open(content)(
        [_PROBE_TEXT, *backend.segments(_PROBE_TEXT)]
    )
    if full_count != sum(segment_counts):
        raise ValueError(
            f"{path.name} gives other tokens when a text is cut at white space"
        )

    content_bc = docs.sparkSession.sparkContext.broadcast(content)
    n_tokens = apply_kernel(
        lambda: _CachedTokenCounter(backend, content_bc.value, batch_bytes),
        "long",
        utf8_bytes("text"),
    )
    n_bytes = F.length(utf8_bytes("text")).cast("long")
    return with_struct_fields(
        docs, F.struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )
