"""Train a pair of zstandard dictionaries so that one compresses toxic text better than the other.

The default trainer selects frequent substrings. Since toxic text is mostly ordinary words, two dictionaries trained
that way differ mainly by noise. This module trains them contrastively instead. The toxic dictionary contains
substrings specific to toxic text. The ordinary dictionary contains their partial matches in ordinary text, so
benign words with similar spellings compress equally well with both.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import zstandard

# Below 64 bytes, zstandard doesn't entropy-code literals, so only matches affect a window's compressed size.
WINDOW_BYTES = 60
WINDOW_STEP = 48
MIN_MATCH = 5
MAX_STEM_BYTES = 16
CONTENT_BYTES = 8000
# Thresholds for adding a stem to the toxic dictionary: odds that a text containing it is toxic, and evidence in nats.
MIN_ODDS = 2
MIN_EVIDENCE = 3.2
# A text's weight is multiplied by this factor each time one of its stems is selected.
VOTE_DECAY = 0.8

# Gap padding makes all dictionary match offsets take the same number of bits. Tail padding makes every window
# compressible; otherwise zstandard would store it uncompressed and hide small savings.
_GAP_PADDING = b"\1" * 8192
_TAIL_PADDING = b"\0" * 24
_PUNCTUATION_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def normalise(text: bytes) -> bytes:
    """Lowercase the text, replace ASCII punctuation with spaces, collapse whitespace and pad each end with a space."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACES)
        .split()
    )
    return b" ".join([b"", *words, b""])


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=MIN_MATCH,
        window_log=14,
        hash_log=15,
        chain_log=14,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        b"\n" * 8 + content + _GAP_PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


@dataclass(frozen=True)
class DictionaryPair:
    """Raw contents of the toxic and ordinary dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gauge(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that computes the bytes saved by the toxic dictionary per window of a normalised text."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)

        def compute_savings(text: bytes) -> np.ndarray:
            starts = range(
                0, max(len(text) - WINDOW_BYTES + WINDOW_STEP, 1), WINDOW_STEP
            )
            windows = (
                text[start : start + WINDOW_BYTES] + _TAIL_PADDING for start in starts
            )
            return np.fromiter(
                (
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ),
                np.int8,
            )

        return compute_savings


def _stems(text: bytes) -> set[bytes]:
    """Return the prefixes of each space-padded word, from `MIN_MATCH` to `MAX_STEM_BYTES` bytes long."""
    padded_words = [b" %b " % word for word in set(text.split())]
    return {
        word[:end]
        for word in padded_words
        for end in range(MIN_MATCH, min(len(word), MAX_STEM_BYTES) + 1)
    }


def _shared_substrings(stem: bytes, ordinary_words: bytes) -> Iterator[bytes]:
    """Yield the maximal proper substrings of `stem` that occur in `ordinary_words`."""
    end = 0
    for start in range(len(stem)):
        longest_match = None
        end = max(end, start + MIN_MATCH - 2)
        while (
            end < len(stem) - (start == 0) and stem[start : end + 1] in ordinary_words
        ):
            end += 1
            longest_match = stem[start:end]
        if longest_match:
            yield longest_match


def _build_dictionary_content(substrings: Iterable[bytes]) -> bytes:
    return b"\n".join(dict.fromkeys(substrings))


class DictionaryTrainer:
    """Train dictionary pairs on any subset of labelled, normalised texts, reusing one inverted index of stems."""

    def __init__(self, texts: Sequence[bytes], toxic: np.ndarray):
        self._texts, self._toxic = texts, toxic
        counts = Counter(
            chain.from_iterable(
                _stems(text) for text, label in zip(texts, toxic) if label
            )
        )
        self._stems = sorted(stem for stem, count in counts.items() if count > 1)
        stem_to_id = {stem: stem_id for stem_id, stem in enumerate(self._stems)}
        ids_by_text = [
            np.array(
                [stem_to_id[stem] for stem in _stems(text) if stem in stem_to_id],
                np.int32,
            )
            for text in texts
        ]
        stem_ids = np.concatenate([np.empty(0, np.int32), *ids_by_text])
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(ids) for ids in ids_by_text]
        )
        self._holders = text_ids[stem_ids.argsort()]
        self._bounds = np.append(
            0, np.bincount(stem_ids, minlength=len(self._stems)).cumsum()
        )

    def _holders_among(self, text_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            text_mask[self._holders], self._bounds[:-1], dtype=np.int32
        )

    def _telling_stems(
        self, toxic: np.ndarray, ordinary: np.ndarray
    ) -> Iterator[bytes]:
        """Greedily select discriminative stems that cover the toxic texts, yielding the highest score first.

        A stem's score is the remaining weight of the toxic texts containing it, minus its count of ordinary texts.
        """
        if not (self._stems and toxic.any() and ordinary.any()):
            return
        min_score = MIN_EVIDENCE / np.log1p(ordinary.sum() / toxic.sum())
        toxic_counts = self._holders_among(toxic)
        ordinary_counts = self._holders_among(ordinary)
        (eligible,) = (
            (toxic_counts > 1) & (toxic_counts >= MIN_ODDS * ordinary_counts)
        ).nonzero()
        heap = sorted(
            (float(ordinary_counts[n] - toxic_counts[n]), -len(self._stems[n]), n)
            for n in eligible.tolist()
        )
        weights, selected = toxic.astype(float), ()
        while heap:
            neg_score, neg_length, stem_id = heapq.heappop(heap)
            text_ids = self._holders[self._bounds[stem_id] : self._bounds[stem_id + 1]]
            score = round(weights[text_ids].sum() - ordinary_counts[stem_id], 9)
            if score < min_score or self._stems[stem_id].startswith(selected):
                continue
            if score < -neg_score:
                heapq.heappush(heap, (-score, neg_length, stem_id))
            else:
                weights[text_ids] *= VOTE_DECAY
                selected += (self._stems[stem_id],)
                yield self._stems[stem_id]

    def train(self, train_mask: np.ndarray) -> DictionaryPair:
        """Train a pair on the texts selected by `train_mask`, adding stems until either dictionary is full."""
        toxic = train_mask & self._toxic
        ordinary = train_mask & ~self._toxic
        vocabulary = set(
            chain.from_iterable(
                text.split()
                for text, included in zip(self._texts, ordinary)
                if included
            )
        )
        ordinary_words = b" ".join([b"", *vocabulary, b""])
        pair = DictionaryPair(b"", b"")
        stems = []
        partial_matches = []
        for stem in self._telling_stems(toxic, ordinary):
            stems.append(stem)
            partial_matches += _shared_substrings(stem, ordinary_words)
            candidate = DictionaryPair(
                _build_dictionary_content(stems),
                _build_dictionary_content(partial_matches),
            )
            if max(len(candidate.toxic), len(candidate.ordinary)) > CONTENT_BYTES:
                break
            pair = candidate
        return pair
