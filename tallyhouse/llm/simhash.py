"""Near-duplicate detection with SimHash: texts are linked when their fingerprints are within a small Hamming distance.

Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import apply_kernel
from tallyhouse.llm.pigeonring import BITS, find_hamming_components
from tallyhouse.llm.rows import DOCUMENT_KEY, pack_documents, unpack
from tallyhouse.llm.words import utf8_bytes
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a bigint: the bits set in more than half of the XXH64 hashes of the word shingles.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; one with no words gives 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text_bytes, shingle_words) for text_bytes in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_kernel(lambda: kernel, "long", utf8_bytes(text))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `fingerprint`, its key and id as `member`, and its component's smallest member as `leader`."""
    fingerprinted = pack_documents(docs, fingerprint=fingerprint("text", shingle_words))
    members = materialize(
        fingerprinted.select(
            "fingerprint", F.struct(*DOCUMENT_KEY, "row.doc_id").alias("member")
        )
    )
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )

    components = lookup(
        distinct, find_hamming_components(distinct, max_distance), ["fingerprint"]
    )
    components = materialize(
        components.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = materialize(
        components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    mapping = materialize(
        lookup(components, representatives, ["component"], "inner").select(
            "fingerprint", "leader"
        )
    )
    release(distinct, components, representatives)
    return lookup(members, mapping, ["fingerprint"], "inner")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved.
    Sharing an id does not link rows. Null ids sort last, so `component_id` is null only if every id in the component
    is null. Other columns are ignored, and empty input produces no rows.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "member.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicates` component, with all its columns.

    Ties on id are broken by text hash; rows with the same id and text are interchangeable.
    """
    members = _with_representatives(docs, shingle_words, max_distance)
    representatives = members.filter(F.col("member") == F.col("leader")).select(
        "leader.*"
    )
    return unpack(
        pack_documents(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(representatives, list(DOCUMENT_KEY), "semi")
    )
