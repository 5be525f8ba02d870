"""Sets of hashed word shingles, computed for Arrow batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from clinisort.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(width: int, share: float = 1.0) -> Column:
    """Summarise the distinct ``width``-word shingles of ``text``: 128-bit ``digest``, ``n_shingles`` and ``shingles``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words yields one shingle,
    and a null or blank text yields none. ``shingles`` holds the 64-bit hashes within a fixed fraction (``share``) of
    the hash space; the digest and the count always cover the full set.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.StructArray:
        hashes, offsets = _deduplicate_hashes(
            *_hash_shingles(*_hash_words(texts), width)
        )
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        is_sampled = (hashes >> np.uint64(32)) < share * 2**32
        shingles = to_list_array(
            hashes[is_sampled].view(np.int64), lengths_to_offsets(is_sampled)[offsets]
        )
        return pa.StructArray.from_arrays(
            [digests, np.diff(offsets), shingles], ["digest", "n_shingles", "shingles"]
        )

    return apply_text_udf(
        compute_shingle_sets, "digest binary, n_shingles long, shingles array<long>"
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()[is_word]], np.diff(
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    )


def _hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Texts are zero-padded so that a short one still yields a shingle."""
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hashes[concat_ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


def _deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
