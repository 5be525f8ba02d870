"""Helpers for processing Arrow batches of text with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clinisort.llm.documents import text_or_empty

# Bytes of text processed per slice. Arrays with one number per byte use many times this much memory.
SLICE_BYTES = 2 * 2**20


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF.

    ``func`` receives slices of whole texts, with nulls replaced by "", and must return one result per text.
    """

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in slice_texts(texts, slice_bytes)]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return apply_in_slices.asNondeterministic()(F.make_valid_utf8(text_or_empty()))


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's first row, is at most ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (slice(start, end) for start, end in pairwise([0, *boundaries, len(sizes)]))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    return (
        texts[row_slice]
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), limit)
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their start offsets, followed by the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets, which must cover all values. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
