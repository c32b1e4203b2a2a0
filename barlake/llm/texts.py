"""Vectorized Arrow and NumPy helpers for processing batches of text within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters that separate words.
WHITE_SPACE = " \t\n\v\f\r"

SLICE_BYTES = 1 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of at most ``max_bytes`` of ``text`` plus one more row.

    Python workers are reused across tasks, so unused memory is released at the end.
    """
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        slice_starts = np.flatnonzero(run_starts(starts // max_bytes))
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_memory_release(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Wrap an ``applyInArrow`` function so the worker releases unused memory after the task.

    The function cannot tell which group is the last, but it is garbage-collected with its task,
    so the release runs in a finalizer.
    """
    wrapper = _MemoryReleasingCallable(func)
    return lambda group: wrapper.function(group, *args)


class _MemoryReleasingCallable:
    def __init__(self, func: Callable[..., pa.Table]):
        self.function = func

    def __del__(self):
        release_memory()


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated bytes and per-text offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows hold the bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def word_hashes(texts: pa.Array, byte_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, plus per-text offsets into the hashes.

    A word is a run of bytes of the same class. ``byte_classes`` maps each of the 256 byte values
    to its class, with 0 for separators.
    """
    data, offsets = to_utf8_buffer(texts)
    classes = np.frombuffer(data.translate(byte_classes) + b"\0", np.uint8)
    is_boundary = run_starts(classes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(classes[boundaries] != 0)
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    return _span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks, mixing each chunk with its distance from the span's end."""
    chunk_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    span_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    positions = (starts - 8 * chunk_offsets[:-1])[span_ids] + 8 * np.arange(
        len(span_ids)
    )
    remaining = ends[span_ids] - positions
    chunks = chunk_view[positions] << (8 * np.maximum(8 - remaining, 0)).astype(
        np.uint64
    )
    prefix_sums = np.zeros(len(span_ids) + 1, np.uint64)
    np.cumsum(splitmix64(chunks ^ splitmix64(remaining)), out=prefix_sums[1:])
    return np.diff(prefix_sums[chunk_offsets])
