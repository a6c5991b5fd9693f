"""NumPy helpers for processing batches of text within a Spark task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``max_bytes`` each to bound task memory. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    bounds = [
        *run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype=dtype or values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment delimited by ``offsets`` as binary, which Spark transfers much faster than arrays."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_binary_array(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_binary_array`` into flattened values and segment offsets."""
    segments = packed.to_pylist()
    values = np.frombuffer(b"".join(segments), dtype)
    return (
        values,
        sizes_to_offsets(np.fromiter(map(len, segments), np.int64, len(segments)))
        // values.itemsize,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8 bytes, treating nulls as empty strings."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def byte_windows(data: bytes) -> np.ndarray:
    """Return the sliding 8-byte window at each position as a little-endian integer, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the offsets delimiting each text's hashes."""
    encoded_texts = encode_utf8(texts)
    data = b" ".join(encoded_texts).lower()
    byte_values = np.frombuffer(data, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]

    # Hash each word in 8-byte blocks, salting each block with the number of bytes remaining.
    block_counts = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).astype(np.uint64)
    blocks = byte_windows(data)[block_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = run_sums(
        splitmix64(splitmix64(blocks) + remaining_bytes * _GOLDEN_RATIO),
        sizes_to_offsets(block_counts),
    )
    text_starts = sizes_to_offsets(
        np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts)) + 1
    )
    return hashes, np.searchsorted(starts, text_starts)
