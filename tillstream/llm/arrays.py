"""Flat numpy arrays that hold many rows of different lengths, for use inside tasks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Runs of successive rows. Without its last row, a run adds up to less than `limit`."""
    run = lengths_to_offsets(sizes)[:-1] // limit
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(cuts)]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct 64-bit hashes, a position of each, and each position's index among them."""
    # Sorting values is several times faster than `argsort`, so positions ride along in the low bits.
    # The second sort only has to mend the rare hashes that differ in those bits alone.
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)) & low_bits
    ).view(np.int64)
    ordered = hashes[order]
    mended = np.argsort(ordered, kind="stable")
    order, ordered = order[mended], ordered[mended]
    is_first = np.ones(len(hashes), dtype=bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    index = np.empty(len(hashes), dtype=np.int32)
    index[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return ordered[is_first], order[is_first], index


def encode_binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the bytes of so many successive `values` each."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    rows = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )
    return rows.cast(pa.binary())


def decode_binary_rows(
    rows: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The values and lengths that were given to `binary_rows`."""
    dtype = np.dtype(dtype)
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=rows.offset + len(rows) + 1)[
        rows.offset :
    ]
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype=dtype),
        np.diff(offsets) // dtype.itemsize,
    )


def compress_integers(values: np.ndarray) -> bytes:
    """Non-negative integers, compressed byte plane by byte plane so that small ones cost little."""
    dtype = np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    planes = values.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T
    return bytes([dtype.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def decompress_integers(packed: bytes) -> np.ndarray:
    """The integers given to `compress_integers`, in the narrowest unsigned type that holds them."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), dtype=np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).ravel().view(f"<u{packed[0]}")
