"""NumPy views of Arrow columns, for the work inside a task.

Values of varying length are held as one flat array and ``offsets``: value ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BLOCK_ROWS = 2048

# Odd multipliers that spread bits well, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Entry n keeps the first n bytes of a little-endian 64-bit number.
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_block_slices(values: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Cut a column into slices of about ``block_bytes``. A longer value gets a slice of its own."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        stop = min(max(fitting, start + 1), start + MAX_BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The content of a string or binary column as numbers, and its offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, bounds, content = values.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary column that :func:`flatten` would take apart into these arrays."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An array column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """A struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of values with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of the value that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(flat: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each value's elements, which is 0 for an empty one."""
    filled = np.diff(offsets) > 0
    totals = np.zeros((len(filled), *flat.shape[1:]), dtype)
    totals[filled] = np.add.reduceat(flat, offsets[:-1][filled], dtype=dtype)
    return totals


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before in one of the columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Whether each UTF-8 byte is the first of its character."""
    return data & 0xC0 != 0x80


def read_8_byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on as one number, padded with zeros past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    mixed = values.astype(np.uint64)
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable sorting order of 64-bit hashes.

    Sorting values is several times faster than sorting indices, so each index rides in the low
    bits of its hash. The rare hashes that differ only there are put right afterwards.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low).view(np.int64)
    nearly = hashes[order]
    return (
        order[np.argsort(nearly, kind="stable")]
        if (nearly[1:] < nearly[:-1]).any()
        else order
    )


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str], min_rows: int = 1
) -> Iterator[pa.Table]:
    """Regroup a sorted partition into tables that never part rows with equal integer ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= min_rows:
            table = pa.Table.from_batches(held)
            last = find_run_offsets(*[table[key].to_numpy() for key in keys])[-2]
            held = table.slice(last).to_batches()
            if last:
                yield table.slice(0, last)
    if held:
        yield pa.Table.from_batches(held)
