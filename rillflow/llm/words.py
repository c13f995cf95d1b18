"""Vectorised word and word-window hashes over the byte buffers of Arrow string columns.

A word's hash is a polynomial over random byte values, computed for a whole batch at once, so no
Python object is made per word. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b" \t\n\v\f\r"
CHUNK = 1 << 20
_RANDOM = np.random.Generator(np.random.PCG64(20250303))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WINDOW_FACTORS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def split_on_space() -> np.ndarray:
    """Byte values for words between white space, with A-Z and a-z told apart."""
    table = _BYTE_VALUES.copy()
    table[list(SPACE)] = 0
    return table


def split_on_space_folded() -> np.ndarray:
    """The same, with A-Z taken as a-z."""
    table = split_on_space()
    table[65:91] = table[97:123]
    return table


def alphanumeric_folded() -> np.ndarray:
    """Byte values for words of ASCII letters, digits and any non-ASCII character, A-Z taken as a-z."""
    table = _BYTE_VALUES.copy()
    table[:48] = table[58:65] = table[91:97] = table[123:128] = 0
    table[65:91] = table[97:123]
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size not in _powers:
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for factor in (_BASE, inverse):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[size] = tuple(tables)
    return _powers[size]


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets into them; a null row has no bytes."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and for each row the index of its first word (plus the end)."""
    in_word = table[raw] != 0
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    breaks = offsets[:-1]
    breaks = breaks[breaks < len(raw)]
    first[breaks] = in_word[breaks]  # a row's first byte never continues the row before it
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):  # whole words only, at most CHUNK bytes at a time unless one word is longer
        at = int(starts[done])
        end = int(np.searchsorted(starts, at + CHUNK))
        end = max(end - 1, done + 1) if end < len(starts) else end
        stop = int(starts[end]) if end < len(starts) else len(raw)
        size = CHUNK
        while size < stop - at:
            size *= 2
        powers, inverses = _power_tables(size)
        values = table[raw[at:stop]] * powers[:stop - at]
        local = starts[done:end] - at
        hashes[done:end] = np.add.reduceat(values, local) * inverses[local]
        done = end
    return mix(hashes), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; windows may cross rows, which the caller leaves out."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total += words[k:k + count] * _WINDOW_FACTORS[k]
    return mix(total)


def word_lists(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about ``CHUNK`` bytes, so that a very long text isn't split
    all at once. ``table`` stands for each byte; white space in it separates words."""
    text, at = text.translate(table), 0
    while at < len(text):
        end = text.find(b" ", at + CHUNK)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def free_memory() -> None:
    """Gives unused memory back to the system. A Python worker stays for later tasks, and would keep its largest task's
    memory beside that of Spark's own process."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # what numpy has freed; only glibc has this
        if trim is not None:
            trim(0)


def row_slices(batches: Iterator[pa.RecordBatch], text: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` bytes of text (or list entries), so memory per
    step stays small; a longer text is a slice of its own."""
    for batch in batches:
        column = batch.column(text)
        lengths = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
        lengths = lengths.fill_null(0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths) - lengths) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    free_memory()
