"""Monotone integer sequences in Elias-Fano form, and arrays in memory-mapped files."""

from __future__ import annotations

import json
import tempfile

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem


def pack(values: np.ndarray, width: int | None = None) -> np.ndarray:
    """Integers from 0 up, each in ``width`` bits (as many as the largest needs); the width
    comes first."""
    width = int(values.max(initial=0)).bit_length() if width is None else width
    rows = np.zeros((-(-len(values) // 64), 64), np.uint64)
    rows.ravel()[: len(values)] = values
    # 64 values fill exactly ``width`` words
    made = np.zeros((len(rows), max(width, 1)), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        made[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + width > 64:
            made[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return np.concatenate([[np.uint64(width)], made.ravel(), np.zeros(2, np.uint64)])


def packed(data: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The packed values at the given places."""
    width = int(data[0])
    bit = index * width
    at, shift = (bit >> 6) + 1, (bit & 63).astype(np.uint64)
    value = data[at] >> shift | data[at + 1] << (np.uint64(63) - shift) << np.uint64(1)
    return (value & np.uint64((1 << width) - 1)).astype(np.int64)


def encode_monotone(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Elias-Fano form of a non-decreasing sequence that starts at 0 or above, as arrays
    whose names begin with ``name``.

    The high parts are unary coded in a bit vector: value ``v`` at place ``i`` sets bit
    ``(v >> low) + i``.  Low parts are packed.
    """
    low = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    places = (values >> low) + np.arange(len(values))
    high = np.zeros((int(places[-1]) // 64 + 1) * 64, bool)
    high[places] = True
    high = np.packbits(high, bitorder="little").view("<u8")
    ones = np.cumsum(np.bitwise_count(high), dtype=np.int64).astype(np.uint32)
    arrays = {f"{name}_high": high, f"{name}_ones": ones}
    return arrays | ({f"{name}_low": pack(values & ((1 << low) - 1), low)} if low else {})


def decode_monotone(arrays: dict[str, np.ndarray], name: str, index: np.ndarray) -> np.ndarray:
    """The values at the given places."""
    high, ones = arrays[f"{name}_high"], arrays[f"{name}_ones"]
    at = np.searchsorted(ones, index.astype(np.uint32), side="right")
    left = index - np.where(at > 0, ones[at - 1], 0)  # ones to skip within the word
    return _whole(arrays, name, at * 64 + _place_of_one(high[at], left.astype(np.uint64)) - index, index)


_LOWEST, _HIGHEST = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: The place of a set bit in a byte, at ``byte * 8 + set bits before it``.
_PLACES = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], np.uint8).ravel()


def _place_of_one(word: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    """The place of the set bit of each word that comes after ``skipped`` others."""
    one, two, four, byte = (np.uint64(i) for i in (1, 2, 4, 8))
    sums = word - (word >> one & np.uint64(0x5555555555555555))
    sums = (sums & np.uint64(0x3333333333333333)) + (sums >> two & np.uint64(0x3333333333333333))
    # each byte holds the set bits up to its end
    sums = (sums + (sums >> four) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _LOWEST
    passed = np.bitwise_count((skipped * _LOWEST | _HIGHEST) - sums & _HIGHEST).astype(np.uint64) * byte
    left = skipped - (sums << byte >> passed & np.uint64(255))
    return (passed + _PLACES[(word >> passed & np.uint64(255)) * byte + left]).astype(np.int64)


def decode_pairs(arrays: dict[str, np.ndarray], name: str, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values at the given places and those after them."""
    values = decode_monotone(arrays, name, index)
    low = arrays.get(f"{name}_low")
    place = (values if low is None else values >> int(low[0])) + index
    beyond = arrays[f"{name}_high"][place >> 6] >> (place & 63).astype(np.uint64) >> np.uint64(1)
    # the next set bit mostly lies in the same word
    step = np.bitwise_count(~beyond & (beyond - np.uint64(1)))
    after = _whole(arrays, name, place + step - index, index + 1)
    other = beyond == 0
    after[other] = decode_monotone(arrays, name, index[other] + 1)
    return values, after


def decode_all(arrays: dict[str, np.ndarray], name: str) -> np.ndarray:
    """The whole sequence."""
    places = np.flatnonzero(np.unpackbits(arrays[f"{name}_high"].view(np.uint8), bitorder="little"))
    index = np.arange(len(places))
    return _whole(arrays, name, places - index, index)


def _whole(arrays: dict[str, np.ndarray], name: str, high: np.ndarray, index: np.ndarray) -> np.ndarray:
    low = arrays.get(f"{name}_low")
    return high if low is None else high << int(low[0]) | packed(low, index)


def save_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to one file below ``folder`` (a path or URI); returns where each lies."""
    files, base = FileSystem.from_uri(folder)
    files.create_dir(base)
    layout, start = {}, 0
    with files.open_output_stream(f"{base}/{name}", compression=None) as out:
        for key, array in arrays.items():
            out.write(np.ascontiguousarray(array).tobytes() + bytes(-array.nbytes % 64))
            layout[key] = (start, array.dtype.str, len(array))
            start += array.nbytes + -array.nbytes % 64
    return json.dumps(layout)


def map_arrays(folder: str, name: str, layout: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped.  From a store without local paths the file is
    first copied to an unnamed temporary file, which goes with the mapping."""
    files, base = FileSystem.from_uri(folder)
    found = json.loads(layout)
    if not any(length for _, _, length in found.values()):
        return {key: np.zeros(0, kind) for key, (_, kind, _) in found.items()}
    if isinstance(files, LocalFileSystem):
        whole = np.memmap(f"{base}/{name}", np.uint8, mode="r")
    else:
        with tempfile.TemporaryFile() as copy, files.open_input_stream(f"{base}/{name}", compression=None) as file:
            while block := file.read(1 << 20):
                copy.write(block)
            copy.flush()
            whole = np.memmap(copy, np.uint8, mode="r")
    whole = np.asarray(whole)  # slices of plain arrays are made faster
    ends = {key: start + np.dtype(kind).itemsize * length for key, (start, kind, length) in found.items()}
    return {key: whole[start : ends[key]].view(kind) for key, (start, kind, _) in found.items()}
