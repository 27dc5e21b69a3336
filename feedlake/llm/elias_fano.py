"""Sorted keys in Elias-Fano form, in files that are memory-mapped.

``n`` keys below ``u`` take about ``2 + log2(u / n)`` bits each: the low bits lie packed side by side,
the high bits are a bit row with one zero per possible high part and one set bit per key in
front of it.  A lookup finds the keys with its high part from counts of zeros and then halves their range by
low parts, so a frequent context with very many successors costs little more than a rare one.

A :class:`Level` is a row of such files, each for a range of keys, with columns of values.  Lookups
take and return whole arrays.
"""

from __future__ import annotations

import json
import shutil
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow.fs as pafs


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path within it that a URI or absolute path names."""
    return pafs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays one after the other, 8-byte aligned, behind a JSON header."""
    fs, name = filesystem(path)
    head, at = {}, 0
    for key, array in arrays.items():
        head[key] = [array.dtype.str, at, len(array)]
        at += -(-array.nbytes // 8) * 8
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    with fs.open_output_stream(name) as out:
        out.write(np.array([len(text)], dtype="<i8").tobytes() + text)
        for array in arrays.values():
            out.write(array.tobytes() + b"\0" * (-array.nbytes % 8))


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Memory-map a file of :func:`write_arrays`; one on a remote store is copied to a temporary file first."""
    fs, name = filesystem(path)
    if isinstance(fs, pafs.LocalFileSystem):
        data = np.asarray(np.memmap(name, dtype=np.uint8, mode="r"))  # slices of plain arrays are made faster
    else:
        with tempfile.TemporaryFile() as copy, fs.open_input_stream(name) as source:
            shutil.copyfileobj(source, copy)
            copy.flush()
            data = np.asarray(np.memmap(copy, dtype=np.uint8, mode="r"))
    size = int(data[:8].view("<i8")[0])
    head = json.loads(data[8 : 8 + size].tobytes())
    body = data[8 + size :]
    return {key: body[at : at + n * np.dtype(kind).itemsize].view(kind) for key, (kind, at, n) in head.items()}


def encode_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Elias-Fano arrays of ascending, distinct unsigned keys."""
    keys = keys.astype(np.uint64)
    first = keys[0] if len(keys) else np.uint64(0)
    keys = keys - first
    span = int(keys[-1]) + 1 if len(keys) else 1
    width = max(0, (span // max(len(keys), 1)).bit_length() - 1)
    low = keys & np.uint64((1 << width) - 1)
    bit = np.arange(len(keys)) * width
    packed = np.zeros(len(keys) * width // 64 + 2, dtype=np.uint64)
    shift = (bit & 63).astype(np.uint64)
    np.bitwise_or.at(packed, bit >> 6, low << shift)
    over = np.flatnonzero((bit & 63) + width > 64)
    np.bitwise_or.at(packed, (bit[over] >> 6) + 1, low[over] >> (np.uint64(64) - shift[over]))
    high = (keys >> np.uint64(width)).astype(np.int64)
    n_high = int(high[-1]) + 2 if len(high) else 1
    ones = high + np.arange(len(keys))
    row = np.zeros(-(-(len(keys) + n_high) // 64) * 64, dtype=np.uint8)
    row[ones] = 1
    row = np.packbits(row, bitorder="little").view("<u8")
    zeros = np.cumsum(np.append(0, 64 - np.bitwise_count(row[:-1]).astype(np.int64)))
    return {
        "shape": np.array([int(first), width, n_high, len(keys)], dtype="<u8"),
        "low": packed,
        "high": row,
        "zeros": zeros.astype("<u4" if n_high < 1 << 32 else "<u8"),
    }


def _ones(word: np.ndarray) -> np.ndarray:
    """How many set bits each 64-bit word begins with."""
    return np.bitwise_count(word & ~(word + np.uint64(1))).astype(np.int64)


def _zero_at(ef: dict[str, np.ndarray], k: np.ndarray) -> np.ndarray:
    """Where the zero number ``k`` of the bit row stands."""
    zeros = ef["zeros"]
    word = np.searchsorted(zeros, k.astype(zeros.dtype), side="right") - 1  # another type would copy all counts
    k, rest = (k - zeros[word]).astype(np.uint8), ~ef["high"][word]
    at = word << 6
    for half in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(rest & np.uint64((1 << half) - 1))
        beyond = k >= count
        k -= count * beyond
        passed = beyond * np.uint8(half)
        rest >>= passed
        at += passed
    return at


def _run_at(ef: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """How many set bits stand in a row from each place of the bit row on; -1 if they reach the end of its 64-bit word."""
    run = _ones(ef["high"][at >> 6] >> (at & 63).astype(np.uint64))
    return np.where(run + (at & 63) < 64, run, -1)


def _low_part(ef: dict[str, np.ndarray], index: np.ndarray, width: int) -> np.ndarray:
    """The low bits of the keys number ``index``."""
    bit = index * width
    shift = (bit & 63).astype(np.uint64)
    value = ef["low"][bit >> 6] >> shift
    over = np.flatnonzero(shift > np.uint64(64 - width))
    value[over] |= ef["low"][(bit[over] >> 6) + 1] << (np.uint64(64) - shift[over])
    return value & np.uint64((1 << width) - 1)


def find_keys(ef: dict[str, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, how many stored ones are smaller, and whether it is stored."""
    first, width, n_high, n = (int(x) for x in ef["shape"])
    keys = keys.astype(np.uint64)
    below = keys < np.uint64(first)
    keys = np.where(below, np.uint64(0), keys - np.uint64(first))
    high = (keys >> np.uint64(width)).astype(np.int64)
    above = high >= n_high - 1
    high[above] = 0
    low = keys & np.uint64((1 << width) - 1)
    # the keys with this high part stand between the zeros number ``high - 1`` and ``high``
    start = np.zeros(len(keys), dtype=np.int64)
    later = np.flatnonzero(high)
    start[later] = _zero_at(ef, high[later] - 1) + 1
    index, run = start - high, _run_at(ef, start)
    end = index + run
    long = np.flatnonzero(run < 0)
    end[long] = _zero_at(ef, high[long]) - high[long]
    stop = end.copy()
    going = np.flatnonzero(~above & ~below & (index < stop))
    while len(going):
        middle = (index[going] + stop[going]) >> 1
        less = _low_part(ef, middle, width) < low[going]
        index[going[less]] = middle[less] + 1
        stop[going[~less]] = middle[~less]
        going = going[index[going] < stop[going]]
    found = np.zeros(len(keys), dtype=bool)
    at = np.flatnonzero(~above & ~below & (index < end))
    found[at] = _low_part(ef, index[at], width) == low[at]
    return np.where(above, n, np.where(below, 0, index)), found


class Level:
    """Files of keys and values, in key order.  ``parts`` lists each file's first key, number of keys and path."""

    def __init__(self, parts: list[tuple[int, int, str]]):
        parts = sorted(parts)
        self.first = np.array([p[0] for p in parts], dtype=np.uint64)
        self.base = np.cumsum([0, *(p[1] for p in parts)])
        self.files = [map_arrays(p[2]) for p in parts]

    def __len__(self) -> int:
        return int(self.base[-1])

    def _by_file(self, which: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(which.astype(np.min_scalar_type(len(self.files))), kind="stable")  # small integers sort fastest
        files, starts = np.unique(which[order], return_index=True)
        yield from zip(files.tolist(), np.split(order, starts[1:]))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each key over all files, and whether it is stored."""
        keys, back = np.unique(keys, return_inverse=True)  # a text repeats many keys, and neighbours lie close in memory
        index, found = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        if self.files:
            for k, rows in self._by_file(np.maximum(np.searchsorted(self.first, keys.astype(np.uint64), side="right") - 1, 0)):
                at, found[rows] = find_keys(self.files[k], keys[rows])
                index[rows] = at + self.base[k]
        return index[back], found[back]

    def value(self, name: str, index: np.ndarray) -> np.ndarray:
        """A value column at some ranks."""
        return self._value(name, index, self.base)

    def value_of(self, name: str, key: np.ndarray) -> np.ndarray:
        """A value column at some keys, of files that hold a value for every key from their first to their last."""
        return self._value(name, key, self.first.astype(np.int64))

    def _value(self, name: str, place: np.ndarray, begins: np.ndarray) -> np.ndarray:
        out = np.zeros(len(place), dtype=np.result_type(*(f[name] for f in self.files)) if self.files else np.int64)
        for k, rows in self._by_file(np.searchsorted(begins, place, side="right") - 1):
            out[rows] = self.files[k][name][place[rows] - begins[k]]
        return out
