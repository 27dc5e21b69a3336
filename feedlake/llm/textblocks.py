"""Words and lines of Arrow text columns, found and hashed with numpy.

A :class:`TextBlock` holds the UTF-8 bytes of some texts back to back.  Words
(``[^\\x20\\x09-\\x0D]+``) and lines (split at ``\\n``) are spans of those bytes, and
any span hashes to 64 bits in constant time: a running sum of
``code[byte] * R**position`` gives every span's value by one subtraction, and a
multiplication with the inverse of ``R**start`` makes it independent of where the
span stands.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are read in blocks of about this many bytes, so that the arrays made
#: for a block (8 bytes per text byte) stay small; one longer text is one block.
BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that begin a code point (all but UTF-8 continuation bytes).
LEADING = (np.arange(256) & 0xC0) != 0x80

_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


class SpanHasher:
    """64-bit hashes of byte spans; hashers with different seeds are independent."""

    def __init__(self, seed: int = 0, fold_case: bool = False):
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed + 1)) | np.uint64(1 << 63)
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.base = int(mix(np.array([seed + 77], dtype=np.uint64))[0]) | 5
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _reserve(self, n: int) -> None:
        if len(self._powers) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("_powers", self.base), ("_inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base & _MASK, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``data[start:end]`` for each pair."""
        self._reserve(len(data) + 1)
        running = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self._powers[: len(data)], out=running[1:])
        return mix((running[ends] - running[starts]) * self._inverses[starts])


class TextBlock:
    """Some texts' UTF-8 bytes (``data``) and where each begins (``offsets``, one more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.n_texts = len(offsets) - 1

    def _edges(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of true bytes; a run never crosses into the next text."""
        before = np.zeros(len(inside) + 1, dtype=bool)
        before[1:] = inside
        before[self.offsets] = False
        after = np.zeros(len(inside) + 1, dtype=bool)
        after[:-1] = inside
        after[self.offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return starts, ends

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every word."""
        starts, ends = self._edges(~SPACE[self.data])
        return starts, ends, self.text_of(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every line; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        text = np.concatenate([np.arange(self.n_texts), self.text_of(breaks)])
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        order = np.lexsort((starts, text))
        end_order = np.lexsort((ends, np.concatenate([self.text_of(breaks), np.arange(self.n_texts)])))
        return starts[order], ends[end_order], text[order]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many of ``flags`` (one per byte) are true within each span."""
        running = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=running[1:])
        return running[ends] - running[starts]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a text column into blocks of whole texts; yields each block's first row. NULL reads as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, rows)
        yield first, TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_windows(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and first word's number of every run of ``size`` words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0], texts[:0], np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : n + k]
    first = np.flatnonzero(texts[:n] == texts[size - 1 :])
    return mix(total[first]), texts[first], first
