"""Encoding texts with a byte-level BPE tokenizer, repeated parts once.

The split pattern of a byte-level BPE (letters, digits or other signs in a row, each with at
most one space before it) always cuts at certain places: before a single space or
around a single line break that stands between other characters, and between a letter
and a sign after it.  A text's ids are therefore those of the parts between such places,
in a row.  Parts are found and matched with numpy, and each distinct part of a block is
encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from feedlake.llm.textblocks import SPACE, SpanHasher, TextBlock, text_blocks

#: Parts kept in a worker's cache, at some 30 bytes each; it starts afresh when full.
CACHE_ENTRIES = 800_000
_LONGEST_CACHED = 64

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57))
#: White space beyond ASCII, in UTF-8 (or what it begins with); where it occurs, only ASCII neighbours count.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80|\xe2\x81\x9f|\xe3\x80\x80")


class CachedEncoder:
    """A tokenizer file with a cache of encoded parts.

    A special token's string inside a text (``<|endoftext|>``) becomes that token, as the
    tokenizers library does by default; with ``plain_specials`` it is ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if not (plain_specials and t.special)]
        self.whole = re.compile(b"|".join(re.escape(t.encode()) for t in whole)) if whole else None
        self._start_cache(self.tokenizer.get_vocab_size())

    def _start_cache(self, vocab_size: int) -> None:
        self.vocab_size = vocab_size
        self.hash = SpanHasher(5)
        self._forget()

    def _forget(self) -> None:
        """Empty the cache: ascending part hashes, and where in ``ids`` the ids of each stand."""
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at, self.sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype="<u4")

    @staticmethod
    def part_starts(block: TextBlock) -> np.ndarray:
        """Byte positions at which the tokenizer is sure to begin a new piece."""
        data = block.data
        solid = ~SPACE[data]
        if _WIDE_SPACE.search(data.tobytes()):
            solid &= data < 128
        start = np.zeros(len(data) + 1, dtype=bool)
        alone = solid[:-2] & solid[2:]
        start[1:-2] |= alone & (data[1:-1] == 32)
        line_break = alone & (data[1:-1] == 10)
        start[1:-2] |= line_break
        start[2:-1] |= line_break
        sign = _SIGN[data]
        start[1:-1] |= _LETTER[data[:-1]] & sign[1:]
        latin = (data[:-2] == 0xC3) & (data[1:-1] >= 0x80) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
        start[2:-1] |= latin & sign[2:]
        start[block.offsets] = True
        return np.flatnonzero(start[:-1])

    def _keep_whole(self, block: TextBlock, starts: np.ndarray) -> np.ndarray:
        """Without the part starts inside texts that hold an added token, which no cut may split."""
        found = [m.start() for m in self.whole.finditer(block.data.tobytes())] if self.whole else []
        if not found:
            return starts
        held = np.isin(block.text_of(starts), block.text_of(np.array(found)))
        return starts[~held | np.isin(starts, block.offsets)]

    def _encode_parts(self, parts: list[str]) -> Iterator[list[int]]:
        return (got.ids for got in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False))

    def _remember(self, keys: np.ndarray, place: np.ndarray, sizes: np.ndarray, ids: np.ndarray, short: np.ndarray) -> None:
        """Add the short ones of some new parts to the cache; ``place`` is where their keys belong."""
        ids, sizes = ids[np.repeat(short, sizes)], sizes[short]
        self.at = np.insert(self.at, place[short], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place[short], sizes)
        self.keys = np.insert(self.keys, place[short], keys[short])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, block: TextBlock) -> list[np.ndarray]:
        """The ids of each text."""
        if not len(block.data):
            return [np.zeros(0, dtype="<u4")] * block.n_texts
        starts = self._keep_whole(block, self.part_starts(block))
        ends = np.append(starts[1:], len(block.data))
        keys, first, which = np.unique(self.hash(block.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > CACHE_ENTRIES:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[place] == keys
        known &= place < len(self.keys)
        new = np.flatnonzero(~known)
        raw = block.data.tobytes()
        got = list(self._encode_parts([raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]))
        new_sizes = np.fromiter(map(len, got), dtype=np.int32, count=len(got))
        new_ids = np.fromiter(chain.from_iterable(got), dtype="<u4", count=int(new_sizes.sum()))
        sizes, at = np.zeros(len(keys), dtype=np.int32), np.zeros(len(keys), dtype=np.int64)
        sizes[known], at[known] = self.sizes[place[known]], self.at[place[known]]
        sizes[new], at[new] = new_sizes, len(self.ids) + np.cumsum(new_sizes) - new_sizes
        ids = np.concatenate([self.ids, new_ids])
        self._remember(keys[new], place[new], new_sizes, new_ids, (ends - starts)[first[new]] <= _LONGEST_CACHED)
        counts = sizes[which]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        out = ids[np.repeat(at[which] - bounds[:-1], counts) + np.arange(bounds[-1])]
        cuts = bounds[np.searchsorted(starts, block.offsets)]
        return [out[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode_column(self, texts: pa.Array):
        """Row number and ids of each text of an Arrow column, a block at a time."""
        for first, block in text_blocks(texts):
            yield from enumerate(self.encode(block), first)


_encoders: dict[tuple[str, bool], CachedEncoder] = {}


def encoder(path: str, plain_specials: bool = False) -> CachedEncoder:
    """This process's encoder for a tokenizer file; its cache lasts from task to task."""
    key = path, plain_specials
    if key not in _encoders:
        _encoders[key] = CachedEncoder(path, plain_specials)
    return _encoders[key]
