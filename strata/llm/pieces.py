"""Cut texts into the pieces that byte-pair encoding merges on its own, and remember each piece's ids.

Both public vocabularies first split a text by letters, numbers, other signs and white space.
The split is done here for megabytes of text at once, so that the slow merging has to run only
once for each distinct piece that a worker meets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from strata.llm.arrow import text_buffers
from strata.llm.words import hash_spans

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    """The class of every code point, as the tokenizers library sees it; planes from the fifth on hold no letters or numbers."""
    table = np.full(0x110000, OTHER, np.uint8)
    codes = np.array([c for c in range(0x40000) if not 0xD800 <= c < 0xE000])
    text = "".join(map(chr, codes))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for _, (start, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            table[codes[start:end]] = kind
    table[WHITE_SPACE] = SPACE
    return table


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each UTF-8 byte belongs to."""
    table = _classes()
    found = table[:256][data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        lead = data[at].astype(np.int64)
        more = 1 + (lead >= 0xE0) + (lead >= 0xF0)
        code = lead & (0x3F >> more)
        for k in (1, 2, 3):
            has = more >= k
            code[has] = code[has] << 6 | (data[at[has] + k] & 0x3F)
        kind = table[code]
        found[at] = kind
        for k in (1, 2, 3):
            found[at[more >= k] + k] = kind[more >= k]
    return found


def _edges(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> np.ndarray:
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    return edge


def _split_contractions(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, edge: np.ndarray) -> None:
    """An apostrophe that opens a piece takes s, t, m, d, re, ve or ll with it."""
    at = np.flatnonzero((data == 0x27) & edge[:-1])
    if not len(at):
        return
    last = offsets[np.searchsorted(offsets, at, "right")]  # the end of each one's text
    padded = np.append(data, [0, 0]).astype(np.int64)
    one, two = np.where(at + 1 < last, padded[at + 1], 0), np.where(at + 2 < last, padded[at + 2], 0)
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1,
                      np.where(np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]), 2, 0))
    at, length = at[length > 0], length[length > 0]
    edge[at + 1] = False
    edge[at + 1 + length] = True


def split_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of the byte-level vocabulary, in which a space belongs to the piece after it.

    Returns the bytes, where each piece starts, and the first piece of each text (one more than texts).
    """
    data, offsets = text_buffers(texts)
    kind = byte_classes(data)
    edge = _edges(data, offsets, kind)
    inner = edge.copy()
    inner[offsets] = False
    after = np.flatnonzero(inner[:-1] & (kind != SPACE))
    after = after[kind[after - 1] == SPACE]  # pieces with white space before them
    joined = data[after - 1] == 0x20
    edge[after[joined]] = False
    edge[after[joined] - 1] = True
    back = after[~joined] - 1  # other white space stands alone before a piece
    while len(move := np.flatnonzero((data[back] & 0xC0) == 0x80)):
        back[move] -= 1
    edge[back] = True
    _split_contractions(data, offsets, kind, edge)
    starts = np.flatnonzero(edge[:-1])
    return data, starts, np.searchsorted(starts, offsets)


def split_without_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of the lower-case word vocabulary: white space is dropped, each number character is a piece.

    Returns the bytes, where each piece starts and ends, and the first piece of each text.
    """
    data, offsets = text_buffers(texts)
    kind = byte_classes(data)
    edge = _edges(data, offsets, kind)
    edge[:-1] |= (kind == NUMBER) & ((data & 0xC0) != 0x80)
    _split_contractions(data, offsets, kind, edge)
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    keep = kind[starts] != SPACE if len(starts) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    return data, starts, ends, np.searchsorted(starts, offsets)


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    if ends is None:
        return hash_spans(data, starts)
    # gaps between pieces get hashes of their own, which are left out
    edge = np.zeros(len(data) + 1, np.int8)
    edge[ends] = 1
    edge[starts] = 2
    bounds = np.flatnonzero(edge[:-1])
    return hash_spans(data, bounds)[edge[bounds] == 2]


class PieceIds:
    """Ids of the pieces met so far, by the piece's hash; starts afresh beyond `limit` pieces."""

    def __init__(self, limit: int = 4_000_000):
        self.limit = limit
        self._clear(1 << 16)

    def _clear(self, slots: int) -> None:
        self.keys, self.at = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self.starts, self.ids, self.pieces = np.zeros(1 << 12, np.int64), np.zeros(1 << 14, np.int32), 0

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        slot = hashed & mask
        seen = self.keys[slot]
        found = np.where(seen == hashed, self.at[slot], -1)
        left = np.flatnonzero((seen != hashed) & (seen != 0))
        while len(left):
            slot[left] = (slot[left] + np.uint64(1)) & mask
            seen = self.keys[slot[left]]
            hit = seen == hashed[left]
            found[left[hit]] = self.at[slot[left[hit]]]
            left = left[~hit & (seen != 0)]
        return found

    def _place(self, hashed: np.ndarray, numbers: np.ndarray) -> None:
        mask = np.uint64(len(self.keys) - 1)
        slot = hashed & mask
        while len(hashed):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashed[free]
            won = self.keys[slot] == hashed
            self.at[slot[won]] = numbers[won]
            hashed, numbers, slot = hashed[~won], numbers[~won], (slot[~won] + np.uint64(1)) & mask

    def add(self, hashed: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Distinct new pieces, with all their ids in a row."""
        n, used = self.pieces, int(self.starts[self.pieces])
        while len(self.starts) < n + len(hashed) + 1:
            self.starts = np.append(self.starts, np.zeros_like(self.starts))
        while len(self.ids) < used + len(ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        self.starts[n + 1:n + len(hashed) + 1] = used + np.cumsum(lengths)
        self.ids[used:used + len(ids)] = ids
        self.pieces += len(hashed)
        if 2 * self.pieces > len(self.keys):
            full = self.keys != 0
            keys, at = self.keys[full], self.at[full]
            slots = len(self.keys)
            while 2 * self.pieces > slots:
                slots *= 2
            self.keys, self.at = np.zeros(2 * slots, np.uint64), np.zeros(2 * slots, np.int32)
            self._place(keys, at)
        self._place(hashed, np.arange(n, n + len(hashed), dtype=np.int32))

    def lookup(self, hashed: np.ndarray, merge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece's ids start in `ids`, and how many there are.

        `merge` gets the places of one example of each new piece and returns lengths and ids.
        """
        if self.pieces > self.limit:
            self._clear(1 << 16)
        found = self.find(hashed)
        new = np.flatnonzero(found < 0)
        if len(new):
            distinct, first = np.unique(hashed[new], return_index=True)
            self.add(distinct, *merge(new[first]))
            found[new] = self.find(hashed[new])
        return self.starts[found], self.starts[found + 1] - self.starts[found]
