"""Words of many texts at once: their places, and 64-bit hashes that stand for them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strata.llm.arrow import text_buffers

_BYTES = np.arange(256)
#: Letters a-z, digits and everything beyond ASCII, once A-Z are lower case.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Everything but the line feed.
NOT_NEWLINE = _BYTES != 0x0A
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = [np.ones(1, np.uint64)]


def powers(n: int) -> np.ndarray:
    """Powers of one odd number modulo 2^64, at least n of them."""
    if len(_POWERS[0]) < n:
        base = np.full(1 << int(n - 1).bit_length(), 0x9E3779B97F4A7C15, np.uint64)
        base[0] = 1
        _POWERS[0] = np.multiply.accumulate(base)
    return _POWERS[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, inside: np.ndarray | None = None) -> np.ndarray:
    """A hash of the bytes from each start to the next; bytes that are not `inside` (a table) don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = _CODES if inside is None else np.where(inside, _CODES, np.uint64(0))
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - starts[0], dtype=np.int32) - np.repeat((starts - starts[0]).astype(np.int32), length)
    values = codes[data[starts[0]:]]
    values *= powers(int(length.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0]))


class Words(NamedTuple):
    """Words of all texts in order: bytes, where each word starts and ends, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split(texts: pa.Array, inside: np.ndarray, lower: bool = True) -> Words:
    """Words are the longest runs of bytes in the table `inside`; none crosses from one text to the next."""
    data, offsets = text_buffers(texts)
    data = LOWER[data] if lower else data
    member = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(member), np.empty_like(member)
    before[1:], after[:-1] = member[:-1], member[1:]
    before[edge[:-1]] = False
    after[edge[1:]] = False
    starts, ends = np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hashes(words: Words, inside: np.ndarray) -> np.ndarray:
    return hash_spans(words.data, words.starts, inside)


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    at = np.searchsorted(sorted_keys, wanted)
    at[at == len(sorted_keys)] = 0
    return np.where(sorted_keys[at] == wanted, at, -1)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] numbers, then the same for the others."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
