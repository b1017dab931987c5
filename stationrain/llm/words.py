"""Words of many texts at once, as 64-bit hashes.

Words are runs of bytes other than space and the controls 9 to 13, with A-Z
lower-cased.  A rolling polynomial over the bytes gives the hash of every word
of an Arrow batch without a Python object for each.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTES = np.arange(256)
_LETTER = mix(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
              + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary column in order, and where each text's
    words start among them (one entry more than texts).  Null texts have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data, end = np.frombuffer(texts.buffers()[2], np.uint8), int(offsets[-1])
    hashes, counts, lo = [], np.zeros(len(texts), np.int64), int(offsets[0])
    while lo < end:
        hi = _boundary(data, offsets, min(lo + CHUNK, end), end)
        word = ~_SPACE[data[lo:hi]]
        first = word.copy()
        first[1:] &= ~word[:-1]
        new_text = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        first[new_text] = word[new_text]
        last = word.copy()
        last[:-1] &= ~word[1:] | first[1:]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers(max(CHUNK * 2, 1 << (hi - lo).bit_length()))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_LETTER[data[lo:hi]] * power[:hi - lo], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        counts += np.bincount(np.searchsorted(offsets, first + lo, side="right") - 1,
                              minlength=len(texts))
        lo = hi
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts)])


def _boundary(data: np.ndarray, offsets: np.ndarray, at: int, end: int) -> int:
    """The first place from ``at`` on where no word is cut."""
    if at >= end:
        return end
    stop, step = int(offsets[np.searchsorted(offsets, at)]), 1024
    while at < stop:
        found = np.flatnonzero(_SPACE[data[at:min(at + step, stop)]])
        if len(found):
            return at + int(found[0])
        at, step = min(at + step, stop), step * 2
    return at


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words of one text; of the whole sequence if
    it is shorter, and none without words."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k:k + n]
    return mix(out)
