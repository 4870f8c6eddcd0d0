"""Word hashes of whole Arrow text columns, without a Python loop over words.

A word is a run of ASCII letters and digits and of any characters beyond ASCII; A-Z count as a-z.  Its hash is
taken from running sums of a random number per byte times the powers of an odd constant, so one pass over the bytes
serves every word.  Texts are worked through in blocks that end between words, so memory does not follow their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(2026).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]

#: Bytes that stand in a word; UTF-8 puts every byte of a character beyond ASCII above 0x7F.
WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: Words that end only at white space, and for which A-Z are still a-z.
UNSPACED = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_FORWARD = _powers(BLOCK + 1, _STEP)
_BACK = _powers(BLOCK + 1, np.uint64(pow(int(_STEP), -1, 2**64)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts (one more entry than texts); null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(texts: pa.Array, kind: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and where each text's words start (one more entry than texts)."""
    data, starts = text_bytes(texts)
    inside = kind[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(data)]
    first[heads] = inside[heads]
    begin = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = starts[1:][starts[1:] > 0] - 1
    last[tails] = inside[tails]
    end = np.flatnonzero(last) + 1
    hashes = np.empty(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        upto = max(at + 1, int(np.searchsorted(end, begin[at] + BLOCK, "right")))
        low, high = begin[at], end[upto - 1]
        size = high - low
        forward, back = (_FORWARD, _BACK) if size <= BLOCK else (_powers(size + 1, _STEP), _BACK)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTES[data[low:high]] * forward[:size], out=sums[1:])
        hashes[at:upto] = (sums[end[at:upto] - low] - sums[begin[at:upto] - low]) * back[begin[at:upto] - low]
        at = upto
    return mix(hashes), np.searchsorted(begin, starts)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; entry i covers words i to i + size - 1."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[i : n + i]
    return mix(out)
