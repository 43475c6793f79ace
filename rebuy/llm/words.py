"""Words and word runs of whole Arrow text columns as 64-bit hashes.

Words are maximal runs of bytes other than space and 0x09-0x0D, with A-Z
lower-cased. All work is on the column's byte buffer, so no Python object is
made for a word. Long texts are hashed in pieces cut at white space: memory
follows the number of words, not the length of one text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 17
_WORD = np.ones(256, dtype=bool)
_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Bytes of words that end at any ASCII punctuation mark.
LETTERS = np.arange(256) >= 128
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWER = _powers(_BASE, PIECE)
_INVERSE = _powers(pow(_BASE, -1, 2**64), PIECE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text begins (and the end). Null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _cuts(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> list[int]:
    """Ends of pieces of about PIECE bytes that split no word."""
    cuts, pos, total = [], 0, len(data)
    while pos < total:
        size, end = PIECE, total
        while pos + size < total:
            spaces = np.flatnonzero(~in_word[data[pos : pos + size]])
            begins = offsets[np.searchsorted(offsets, pos + size, side="right") - 1]
            end = max(int(begins), pos + int(spaces[-1]) + 1 if len(spaces) else pos)
            if end > pos:
                break
            size, end = size * 2, total
        cuts.append(end)
        pos = end
    return cuts


def word_spans(texts: pa.Array, in_word: np.ndarray = _WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the number of words of every text.

    ``in_word`` says of each of the 256 bytes whether it belongs to words.
    """
    data, offsets = text_bytes(texts)
    hashes, starts, ends, pos = [], [], [], 0
    for cut in _cuts(data, offsets, in_word):
        piece = data[pos:cut]
        n = len(piece)
        power, inverse = (_POWER, _INVERSE) if n <= PIECE else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
        word = in_word[piece]
        first = word.copy()
        first[1:] &= ~word[:-1]
        last = word.copy()
        last[:-1] &= ~word[1:]
        begins = offsets[np.searchsorted(offsets, pos) : np.searchsorted(offsets, cut)] - pos
        first[begins] = word[begins]
        begins = begins[begins > 0] - 1
        last[begins] = word[begins]
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[piece] * power[:n], out=sums[1:])
        hashes.append(mix((sums[b] - sums[a]) * inverse[a]))
        starts.append(a + pos)
        ends.append(b + pos)
        pos = cut
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(texts), dtype=np.int64)
    first_byte = np.concatenate(starts)
    counts = np.diff(np.searchsorted(first_byte, offsets))
    return np.concatenate(hashes), first_byte, np.concatenate(ends), counts


def runs(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words, its first word, and the number of runs of every text.

    A text with fewer than ``n`` words gives its whole sequence as one run; a
    text without words gives none.
    """
    many = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    stops = np.cumsum(counts)
    before = np.cumsum(many) - many
    at = np.arange(many.sum()) - np.repeat(before, many) + np.repeat(stops - counts, many)
    short = bool((counts[counts > 0] < n).any())
    stop = np.repeat(stops, many) if short else None
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        factor = np.uint64((2 * k + 3) * 0xD6E8FEB86659FD93 % 2**64)
        if short:
            inside = at + k < stop
            out += np.where(inside, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(k)) * factor
        else:
            out += hashes[at + k] * factor
    return mix(out), at, many
