"""Word and shingle hashes of whole texts, computed on the bytes of an Arrow batch.

Words are runs of bytes other than space and the control characters tab to
carriage return; A-Z count as a-z. A shingle is five words in a row; a text
with one to four words is a single shingle, and a text without words has none.
All hashes are 64 bit and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
# letters of one case, digits: one class each; every other byte is its own
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = 65, 97, 97, 48
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each run [start, end) of 64-bit values."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, at


def _word_bounds(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of adjoining texts; no word spans two texts."""
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    starts[joined] = ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _cuts(raw: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of one long text, each ending at white space unless a word is longer than a block."""
    while end - begin > BLOCK_BYTES:
        spaces = np.flatnonzero(_SPACE[raw[begin + BLOCK_BYTES : end]][: 16 * BLOCK_BYTES])
        cut = begin + BLOCK_BYTES + int(spaces[0]) if len(spaces) else end
        yield begin, cut
        begin = cut
    yield begin, end


def word_hashes(column: pa.Array, shapes: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all words, first word of each row and one past the last) for blocks of rows.

    With shapes, words are hashed by their runs of capitals, small letters,
    digits and equal punctuation marks only.
    """
    raw, at = text_bytes(column)
    row = 0
    while row < len(at) - 1:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        if stop == row + 1 and at[stop] - at[row] > BLOCK_BYTES:
            parts = [_block(raw[a:b], np.array([0, b - a]), shapes)[0] for a, b in _cuts(raw, int(at[row]), int(at[stop]))]
            hashes = np.concatenate(parts)
            yield row, hashes, np.array([0, len(hashes)])
        else:
            yield row, *_block(raw[at[row] : at[stop]], at[row : stop + 1] - at[row], shapes)
        row = stop


def _block(raw: np.ndarray, at: np.ndarray, shapes: bool) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = _word_bounds(raw, at)
    first_words = np.searchsorted(starts, at)
    if not shapes:
        return hash_runs(_BYTE_VALUES[raw], starts, ends), first_words
    kinds = _SHAPE[raw]
    changes = np.ones(len(raw), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=changes[1:])
    changes[starts] = True
    place = np.concatenate([[0], np.cumsum(changes)])
    return hash_runs(mix(kinds[changes] + np.uint64(1)), place[starts], place[ends]), first_words


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row the sorted distinct shingle hashes of its text."""
    weights = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    for _, words, at in word_hashes(column):
        span = max(0, len(words) - SHINGLE_WORDS + 1)
        sums = np.zeros(span, np.uint64)
        for k, weight in enumerate(weights):
            sums += words[k : k + span] * weight
        sums = mix(sums)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                found = np.sort(sums[a : b - SHINGLE_WORDS + 1])
                keep = np.empty(len(found), bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                yield mix((words[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
