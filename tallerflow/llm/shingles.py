"""Word shingles of whole texts, hashed in bulk.

Words are the runs between ASCII white space, with A-Z lower-cased.  A text's set holds its distinct
five-word shingles as 64-bit hashes; a text of fewer words is one shingle of all of them, and a text
without words has an empty set.  All texts of a batch are hashed together with numpy: a word's hash
is a difference of prefix sums over the bytes, so no Python code runs for each word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
#: Texts are hashed in runs of about so many bytes, which bounds the memory of a task.
RUN_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = np.uint64(0x9FB21C651E98DF25)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in an array of UTF-8 bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[data], [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data) + 1)[:-1], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return starts, _scramble(hashes + (ends - starts).astype(np.uint64))


def _hash_run(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    starts, words = word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    firsts = np.searchsorted(starts, offsets)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * _WORD_BASE + words[i : i + count]
    rolled = _scramble(rolled)
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if last - first >= SHINGLE_WORDS:
            own = np.sort(rolled[first : last - SHINGLE_WORDS + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for word in words[first:last]:
                whole = whole * _WORD_BASE + word
            yield _scramble(whole)
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order of the texts; null: empty."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        run.append((text or "").encode())
        size += len(run[-1])
        if size >= RUN_BYTES:
            yield from _hash_run(run)
            run, size = [], 0
    if run:
        yield from _hash_run(run)
