"""Texts as sorted sets of hashed word shingles, computed for many texts at a time.

Words are cut at ASCII white space and compare with A-Z in lower case.  A text
of fewer words than a shingle has one shingle, its whole sequence; one without
words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 21

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
_LETTER = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Hashes whole chunks of texts at once; a word's hash does not depend on its place."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self._grow(CHUNK_BYTES * 2)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def sets(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text."""
        chunk: list[bytes] = []
        size = 0
        for text in texts:
            chunk.append((text or "").encode().translate(_LOWER))
            size += len(chunk[-1]) + 1
            if size >= CHUNK_BYTES:
                yield from self._sets(chunk)
                chunk, size = [], 0
        if chunk:
            yield from self._sets(chunk)

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        if len(data) > len(self.up):
            self._grow(len(data))
        inside = ~_IS_SPACE[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * self.up[: len(data)], dtype=np.uint64)))
        word = mix((sums[ends] - sums[starts]) * self.down[starts])
        k = self.words
        many = max(0, len(word) - k + 1)
        run = np.zeros(many, np.uint64)
        for i in range(k):
            run = run * np.uint64(_BASE) + word[i : i + many]
        run = mix(run)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        first = 0
        for last in np.searchsorted(starts, text_ends + 1).tolist():
            n = last - first
            if n >= k:
                found = np.sort(run[first : last - k + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                whole = np.uint64(n)
                for h in word[first:last]:
                    whole = mix(whole[None] if whole.ndim else np.array([whole]))[0] ^ h
                yield np.array([whole] if n else [], np.uint64)
            first = last
