"""Words of whole text batches as numbers, and double-array tries that count phrases in them.

A text is cut into pieces at punctuation and line breaks, and a piece into words
at blanks and tabs; A-Z count as lower case.  A word is known by a 64-bit hash
that also covers the text's language.

A trie maps the phrases of one to four words to their places in a list.  Its
symbols are the two digits of a word's number, so that a node has at most
``DIGITS`` children and nodes fit into each other's gaps.  Counting moves every
position of a batch through the trie at the same time, one word at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from cardwatch.llm.shingles import mix

MAX_WORDS = 4
DIGITS = 1 << 11
TRIE_PHRASES = DIGITS * DIGITS // MAX_WORDS // 2  # their words always have a number of two digits
CHUNK_BYTES = 1 << 21
PACKED_WORDS = 1 << 7
_TRIES = 64
NO_LANGUAGE = "und"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(_BREAKS, np.uint8))
_IS_GAP = _IS_BREAK | np.isin(np.arange(256), [9, 32])
_LETTER = np.random.Generator(np.random.PCG64(12)).integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@dataclass
class Words:
    """All words of some texts in order: hash, piece, and bytes from ``starts`` to ``ends`` of ``data``."""

    data: bytes
    keys: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def follows(self) -> np.ndarray:
        """Whether a word and the next one stand in one piece."""
        return self.pieces[1:] == self.pieces[:-1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _words(texts: list[bytes], seeds: list[int], up: np.ndarray, down: np.ndarray) -> Words:
    raw = b"\n".join([b"", *texts, b""])
    data = np.frombuffer(raw, np.uint8)
    inside = ~_IS_GAP[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * up[: len(data)], dtype=np.uint64)))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="left")
    keys = mix((sums[ends] - sums[starts]) * down[starts] ^ np.array(seeds, np.uint64)[text])
    return Words(raw, keys, np.cumsum(_IS_BREAK[data], dtype=np.int64)[starts], starts, ends)


def words_in_chunks(texts: Iterable[tuple[str | None, str | None]], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[str, Words]]:
    """Words of (language, text) pairs, which come sorted by language, some megabytes at a time.

    A longer text is cut between pieces, so no phrase is lost.
    """
    up = down = np.zeros(0, np.uint64)
    held: list[bytes] = []
    size, language = 0, None

    def flush() -> Iterator[tuple[str, Words]]:
        nonlocal up, down, size
        if held:
            if size + 2 > len(up):
                up, down = _powers(_BASE, size + 2), _powers(_UNBASE, size + 2)
            seed = int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "big")
            yield language, _words(held, [seed] * len(held), up, down)
            held.clear()
            size = 0

    for name, text in texts:
        name = NO_LANGUAGE if name is None else name
        if name != language:
            yield from flush()
            language = name
        rest = (text or "").encode().translate(_LOWER)
        while rest:
            cut = len(rest)
            if cut > chunk_bytes:
                cut = max(rest.rfind(mark, 0, chunk_bytes) for mark in _BREAKS) + 1 or cut
            if size + cut > chunk_bytes:
                yield from flush()
            held.append(rest[:cut])
            size += cut + 1
            rest = rest[cut:]
    yield from flush()


def pack_words(words: Words, wanted: np.ndarray) -> list[bytes]:
    """The hashes of the wanted words that stand next to each other, with a 0 behind each such run.

    Each part ends behind a run and holds about ``PACKED_WORDS`` hashes.
    """
    pairs = wanted[:-1] & wanted[1:] & words.follows()
    onward = np.append(pairs, False)
    at = np.flatnonzero(onward | np.append(False, pairs))
    keys = np.insert(words.keys[at], np.flatnonzero(~onward[at]) + 1, 0)
    breaks = np.flatnonzero(keys == 0) + 1
    cuts = breaks[np.flatnonzero(np.diff(breaks // PACKED_WORDS))]
    return [part.tobytes() for part in np.split(keys, cuts) if len(part)]


def unpack_words(parts: Iterable[bytes]) -> Words:
    """The packed words, each run as a piece; their bytes are gone."""
    keys = np.frombuffer(b"".join(parts), np.uint64)
    there = keys != 0
    none = np.zeros(0, np.int64)
    return Words(b"", keys[there], np.cumsum(~there)[there], none, none)


def longer_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those without the last word (0 for none) and the last word's own."""
    return mix(keys * _BASE + words)


@dataclass
class Trie:
    """A double array: the child of node s for digit d is t = base[s] + d if parent[t] is s."""

    words: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    phrase: np.ndarray
    phrases: int

    def _step(self, nodes: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """The children for one digit each; -1 where there is none, and for -1."""
        there = self.base[nodes] + digits
        return np.where((nodes >= 0) & (self.parent[there] == nodes), there, -1)

    def count(self, found: Words) -> np.ndarray:
        """How often each phrase occurs, overlaps included."""
        number = np.minimum(np.searchsorted(self.words, found.keys), len(self.words) - 1)
        known = self.words[number] == found.keys
        onward = np.append(found.follows(), False)
        counts = np.zeros(self.phrases, np.int64)
        at = np.flatnonzero(known)
        nodes = np.zeros(len(at), np.int64)
        while len(at):
            nodes = self._step(self._step(nodes, number[at] // DIGITS), number[at] % DIGITS)
            ended = self.phrase[nodes[nodes >= 0]]
            counts += np.bincount(ended[ended >= 0], minlength=self.phrases)
            alive = (nodes >= 0) & onward[at]
            at, nodes = at[alive] + 1, nodes[alive]
            alive = known[at]
            at, nodes = at[alive], nodes[alive]
        return counts


def build_trie(phrases: np.ndarray) -> Trie:
    """The trie of distinct ``phrases``: a column per word hash, 0 behind the last word."""
    words = np.unique(phrases[phrases != 0])
    numbers = np.searchsorted(words, phrases)
    lengths = 2 * (phrases != 0).sum(axis=1)
    digits = np.stack((numbers // DIGITS, numbers % DIGITS), axis=2).reshape(len(phrases), -1)
    base, parent, used = np.zeros(1, np.int64), np.full(1, -1, np.int64), np.ones(1, bool)
    end = DIGITS  # no slot is taken from here on; nodes start here, so that bases stay positive
    node = np.zeros(len(phrases), np.int64)
    for depth in range(digits.shape[1]):
        going = np.flatnonzero(lengths > depth)
        edges, edge = np.unique(node[going] * DIGITS + digits[going, depth], return_inverse=True)
        owners, first, many = np.unique(edges // DIGITS, return_index=True, return_counts=True)
        place = np.zeros(len(edges), np.int64)
        # Large families first, each into the gaps of the last stretch or behind it; single children fill what is left.
        for group in np.argsort(-many, kind="stable")[: np.count_nonzero(many > 1)]:
            own = edges[first[group] : first[group] + many[group]] % DIGITS
            if end + 2 * DIGITS > len(used):
                used = np.append(used, np.zeros(end + 2 * DIGITS, bool))
            stretch = max(DIGITS, end - 4 * DIGITS)
            gaps = np.flatnonzero(~used[stretch:end])[:: max(1, 4 * DIGITS // _TRIES)] + stretch
            fits = ~used[(gaps - own[0])[:, None] + own].any(axis=1)
            slots = (gaps[fits.argmax()] if fits.any() else end) - own[0] + own
            used[slots] = True
            place[first[group] : first[group] + many[group]] = slots
            end = max(end, int(slots[-1]) + 1)
        single = first[many == 1]
        used = np.append(used, np.zeros(len(single) + DIGITS, bool))
        place[single] = np.flatnonzero(~used[DIGITS:])[: len(single)] + DIGITS
        used[place[single]] = True
        end = max(end, int(place.max(initial=0)) + 1)
        base, parent = (np.append(a, np.full(len(used) - len(a), v)) for a, v in ((base, 0), (parent, -1)))
        base[owners] = place[first] - edges[first] % DIGITS
        parent[place] = edges // DIGITS
        node[going] = place[edge]
    phrase = np.full(len(used), -1, np.int32)
    phrase[node] = np.arange(len(phrases))
    last = end + DIGITS  # a base and any digit stay inside
    base, parent, phrase = (np.append(a, np.full(last, -1))[:last].astype(np.int32) for a in (base, parent, phrase))
    return Trie(words, base, parent, phrase, len(phrases))
