"""Words and word shingles of whole text columns, as numpy arrays of 64-bit hashes.

A word is a run of ASCII letters and digits and of non-ASCII characters; ASCII
letters are lower-cased. Texts are read from Arrow string buffers in blocks of
about a megabyte (a longer text is a block of its own), so memory stays
bounded whatever the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 15
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _word_bytes() -> np.ndarray:
    """Per byte value: 0 outside words, else its lower-cased value plus one."""
    table = np.zeros(256, np.uint64)
    for byte in range(256):
        char = chr(byte)
        if byte >= 0x80 or char.isascii() and char.isalnum():
            table[byte] = (ord(char.lower()) if byte < 0x80 else byte) + 1
    return table


_WORD_BYTES = _word_bytes()
_IS_WORD = _WORD_BYTES > 0
#: Every byte but ASCII white space, as it is: the words between blanks.
CHUNK_BYTES = np.array([0 if b == 32 or 9 <= b <= 13 else b + 1 for b in range(256)], np.uint64)
#: The same with ASCII letters lower-cased.
LOWER_CHUNK_BYTES = np.where((CHUNK_BYTES > ord("A")) & (CHUNK_BYTES <= ord("Z") + 1), CHUNK_BYTES + 32, CHUNK_BYTES)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for positions below ``size``."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:size], _powers["down"][:size]


@dataclass
class Words:
    """Words of consecutive texts: text i has the words first[i] to first[i + 1] - 1."""

    data: np.ndarray      # bytes of the block
    starts: np.ndarray    # byte offset of each word
    ends: np.ndarray      # byte offset after each word
    hashes: np.ndarray    # 64-bit hash of each word
    first: np.ndarray     # index of each text's first word; one entry more than texts

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, start: int, end: int) -> list[str]:
        """The lower-cased words start to end - 1."""
        return [bytes(self.data[a:b]).decode("utf-8", "replace").translate(_LOWER)
                for a, b in zip(self.starts[start:end], self.ends[start:end])]

    def normalized(self) -> bytes:
        """The block with words lower-cased and every other byte turned into a space."""
        return np.where(_IS_WORD[self.data], _WORD_BYTES[self.data] - np.uint64(1), np.uint64(32)).astype(np.uint8).tobytes()

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; wrong for words too near a text's end."""
        out = np.zeros(len(self.hashes), np.uint64)
        whole = len(out) - size + 1
        if whole > 0:
            for k in range(size):
                out[:whole] = out[:whole] * np.uint64(_BASE) + self.hashes[k:k + whole]
        return mix(out)

    def has_room(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on lie in its own text."""
        last = np.repeat(self.first[1:], self.counts())
        return np.arange(len(self.hashes)) + size <= last

    def sequence_hashes(self, seed: int = 0) -> np.ndarray:
        """Hash of each text's whole word sequence (0 for a text without words)."""
        order = np.arange(len(self.hashes)) - np.repeat(self.first[:-1], self.counts())
        placed = mix(self.hashes + np.uint64(seed) + order.astype(np.uint64) * np.uint64(_BASE))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed, dtype=np.uint64)])
        return total[self.first[1:]] - total[self.first[:-1]]


_LOWER = {ord(c): c.lower() for c in map(chr, range(ord("A"), ord("Z") + 1))}


def _hash_block(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts that lie between the given byte bounds of one block."""
    coded = word_bytes[data]
    word = coded > 0
    before = np.concatenate([[False], word[:-1]]) if len(word) else word
    after = np.concatenate([word[1:], [False]]) if len(word) else word
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner] = False
    after[inner - 1] = False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(coded * up[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES,
                word_bytes: np.ndarray = _WORD_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Yield (start, end, words of the texts start to end - 1) until all texts are done.

    A null text counts as an empty one. ``word_bytes`` gives each byte's value, 0 for those between words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        end = min(max(end, start + 1), start + BLOCK_TEXTS, len(texts))
        yield start, end, _hash_block(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start], word_bytes)
        start = end
