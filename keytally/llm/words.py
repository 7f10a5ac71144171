"""Finds and hashes the words of many texts together, without an object for each word."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True
# Longer words, in bytes, are hashed one by one.
LONG_WORD = 64
# The n lowest bytes of a 64-bit number.
LOWEST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a text: hashes, and where each starts in the text's UTF-8 bytes."""

    hashes: np.ndarray
    starts: np.ndarray


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash from two, which depends on their order."""
    found = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def encoded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def read_words(texts: Sequence[str]) -> list[Words]:
    """Each text's words, which lie between ASCII white space (space, tab to carriage
    return). Equal words have equal hashes in any text."""
    parts = [encoded(text) for text in texts]
    joined = b"\n" + b"\n".join(parts) + b"\n" * 8
    octets = np.frombuffer(joined, np.uint8)
    space = SPACE[octets]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = _hashes(joined, starts, ends - starts)
    first = np.cumsum([1, *(len(part) + 1 for part in parts)])
    cuts = np.searchsorted(starts, first).tolist()
    return [Words(hashes[a:b], starts[a:b] - at) for a, b, at in zip(cuts, cuts[1:], first.tolist(), strict=False)]


def _hashes(joined: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    # The eight bytes from every place on, as a number.
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    found = mixed(lengths.astype(np.uint64), eights[starts] & LOWEST[np.minimum(lengths, 8)])
    more = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    done = 8
    while len(more):
        found[more] = mixed(found[more], eights[starts[more] + done] & LOWEST[np.minimum(lengths[more] - done, 8)])
        done += 8
        more = more[lengths[more] > done]
    for n in np.flatnonzero(lengths > LONG_WORD).tolist():
        found[n] = xxhash.xxh64_intdigest(joined[starts[n] : starts[n] + lengths[n]])
    return found
