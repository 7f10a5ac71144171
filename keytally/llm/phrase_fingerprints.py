"""Fingerprints of texts by locally consistent parsing.

A text is cut into short phrases, the phrases into phrases of phrases, and so on. Where
to cut is decided by deterministic coin tossing, which looks at a few neighbours only:
equal passages are cut alike wherever they stand, but for their edges, and their phrases
get equal names. A fingerprint keeps a sample of a text's phrase names, so the share of
it that two fingerprints have in common estimates how much of their texts is alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.arrow import SLICE_CHARS, slices

LEVELS = 4
# Phrases of the first level are a few characters long and common to most texts.
FIRST_NAMED = 2
BINS = 64
DIGITS = 4
# Rows worked on together.
ROWS = 500


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread function of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def without_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of equal names as one name. ``first`` marks where a text begins."""
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(names)).astype(np.uint64)
    kept = names[starts]
    return np.where(lengths > 1, mixed(kept + lengths * np.uint64(0x9E3779B97F4A7C15)), kept), first[starts]


def tossed(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below six or so, unequal for neighbours: the place and value of the lowest
    bit in which a name differs from the one before it, taken again of these labels."""
    labels = names
    for _ in range(4):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differ = labels ^ before
        place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        place = np.minimum(place, np.uint64(63))
        labels = (place << np.uint64(1)) | ((labels >> place) & np.uint64(1))
    return labels


def phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level's phrases: one starts at each lowest label."""
    names, first = without_runs(names, first)
    labels = tossed(names, first)
    cut = first.copy()
    low = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    # The neighbours must belong to the same text.
    cut[1:-1] |= low & ~first[2:]
    starts = np.flatnonzero(cut)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    spread = mixed(names + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return mixed(np.add.reduceat(spread, starts)), first[starts]


def fingerprints(texts: Sequence[str]) -> list[str]:
    """The fingerprint of each text: 64 groups of four hex digits, each for the smallest
    of the phrase names that fall to it, and 0000 if none does."""
    symbols = [np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") for text in texts]
    lengths = np.array([len(own) for own in symbols], np.int64)
    least = np.full(len(texts) * BINS, np.iinfo(np.uint64).max, np.uint64)
    if lengths.sum():
        names = np.concatenate(symbols).astype(np.uint64)
        first = np.zeros(len(names), bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        owners = np.flatnonzero(lengths)
        for level in range(1, LEVELS + 1):
            names, first = phrases(names, first)
            if level >= FIRST_NAMED:
                owner = owners[np.cumsum(first) - 1]
                spread = mixed(names + np.uint64(level))
                np.minimum.at(least, owner * BINS + (spread >> np.uint64(58)).astype(np.int64), spread)
    short = mixed(least) % np.uint64((1 << 4 * DIGITS) - 1) + np.uint64(1)
    short[least == np.iinfo(np.uint64).max] = 0
    shown = short.astype(">u2").tobytes().hex()
    size = BINS * DIGITS
    return [shown[at : at + size] for at in range(0, len(shown), size)]


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of two fingerprints' groups that are equal, of those set in either; one
    if both are those of empty texts."""
    a, b = (F.col(own) if isinstance(own, str) else own for own in (a, b))
    groups = F.sequence(F.lit(0), F.lit(BINS - 1))
    none = "0" * DIGITS

    def own(fingerprint: Column, n: Column) -> Column:
        return fingerprint.substr(n * DIGITS + 1, F.lit(DIGITS))

    either = F.size(F.filter(groups, lambda n: (own(a, n) != none) | (own(b, n) != none)))
    same = F.size(F.filter(groups, lambda n: (own(a, n) == own(b, n)) & (own(a, n) != none)))
    return F.when(a == b, 1.0).otherwise(same / F.greatest(either, F.lit(1)))


def with_fingerprints(docs: DataFrame, texts: Mapping[str, str]) -> DataFrame:
    """Replaces text columns by their fingerprints: ``texts`` gives the name of the
    fingerprint for that of the text. All other columns and rows stay as they are.

    A null text counts as empty, whose fingerprint is all zeros. Equal texts have equal
    fingerprints.
    """
    others = [name for name in docs.columns if name not in texts]
    schema = docs.select(*[F.col(f"`{name}`") for name in others], *[F.lit("").alias(new) for new in texts.values()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                given = {new: [text or "" for text in columns[old].to_pylist()] for old, new in texts.items()}
                # A text that comes several times is parsed once.
                each = dict.fromkeys(text for own in given.values() for text in own)
                for _, part in slices([*each], [*each], SLICE_CHARS // 4):
                    each.update(zip(part, fingerprints(part), strict=True))
                out = {name: columns[name] for name in others}
                out |= {new: pa.array([each[text] for text in own], pa.string()) for new, own in given.items()}
                yield pa.RecordBatch.from_pydict(out)

    return docs.mapInArrow(run, schema)
