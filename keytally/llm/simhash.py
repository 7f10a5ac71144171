"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; a bit is set if it is set in more than half of
the hashes of the document's word shingles. Two fingerprints that differ in few bits
belong to similar texts.

Seen as eight bytes, two fingerprints with at most ``d`` different bits have the same
byte in at least ``8 - d`` positions. An inverted index finds the pairs that share
positional bytes, the shared ones of each pair are tallied, pairs with fewer than the
guaranteed number are dropped, and the rest is verified on all bits. A list for one
positional byte would hold a 256th of all fingerprints, so a list here stands for
several positions at once, chosen so that any pair in question meets in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.arrow import id_and_text, map_texts
from keytally.llm.components import components
from keytally.session import ensure_checkpoint_dir

SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Pairs of one index list tallied at a time.
PAIRS = 1 << 22


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of a text: A-Z in lower case, words split at ASCII white space
    (space, tab to carriage return), XXH64 of each run of ``shingle_words`` words
    joined by spaces. Fewer words make one shingle; no words give zero."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle_words + 1, 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        counts += np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns doc_id and bits (the fingerprint as a signed long), a row per row."""

    def run(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        for ids, texts in parts:
            found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
            yield {"doc_id": ids, "bits": found.view(np.int64)}

    return map_texts(id_and_text(docs, id_column, text_column), run, "doc_id long, bits long")


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that fingerprints with up to ``max_bits`` different
    bits have the same bytes in all positions of at least one set.

    Up to three differences leave five positions equal, of which three lie in the same
    half; so the sets of three within a half do. Otherwise all sets of the positions
    left equal are taken."""
    if max_bits <= 3:
        return [own for half in (range(4), range(4, 8)) for own in combinations(half, 3)]
    return list(combinations(range(8), 8 - max_bits))


def _links(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of an index list which close pairs connect.
    Each gets at most a few links: one already joined to another isn't joined again."""
    octets = values.view(np.uint8).reshape(-1, 8)
    group = np.arange(len(values))
    step = max(1, PAIRS // len(values))
    for start in range(0, len(values), step):
        rows = slice(start, start + step)
        tally = np.zeros((len(values[rows]), len(values) - start), np.uint8)
        for position in range(8):
            tally += octets[rows, position, None] == octets[None, start:, position]
        a, b = np.nonzero(tally >= 8 - max_bits)
        keep = a < b
        a, b = a[keep] + start, b[keep] + start
        keep = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        for x, y in _forest(a[keep], b[keep], group):
            yield values[x], values[y]


def _forest(a: np.ndarray, b: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of the pairs, those that join two groups; ``group`` is updated."""
    while True:
        own, other = group[a], group[b]
        apart = own != other
        if not apart.any():
            return
        a, b, own, other = a[apart], b[apart], own[apart], other[apart]
        # Each group joins one smaller group at a time, so no circle can arise.
        high, low = np.maximum(own, other), np.minimum(own, other)
        _, chosen = np.unique(high, return_index=True)
        yield a[chosen], b[chosen]
        parent = np.arange(len(group))
        parent[high[chosen]] = low[chosen]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        group[:] = parent[group]


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between different fingerprints (column ``bits``, each once) that connect
    the same ones as all pairs with up to ``max_bits`` different bits do."""
    octet = [F.shiftrightunsigned("bits", 8 * position).bitwiseAND(F.lit(255)) for position in range(8)]

    def key(number: int, positions: tuple[int, ...]):
        found = F.lit(number).cast("long")
        for position in positions:
            found = F.shiftleft(found, 8) + octet[position]
        return found

    sets = index_positions(max_bits)
    if max(map(len, sets)) > 6:
        raise ValueError("use at least two bits; equal fingerprints need no index")
    postings = prints.select("bits", F.explode(F.array(*(key(n, own) for n, own in enumerate(sets)))).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = np.array([], np.int64), np.array([], np.uint64)

        def links(keys: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
            found = []
            cuts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            lengths = np.diff(cuts, append=len(keys))
            pairs = cuts[lengths == 2]
            close = np.bitwise_count(held[pairs] ^ held[pairs + 1]) <= max_bits
            found.append((held[pairs][close], held[pairs + 1][close]))
            for start, length in zip(cuts[lengths > 2].tolist(), lengths[lengths > 2].tolist(), strict=True):
                found += _links(held[start : start + length], max_bits)
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            held = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            # The last list may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield links(keys[:cut], held[:cut])
                keys, held = keys[cut:], held[cut:]
        if len(keys):
            yield links(keys, held)

    lists = postings.select("key", "bits").repartition("key").sortWithinPartitions("key", "bits")
    return lists.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 lower-case hex digits) and
    component_id, the smallest id reachable through fingerprints that differ in at most
    ``max_bits`` bits.

    A null text counts as empty; texts without words have fingerprint zero and link
    like any other. Documents with the same fingerprint are one node of the graph, so
    copies cost no pairs. A row with a null id is linked but never names a component,
    unless no other row is in it. Other columns aren't read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, shingle_words, id_column, text_column).checkpoint()
    nodes = found.groupBy("bits").agg(F.min("doc_id").alias("first"))
    linked = components(close_fingerprints(nodes.select("bits"), max_bits))
    labelled = nodes.join(linked, nodes.bits == linked.node, "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = labelled.join(names, "component").select("bits", "component_id")
    return found.join(of_print, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
