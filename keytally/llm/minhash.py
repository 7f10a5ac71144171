"""Near-duplicate documents by MinHash.

Two documents are linked if their sets of word shingles are alike enough (intersection
over union). A document's signature holds, for each of ``PLACES`` hash functions, the
smallest hash of its shingles; two sets of likeness ``s`` have the same value in a place
with probability ``s``.

1. Documents with equal sets are one node of the graph, so copies cost no pairs.
2. An inverted index lists the nodes under their (place, value) pairs. Nodes that agree in
   ``MATCHES`` places share one of their ``PLACES - MATCHES + 1`` rarest pairs, so only
   these are listed, and a passage that many documents have makes no long list. The other
   places are only looked at for nodes that meet in a list.
3. Nodes with enough matches form groups, and within a group the full sets are compared.

A link of likeness 0.85 is missed with a probability below one in ten million; closer ones
far less often. Lists and groups of any length are cut into blocks of bounded size that
meet in pairs, each in a task of its own. A block reports only as many links as join its
members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.arrow import id_and_text, slices
from keytally.llm.components import components
from keytally.llm.words import mixed, read_words
from keytally.operators.joins import checked_broadcast
from keytally.session import ensure_checkpoint_dir

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
PLACES = 32
MATCHES = 15
# Odd factors, one for each hash function.
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
# A value counts as frequent if one document in this many has it; so at most
# PLACES * ONE_IN are.
ONE_IN = 20_000
# The largest block: nodes of an index list, and characters of the texts of a group.
BLOCK_NODES = 4096
BLOCK_CHARS = 16_000_000


def shingle_sets(texts: list[str], shingle_words: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes: runs of ``shingle_words``
    words after A-Z is lower-cased, or all words if there are fewer."""
    lowered = [text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass") for text in texts]
    found = []
    for words in read_words(lowered):
        run = min(shingle_words, len(words.hashes))
        count = len(words.hashes) - run + 1 if run else 0
        # Its length is part of a shingle, so "a b" isn't like any longer one.
        hashes = np.full(count, run, np.uint64)
        for at in range(run):
            hashes = mixed(hashes, words.hashes[at : at + count])
        found.append(np.unique(hashes))
    return found


def smallest_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``PLACES`` values for each set; zeros for an empty one."""
    sizes = np.array([len(own) for own in sets])
    found = np.zeros((len(sets), PLACES), np.uint32)
    if filled := np.count_nonzero(sizes):
        joined = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        lowest = np.empty((filled, PLACES), np.uint64)
        for place, factor in enumerate(FACTORS):
            lowest[:, place] = np.minimum.reduceat(joined * factor, starts)
        found[sizes > 0] = lowest >> np.uint64(32)
    return found.view(np.int32)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Columns doc_id, text_key (a hash of the text), n_chars, n_shingles, digest (of the
    set; null if it is empty) and signature (an array of ``PLACES`` ints)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes, digests, least = [], [], [np.array([], np.int32)]
            for _, part in slices(texts, texts):
                sets = shingle_sets(part, shingle_words)
                sizes += map(len, sets)
                digests += [xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None for own in sets]
                least.append(smallest_hashes(sets).ravel())
            values = pa.array(np.concatenate(least))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in ("doc_id", "text_key", "n_chars")),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, PLACES), pa.int32()), values),
                ],
                names=["doc_id", "text_key", "n_chars", "n_shingles", "digest", "signature"],
            )

    schema = "doc_id long, text_key long, n_chars long, n_shingles long, digest binary, signature array<int>"
    return docs.select("doc_id", "text_key", F.length("text").cast("long").alias("n_chars"), "text").mapInArrow(run, schema)


def connecting_pairs(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs that connect whatever all alike pairs of 0 to ``count - 1`` connect.
    ``alike(a, others)`` tells which of the others, all larger, are like ``a``."""
    group = np.arange(count)
    for a in range(count - 1):
        others = a + 1 + np.flatnonzero(group[a + 1 :] != group[a])
        if len(others) and len(found := others[alike(a, others)]):
            joined, first = np.unique(group[found], return_index=True)
            yield from ((a, b) for b in found[first].tolist())
            group[np.isin(group, joined)] = group[a]


def in_blocks(members: DataFrame, group: str, weight: Column, limit: int) -> DataFrame:
    """Adds a column ``block``. The members of a group have the same block, unless their
    weights add up to more than ``limit``: then the group is cut into parts, and any two
    parts meet in a block of their own."""
    large = members.groupBy(group).agg(F.sum(weight).alias("_sum")).where(F.col("_sum") > limit)
    large = large.select(group, F.ceil(F.col("_sum") / limit).cast("long").alias("_parts"))
    own = F.pmod(F.xxhash64("row"), F.col("_parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1), lambda part: part != own)
    blocks = F.transform(others, lambda part: F.least(part, own) * F.col("_parts") + F.greatest(part, own))
    alone = F.array(F.lit(0).cast("long"))
    cut = members.join(checked_broadcast(large), group, "left")
    return cut.withColumn("block", F.explode(F.when(F.col("_parts").isNull(), alone).otherwise(blocks))).drop("_parts")


def _places(values: np.ndarray) -> np.ndarray:
    """One number for each value and its place."""
    return (values.view(np.uint32).astype(np.int64) << 5) | np.arange(PLACES)


def index_lists(nodes: DataFrame) -> DataFrame:
    """Columns list, row, n_shingles, signature: each node under its rarest values."""
    held = nodes.select(F.posexplode("signature").alias("place", "value")).groupBy("place", "value").count()
    frequent = held.where(F.col("count") > nodes.count() // ONE_IN + 1).toPandas()
    known = (frequent["value"].to_numpy(np.int32).view(np.uint32).astype(np.int64) << 5) | frequent["place"].to_numpy(np.int64)
    order = np.argsort(known)
    known, counts = known[order], np.minimum(frequent["count"].to_numpy(np.int64)[order], (1 << 26) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = _places(batch.column("signature").flatten().to_numpy().reshape(-1, PLACES))
            rarity = np.zeros_like(lists)
            if len(known):
                at = np.minimum(np.searchsorted(known, lists), len(known) - 1)
                rarity = np.where(known[at] == lists, counts[at], 0)
            # Any order will do that is the same for all documents.
            listed = np.sort((rarity << 37) | lists, axis=1)[:, : PLACES - MATCHES + 1] & ((1 << 37) - 1)
            rows = np.repeat(np.arange(len(lists)), listed.shape[1])
            kept = batch.select(["row", "n_shingles", "signature"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(listed.ravel()), *kept.columns], names=["list", *kept.schema.names])

    return nodes.select("row", "n_shingles", "signature").mapInArrow(run, "list long, row long, n_shingles long, signature array<int>")


def matching_nodes(nodes: DataFrame, share: float) -> DataFrame:
    """Links between the rows of nodes that agree in ``MATCHES`` places or more and whose
    sizes allow the likeness; only as many as connect them."""

    def links(batch: pa.Table) -> pa.RecordBatch:
        keys = batch.column("list").to_numpy(), batch.column("block").to_numpy()
        change = (np.diff(keys[0], prepend=-1) != 0) | (np.diff(keys[1], prepend=-1) != 0)
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], len(change))
        rows, sizes = batch.column("row").to_numpy(), batch.column("n_shingles").to_numpy()
        values = batch.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, PLACES)
        found = []
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):

            def alike(a: int, others: np.ndarray, start: int = start) -> np.ndarray:
                n, m = sizes[start + a], sizes[start + others]
                return ((values[start + others] == values[start + a]).sum(1) >= MATCHES) & (np.minimum(n, m) >= share * np.maximum(n, m))

            found += [(start + a, start + b) for a, b in connecting_pairs(end - start, alike)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(rows[pairs[:, 0]]), pa.array(rows[pairs[:, 1]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last list may go on in the next batch.
            keys = batch.column("list").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or keys[0] != held[-1].column("list")[-1].as_py()):
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield links(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    lists = in_blocks(index_lists(nodes), "list", F.lit(1), BLOCK_NODES)
    return lists.repartition("list", "block").sortWithinPartitions("list", "block").mapInArrow(run, "a long, b long")


def alike_texts(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between rows whose full sets are alike, found within each ``component`` and
    block of ``members`` (columns component, block, row, text); only as many as connect
    them."""

    def compare(group: pa.Table) -> pa.Table:
        rows, first = np.unique(group.column("row").to_numpy(), return_index=True)
        texts = group.column("text").take(pa.array(first)).to_pylist()
        sets = [own for _, part in slices(texts, texts) for own in shingle_sets(part, shingle_words)]
        sizes = np.array([len(own) for own in sets])
        order = np.argsort(-sizes, kind="stable")
        sizes, ends = sizes[order], np.cumsum(sizes[order])
        _, numbers = np.unique(np.concatenate([sets[n] for n in order]), return_inverse=True)
        marked = np.zeros(numbers.max() + 1, np.uint8)

        def alike(a: int, others: np.ndarray) -> np.ndarray:
            # The sets come in falling size, so those too small lie at the end.
            others = others[: np.searchsorted(-100 * sizes[others], -percent * sizes[a], "right")]
            if not len(others):
                return others
            own = numbers[ends[a] - sizes[a] : ends[a]]
            marked[own] = 1
            span = slice(others[0], others[-1] + 1)
            starts = ends[span] - sizes[span]
            shared = np.add.reduceat(marked[numbers[starts[0] : ends[others[-1]]]], starts - starts[0], dtype=np.int64)[others - others[0]]
            marked[own] = 0
            return np.flatnonzero(100 * shared >= percent * (sizes[a] + sizes[others] - shared))

        pairs = np.array(list(connecting_pairs(len(rows), alike)), np.int64).reshape(-1, 2)
        return pa.table({"a": rows[order][pairs[:, 0]], "b": rows[order][pairs[:, 1]]})

    return members.groupBy("component", "block").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles (distinct shingles), component_id
    (the smallest id reachable through links, itself included) and kept (whether that is
    its own).

    Documents are linked if their shared shingles are at least ``percent`` of those that
    either has. Texts that are null or have no words have no shingles and are linked with
    nothing. Rows with a repeated id are compared each by itself, and all those with the
    smallest id of a component are kept. A row with a null id is linked but names a
    component only if no other row is in it. Other columns aren't read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_column, text_column).withColumn("text_key", F.xxhash64("text"))
    found = signatures(texts, shingle_words).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sets = found.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("first"))
    nodes = found.join(sets.select("row"), "row", "left_semi").checkpoint()

    candidates = components(matching_nodes(nodes, percent / 100))
    # The smallest node of a component isn't listed as one of its members.
    grouped = candidates.union(candidates.select("component", "component").distinct()).toDF("row", "component")
    grouped = nodes.select("row", "n_chars", "text_key", F.coalesce("doc_id", F.lit(-1)).alias("id")).join(grouped, "row")
    blocks = in_blocks(grouped, "component", F.col("n_chars"), BLOCK_CHARS)
    own = texts.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key", "text")
    members = own.join(blocks, ["id", "text_key"]).select("component", "block", "row", "text")

    linked = components(alike_texts(members, shingle_words, percent)).toDF("row", "component")
    labelled = sets.join(linked, "row", "left").select("digest", "first", F.coalesce("component", "row").alias("component"))
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    of_set = labelled.join(names, "component").select("digest", "component_id")
    named = found.join(of_set, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
