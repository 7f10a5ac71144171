"""Removes passages that an earlier document already has.

A window is a run of consecutive words. A word goes if any window over it also starts
in a document with a smaller id, so the first document with a passage keeps it.

Recurring passages are found and confirmed in two steps, since all windows together are
many times the text. First, each window is represented by the phrase within it that has
the smallest hash: neighbouring windows mostly share it, equal windows always do. Only
windows whose phrase occurs in several documents are then compared as a whole. What is
confirmed goes back to the documents that have it; each shard of these compiles its
passages into an Aho-Corasick automaton over words and streams its documents through it
to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.arrow import id_and_text, map_texts, slices
from keytally.llm.words import encoded, mixed, read_words
from keytally.session import fresh_path

PHRASE_WORDS = 5


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, from those of the words. Runs are put
    together from runs of half the length."""
    n = len(hashes) - length + 1
    if n <= 0:
        return hashes[:0]
    found, done, power, width = None, 0, hashes, 1
    while True:
        if length & width:
            found = power if found is None else _joined(found[: len(hashes) - done - width + 1], power[done:])
            done += width
        if done == length:
            return found[:n]
        power = _joined(power[:-width], power[width:])
        width *= 2


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = min(len(left), len(right))
    return mixed(left[:n], right[:n])


def least_phrases(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of a phrase in it."""
    phrase = min(PHRASE_WORDS, window)
    found, width, span = run_hashes(hashes, phrase), 1, window - phrase + 1
    while width < span:
        step = min(width, span - width)
        found = np.minimum(found[:-step], found[step:])
        width += step
    return found


def found_in(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each hash among sorted ``keys``, at least one, and whether it is there."""
    place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return place, keys[place] == hashes


def _keys(docs: DataFrame, window: int) -> DataFrame:
    """Columns doc_id and key: the representative phrases of each document."""

    def run(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        for ids, texts in parts:
            found = [np.unique(least_phrases(h, window)) if len(h) >= window else h[:0] for h, _ in read_words(texts)]
            names = np.repeat(np.array(ids, np.int64), [len(own) for own in found])
            yield {"doc_id": names, "key": np.concatenate(found).view(np.int64)}

    return map_texts(docs, run, "doc_id long, key long")


def _shared(keys: DataFrame, folder: str) -> DataFrame:
    """Rows of ``keys`` (doc_id, key) whose key several documents have, with the
    smallest id of these as ``first``. The rows are kept in ``folder``, so that they
    aren't worked out for each of the two uses."""
    keys.write.parquet(folder)
    keys = keys.sparkSession.read.schema(keys.schema).parquet(folder)
    holders = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return keys.join(holders.where("first < last").drop("last"), "key")


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Columns doc_id and key: the windows of each document whose phrase is in its
    column ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, start = batch.column(2), 0
            for ids, texts in slices(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = []
                for (hashes, _), keys in zip(read_words(texts), lists[start : start + len(ids)], strict=True):
                    among = found_in(np.sort(keys.values.to_numpy().view(np.uint64)), least_phrases(hashes, window))[1]
                    found.append(np.unique(run_hashes(hashes, window)[among]))
                start += len(ids)
                names = np.repeat(np.array(ids, np.int64), [len(own) for own in found])
                yield pa.RecordBatch.from_pydict({"doc_id": names, "key": np.concatenate(found).view(np.int64)})

    return docs.select("doc_id", "text", "keys").mapInArrow(run, "doc_id long, key long")


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Lets Spark drop a step's shuffle files once its result is stored, not when the
    driver happens to collect its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def confirmed_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Columns doc_id and known: the hashes of a document's windows that an earlier
    document has, each with the first one that does. ``docs`` has doc_id and text."""
    spark = docs.sparkSession
    folder = fresh_path(spark, "repeated-passages")
    docs = docs.where("doc_id is not null")
    with _shuffles_dropped(spark):
        phrases = _shared(_keys(docs, window), f"{folder}/phrases")
        phrases.groupBy("doc_id").agg(F.collect_list("key").alias("keys")).write.parquet(f"{folder}/suspects")
        suspects = spark.read.schema("doc_id long, keys array<long>").parquet(f"{folder}/suspects")
        repeats = _shared(_windows(docs.join(suspects, "doc_id"), window), f"{folder}/windows")
        known = F.collect_list(F.struct("key", "first")).alias("known")
        repeats.where(F.col("first") < F.col("doc_id")).groupBy("doc_id").agg(known).write.parquet(f"{folder}/confirmed")
    return spark.read.schema("doc_id long, known array<struct<key: long, first: long>>").parquet(f"{folder}/confirmed")


def spelled(numbers: np.ndarray, digits: int) -> str:
    """Each number as ``digits`` characters. Every place has an alphabet of its own, so a
    match can't begin within a number; small alphabets keep the automaton fast."""
    places = np.arange(digits, dtype=np.uint32)
    found = (numbers.astype(np.uint32)[:, None] >> (7 * places)) & 127 | (places + 1) << 7
    return found.astype("<u4").tobytes().decode("utf-32-le")


Known = tuple[np.ndarray, np.ndarray]


def covered(ids: list[int | None], texts: list[np.ndarray], known: list[Known], window: int) -> list[np.ndarray]:
    """Which words of each document to remove. ``texts`` has the hashes of each one's
    words; ``known`` has the hashes of its windows that an earlier document has, and the
    first that does.

    Neighbouring windows make one passage. A passage counts in any document that comes
    after the first holders of all its windows."""
    gone = [np.zeros(len(words), bool) for words in texts]
    found: dict[bytes, int] = {}
    for words, (keys, firsts) in zip(texts, known, strict=True):
        if not len(keys):
            continue
        order = np.argsort(keys)
        keys, firsts = keys[order], firsts[order]
        place, among = found_in(keys, run_hashes(words, window))
        at = np.flatnonzero(among)
        for part in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
            passage = words[part[0] : part[-1] + window].tobytes()
            last = int(firsts[place[part]].max())
            found[passage] = min(last, found.get(passage, last))
    if not found:
        return gone
    # Words outside all passages share the number zero.
    vocabulary = np.unique(np.frombuffer(b"".join(found), np.uint64))
    digits = -(-len(vocabulary).bit_length() // 7)

    def spelling(words: np.ndarray) -> str:
        place, among = found_in(vocabulary, words)
        return spelled(np.where(among, place + 1, 0), digits)

    automaton = ahocorasick.Automaton()
    for passage, last in found.items():
        automaton.add_word(spelling(np.frombuffer(passage, np.uint64)), (len(passage) // 8, last))
    automaton.make_automaton()
    for name, words, mask in zip(ids, texts, gone, strict=True):
        if name is None:
            continue
        for end, (length, last) in automaton.iter(spelling(words)):
            if last < name:
                after = (end + 1) // digits
                mask[after - length : after] = True
    return gone


def _known(lists: pa.ListArray) -> list[Known]:
    """Hashes and first holders of each row; empty for null."""
    fields, start = lists.flatten(), 0
    keys, firsts = (fields.field(n).to_numpy(zero_copy_only=False) for n in range(2))
    out = []
    for length in pc.fill_null(pc.list_value_length(lists), 0).to_pylist():
        out.append((keys[start : start + length].view(np.uint64), firsts[start : start + length]))
        start += length
    return out


def without(text: str, gone: np.ndarray) -> str:
    """``text`` without the marked words and the white space after each."""
    if not gone.any():
        return text
    octets, starts = np.frombuffer(encoded(text), np.uint8), read_words([text])[0].starts
    kept = np.concatenate([np.ones(starts[0], bool), np.repeat(~gone, np.diff(starts, append=len(octets)))])
    return octets[kept].tobytes().decode("utf-8", "surrogatepass")


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text", carried: str | None = None
) -> DataFrame:
    """One row per row of ``docs``: doc_id, text (without the words to remove), n_words
    (before), n_removed, and the column ``carried``, if named, as it was.

    Windows are judged on the texts as given. A null text counts as empty. Texts of
    fewer than ``window`` words stay whole, and so do rows with a null id. Rows with the
    same id are one document to the others and don't remove from each other.
    """
    texts = id_and_text(docs, id_column, text_column)
    more = [F.col(carried)] if carried else []
    full = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), *more)
    confirmed = confirmed_repeats(texts, window)
    marked = full.join(confirmed, "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            known = columns.pop("known")
            start = 0
            for ids, texts in slices(columns["doc_id"].to_pylist(), columns["text"].to_pylist()):
                words = [own.hashes for own in read_words(texts)]
                gone = covered(ids, words, _known(known[start : start + len(ids)]), window)
                out = {name: column[start : start + len(ids)] for name, column in columns.items()}
                out["text"] = pa.array([without(text, own) for text, own in zip(texts, gone, strict=True)], pa.string())
                out["n_words"] = pa.array([len(own) for own in words], pa.int64())
                out["n_removed"] = pa.array([int(own.sum()) for own in gone], pa.int64())
                yield pa.RecordBatch.from_pydict(out)
                start += len(ids)

    schema = full.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return marked.mapInArrow(run, schema)
