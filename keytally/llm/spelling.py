"""Groups the words of a corpus whose spellings differ by one letter.

Words that differ by one inserted, deleted or replaced letter share most of their grams
(short stretches). Grams have variable length here: a gram starts at every letter and grows
while it is frequent, so that no gram has many words. A change can only touch the grams
that lie over one place of the word. The most that do bounds how many grams two near words
may differ in, so near words share one of the few rarest grams of either: only these are
listed, and the words that meet in a list are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.arrow import id_and_text, map_texts
from keytally.session import ensure_checkpoint_dir

# Turns Latin-1 text to its letters (A-Z in lower case), with spaces between.
LETTERS = bytes(n + 32 if 65 <= n <= 90 else n if 97 <= n <= 122 or n >= 0xC0 else 32 for n in range(256))
LONGEST_GRAM = 4
# A gram is frequent if one place of the words in this many has it; so at most this many
# of each length are.
ONE_IN = 20_000
# Letters of the words compared together, unless one list has more.
MOST_LETTERS = 2_000_000
# Marks of a word's first and last letter.
START, END = "\x02", "\x03"


def document_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns doc_id, word and n: how often each longest run of the letters A-Z, a-z and
    À-ÿ (U+00C0 to U+00FF) occurs in each document, with A-Z in lower case. A null text
    has none; rows with a repeated or null id count one by one."""

    def run(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        for ids, texts in parts:
            sizes, words, counts = [], [], []
            for text in texts:
                found = Counter(text.encode("latin-1", "replace").translate(LETTERS).decode("latin-1").split())
                sizes.append(len(found))
                words += found
                counts += found.values()
            yield {"doc_id": pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), sizes))), "word": words, "n": counts}

    return map_texts(id_and_text(docs, id_column, text_column), run, "doc_id long, word string, n long")


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """How often each frequent gram of two to ``longest`` letters occurs in ``words``."""
    marked = F.concat(F.lit(START), "word", F.lit(END))

    def grams_of(length: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length("word") + 3 - length, F.lit(1)))
        return F.transform(places, lambda at: F.substr(marked, at, F.lit(length)))

    grams = words.select(F.explode(F.flatten(F.array(*map(grams_of, range(2, longest + 1))))).alias("gram"))
    places = words.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0]
    return {row.gram: row["count"] for row in grams.groupBy("gram").count().where(F.col("count") > places // ONE_IN).collect()}


def variable_grams(word: str, frequent: Collection[str], longest: int) -> list[str]:
    """The gram at each place of a word: it grows from two letters while it is frequent,
    up to ``longest`` letters or the word's end."""
    marked = START + word + END
    found = []
    for at in range(len(marked) - 1):
        end = at + 2
        while end - at < longest and end < len(marked) and marked[at:end] in frequent:
            end += 1
        found.append(marked[at:end])
    return found


def most_affected(grams: list[str]) -> int:
    """The most grams that one changed letter can touch: those that lie over one place."""
    change = [0] * (len(grams) + 2)
    for at, gram in enumerate(grams):
        change[at] += 1
        change[at + len(gram)] -= 1
    most = over = 0
    for step in change:
        over += step
        most = max(most, over)
    return most


def gram_lists(words: DataFrame, frequent: Mapping[str, int], longest: int) -> DataFrame:
    """Columns length, list, guest and word: the lists in which each word meets its near
    ones. A list stands for a gram, its place and a length.

    A near word shares all grams but those affected, so it has one of the rarest ``affected
    + 1``. A word is at home in the lists of its own length and a guest in those of words
    one letter longer, in which a gram lies at the same place or one further on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for word in batch.column(0).to_pylist():
                grams = variable_grams(word, frequent, longest)
                rarest = sorted(range(len(grams)), key=lambda at: (frequent.get(grams[at], 0), grams[at], at))
                for at in rarest[: most_affected(grams) + 1]:
                    found.append((grams[at], at, len(word), False, word))
                    found.append((grams[at], at, len(word) + 1, True, word))
                    found.append((grams[at], at + 1, len(word) + 1, True, word))
            columns = zip(*found, strict=True) if found else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(own, field.type) for own, field in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema([("gram", pa.string()), ("place", pa.int32()), ("length", pa.int32()), ("guest", pa.bool_()), ("word", pa.string())])
    found = words.select("word").mapInArrow(run, "gram string, place int, length int, guest boolean, word string")
    return found.select("length", F.xxhash64("gram", "place", "length").alias("list"), "guest", "word")


def near_in_lists(length: int, lists: np.ndarray, guest: np.ndarray, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words (their numbers) in the same list that differ by one letter. The words
    of a list follow each other, first those at home, of ``length`` letters, then guests."""
    letters = np.array(words, f"U{length}").view(np.uint32).reshape(-1, length)
    end = np.searchsorted(lists, lists, "right")
    one = np.flatnonzero(~guest)
    step = 0
    # Compares every word with the one ``step`` further on, for all lists together.
    while len(one := one[one + (step := step + 1) < end[one]]):
        visits = guest[one + step]
        a = one[~visits]
        near = np.count_nonzero(letters[a] != letters[a + step], axis=1) == 1
        yield a[near], a[near] + step
        a = one[visits]
        longer, shorter = letters[a], letters[a + step, :-1]
        # The words agree up to the additional letter, and from there on shifted by one.
        before = np.logical_and.accumulate(longer[:, :-1] == shorter, axis=1).sum(1)
        after = np.logical_and.accumulate((longer[:, 1:] == shorter)[:, ::-1], axis=1).sum(1)
        near = before + after >= length - 1
        yield a[near], a[near] + step


def near_words(words: DataFrame, longest: int) -> DataFrame:
    """All ordered pairs (word, other) of words that differ by one letter."""

    def pairs(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        lengths, lists, guest = (rows.column(n).to_numpy() for n in range(3))
        cuts = np.flatnonzero(np.diff(lengths, prepend=-1, append=-1)).tolist()
        for start, end in zip(cuts, cuts[1:], strict=False):
            own = rows.column("word").slice(start, end - start)
            found = list(near_in_lists(int(lengths[start]), lists[start:end], guest[start:end], own.to_pylist()))
            if found:
                a, b = (own.take(pa.array(np.concatenate(side))).combine_chunks() for side in zip(*found, strict=True))
                yield from pa.table({"word": a, "other": b}).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        letters = 0
        for batch in batches:
            held.append(batch)
            letters += pc.sum(batch.column("length")).as_py() or 0
            if letters > MOST_LETTERS:
                # The last list may go on in the next batch.
                lists = batch.column("list").to_numpy()
                if len(others := np.flatnonzero(lists != lists[-1])):
                    cut = int(others[-1]) + 1
                    yield from pairs([*held[:-1], batch.slice(0, cut)])
                    held = [batch.slice(cut)]
                    letters = 0
        if held:
            yield from pairs(held)

    lists = gram_lists(words, frequent_grams(words, longest), longest)
    ordered = lists.repartition("list").sortWithinPartitions("length", "list", "guest")
    found = ordered.mapInArrow(run, "word string, other string")
    # Two words can meet in several lists, in either order.
    found = found.select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other")).distinct()
    return found.union(found.select("other", "word"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows each word (column ``word``) to its ``form`` and on to the last one, in
    column ``root``. Each pass doubles the steps taken."""
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = ahead.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved"))
        moved = moved.checkpoint()
        ahead = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return ahead


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """One row per word of ``words`` (columns word and n, which may repeat a word) with at
    least ``min_length`` letters and ``min_count`` occurrences in all.

    Columns: word; form (the most frequent word one letter away, ties by code point, if it
    is at least ``times`` as frequent; else null); root (the last word reached from form to
    form, or the word itself); n; n_near (words one letter away); form_n. Words that are
    null are left out. ``min_length`` and ``times`` are 2 or more.
    """
    if min_length < 2 or times < 2:
        raise ValueError("min_length and times must be at least 2")
    ensure_checkpoint_dir(words.sparkSession)
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counted = counted.where(F.col("n") >= min_count).checkpoint()
    pairs = near_words(counted, min(LONGEST_GRAM, min_length)).join(counted.toDF("other", "other_n"), "other")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = counted.join(near, "word", "left")
    best_n = -F.col("best.less")
    is_form = best_n >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, best_n).alias("form_n")
    ).checkpoint()
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
