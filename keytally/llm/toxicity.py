"""Scores texts for categories of unwanted content with a chain of linear models.

The categories are predicted one after another. Each model sees which telling features a
text has, and the probabilities of the categories before it. While training, these come
from models that haven't seen the text (out-of-fold predictions), so a later model
learns how far the earlier ones can be trusted.

Features are whole words and the short runs of letters within them. The runs let forms of
a word share what is learned, so a word counts even if few labelled texts have it as it
stands, as in the rarer languages of a corpus.

Models are fitted on the driver from a bounded sample of labelled texts; features are
counted, and all texts are scored, on the executors.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.arrow import id_and_text, map_texts, slices
from keytally.session import ensure_checkpoint_dir

# Labelled texts to learn from, and features that may count for each category.
SAMPLE_ROWS = 10_000
FEATURES = 500
# Lengths of the runs of letters that are features, with the space around a word.
RUNS = (4, 5)
# Features that a task counts before it passes the counts on.
TALLY = 500_000
FOLDS = 4
STEPS = 300

LETTERS = re.compile(r"[^\W\d_]+")


def spaced(text: str) -> str:
    """The runs of letters in a text, in lower case, with one space around each."""
    return f" {' '.join(LETTERS.findall(text.lower()))} "


def features(text: str) -> set[str]:
    """The words of a text, each with the spaces around it, and the runs within these.
    All are parts of the ``spaced`` text."""
    words = {f" {word} " for word in LETTERS.findall(text.lower())}
    return words | {word[at : at + length] for word in words for length in RUNS for at in range(len(word) - length + 1)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Linear:
    """A logistic model of features and of earlier categories' probabilities."""

    features: np.ndarray
    earlier: np.ndarray
    base: float

    def predict(self, has: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(has @ self.features.astype(has.dtype) + earlier @ self.earlier + self.base)


def fit(has: np.ndarray, earlier: np.ndarray, labels: np.ndarray, shrink: float = 1e-4) -> Linear:
    """Fits by full gradients with adaptive steps (Adam) that get smaller. ``has`` tells
    with 0 or 1 which features (columns) each text has."""
    count = has.shape[1]
    weights, mean, spread = (np.zeros(count + earlier.shape[1] + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        model = Linear(weights[:count], weights[count:-1], weights[-1])
        off = (model.predict(has, earlier) - labels) / max(len(labels), 1)
        slope = np.concatenate([off.astype(has.dtype) @ has, off @ earlier, [off.sum()]])
        slope[:-1] += shrink * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        size = 0.1 * (1 - step / (STEPS + 1))
        weights = weights - size * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return Linear(weights[:count], weights[count:-1], weights[-1])


@dataclass
class Chain:
    """The fitted models, in order, and the features that they know."""

    vocabulary: list[str]
    models: list[Linear]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for number, feature in enumerate(self.vocabulary):
            automaton.add_word(feature, number)
        automaton.make_automaton()
        return automaton

    def known(self, text: str) -> set[int]:
        """The numbers of the known features that a text has."""
        return {number for _, number in self._automaton.iter(spaced(text))} if self.vocabulary else set()

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """A row per text, a column per category."""
        has = marked([self.known(text) for text in texts], len(self.vocabulary))
        out = np.zeros((len(texts), 0))
        for model in self.models:
            out = np.column_stack([out, model.predict(has, out)])
        return out


def marked(numbers: Sequence[Iterable[int]], count: int) -> np.ndarray:
    """A row per item, with 1 in the columns that it names and 0 in the others."""
    out = np.zeros((len(numbers), count), np.float32)
    for row, own in zip(out, numbers, strict=True):
        row[np.fromiter(own, np.int64)] = 1
    return out


def fit_models(has: np.ndarray, folds: np.ndarray, labels: np.ndarray) -> list[Linear]:
    """Fits one model per column of ``labels``; ``folds`` numbers each text's fold."""
    models, earlier = [], np.zeros((len(has), 0))
    for category in labels.T:
        models.append(fit(has, earlier, category))
        if len(models) == labels.shape[1]:
            break
        unseen = np.zeros(len(has))
        for fold in range(FOLDS):
            out = folds == fold
            if out.any():
                unseen[out] = fit(has[~out], earlier[~out], category[~out]).predict(has[out], earlier[out])
        earlier = np.column_stack([earlier, unseen])
    return models


def _by_id(parts: Iterator[tuple[list, list[str]]]) -> Iterator[tuple[int, Iterator[str]]]:
    """Each id with its texts, from slices in which equal ids follow each other."""
    rows = (row for ids, texts in parts for row in zip(ids, texts, strict=True))
    for name, same in groupby(rows, itemgetter(0)):
        yield name, (text for _, text in same)


def count_features(texts: DataFrame, labels: dict[int, tuple[float, ...]]) -> DataFrame:
    """Columns feature, n (ids that have it) and, for each label, y0, y1 and so on (its
    sum over these ids). Equal ids of ``texts`` must follow each other in a partition."""
    shared = texts.sparkSession.sparkContext.broadcast(labels)
    ys = [f"y{n}" for n in range(len(next(iter(labels.values()))))]

    def rows(tally: dict[tuple[float, ...], Counter]) -> Iterator[dict]:
        for label, counts in tally.items():
            n = np.fromiter(counts.values(), np.int64)
            yield {"feature": list(counts), "n": n} | {y: n * value for y, value in zip(ys, label, strict=True)}

    def count(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        tally = defaultdict(Counter)
        for name, same in _by_id(parts):
            tally[shared.value[name]].update(set().union(*map(features, same)))
            if sum(map(len, tally.values())) > TALLY:
                yield from rows(tally)
                tally.clear()
        yield from rows(tally)

    found = map_texts(texts, count, ", ".join(["feature string, n long", *[f"{y} double" for y in ys]]))
    return found.groupBy("feature").agg(*[F.sum(name).alias(name) for name in ("n", *ys)])


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> Chain:
    """Learns ``categories`` (0/1 columns of ``labels``, predicted in this order) from at
    most ``sample_rows`` labelled rows of ``docs``, chosen by a hash of their ids.

    Rows with a null id or label aren't used, and repeated ids count once. Without any
    labelled text the chain gives probability zero throughout.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ys = [f"y{n}" for n in range(len(categories))]
    given = labels.select(F.col(id_column).cast("long").alias("doc_id"), *[F.col(name).cast("double").alias(y) for y, name in zip(ys, categories, strict=True)])
    given = given.dropna().dropDuplicates(["doc_id"])
    # Bounded by sample_rows, at a few numbers a row.
    sample = given.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).checkpoint()
    texts = id_and_text(docs, id_column, text_column).join(F.broadcast(sample.select("doc_id")), "doc_id")
    texts = texts.repartition("doc_id").sortWithinPartitions("doc_id").checkpoint()
    found = sample.join(texts.select("doc_id").distinct(), "doc_id").orderBy("doc_id").collect()
    if not found:
        return Chain([], [Linear(np.zeros(0), np.zeros(n), -30.0) for n in range(len(categories))])
    known = {row.doc_id: tuple(row)[1:] for row in found}
    answers = np.array([*known.values()])
    counts = count_features(texts, known).checkpoint()
    telling = []
    for y, share in zip(ys, answers.mean(0).tolist(), strict=True):
        # How many standard deviations a feature's texts are from the usual share. The
        # added one keeps chance finds in a text or two behind what recurs.
        off = F.abs(F.col(y) - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
        telling += [row.feature for row in counts.orderBy(F.desc(off), "feature").limit(FEATURES).select("feature").collect()]
    chain = Chain([*dict.fromkeys(telling)], [])

    def numbers(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        for name, same in _by_id(parts):
            own = set().union(*map(chain.known, same))
            yield {"doc_id": [name], "numbers": [np.array(sorted(own), np.int32).tobytes()]}

    # A few hundred numbers for each text of the sample.
    lists = {row.doc_id: np.frombuffer(row.numbers, np.int32) for row in map_texts(texts, numbers, "doc_id long, numbers binary").collect()}
    has = marked([lists[name] for name in known], len(chain.vocabulary))
    return Chain(chain.vocabulary, fit_models(has, np.arange(len(has)) % FOLDS, answers))


def score(
    docs: DataFrame,
    chain: Chain,
    categories: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    carried: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, each category's probability, and the column
    ``carried``, if named, as it was. A null text counts as empty; it has no words, and
    so gets what the models give without any."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    more = [F.col(carried)] if carried else []
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), *more)
    schema = texts.drop("text").withColumns({name: F.lit(0.0) for name in categories}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for ids, own in slices(batch.column(0), batch.column(1).to_pylist()):
                found = shared.value.predict(own)
                out = {"doc_id": ids} | ({carried: batch.column(2)[start : start + len(own)]} if carried else {})
                out |= {name: pa.array(found[:, n]) for n, name in enumerate(categories)}
                yield pa.RecordBatch.from_pydict(out)
                start += len(own)

    return texts.mapInArrow(run, schema)
