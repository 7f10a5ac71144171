"""Near duplicates by MinHash, spelling variants and the filter audit against brute force on
small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytally.llm import filter_audit, minhash, queries, spelling

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefgh", k=chosen.randint(2, 6))) for _ in range(count)]


def variants_of_one_text() -> list[str]:
    """A text with more and more words changed, so that some versions are linked only
    through others."""
    chosen, words, found = random.Random(5), invented(1, 400), []
    for n in range(80):
        found.append(" ".join(words))
        words[chosen.randrange(400)] = f"new{n}"
    return found


@pytest.mark.parametrize("block", [4096, 8])
def test_near_duplicates_by_minhash(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_NODES", block)
    monkeypatch.setattr(minhash, "BLOCK_CHARS", block * 2000)
    texts = variants_of_one_text() + ["One two", "one TWO", "one two three", "", None, " \t", " ".join(["same"] * 50), " ".join(["same"] * 60)]
    texts += [" ".join(invented(seed, 60)) for seed in range(10, 40)] + texts[:3]
    data = [(500 - n if n % 2 else n, text, n) for n, text in enumerate(texts)] + [(None, texts[0], 0), (7, texts[-5], 0)]
    docs = spark.createDataFrame(data, "doc_id long, text string, component_id int").repartition(4)

    sets, group = [], list(range(len(data)))
    for _, text, _ in data:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set())
    for a in range(len(data)):
        for b in range(a):
            if len(sets[a] & sets[b]) * 100 >= 85 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                group = [group[b] if own == group[a] else own for own in group]
    least = {own: min(row[0] for row, g in zip(data, group, strict=True) if g == own and row[0] is not None) for own in group}
    want = [(row[0], len(own), least[g], row[0] == least[g]) for row, own, g in zip(data, sets, group, strict=True)]
    assert sorted(map(tuple, minhash.near_duplicates(docs, 5, 85).collect()), key=str) == sorted(want, key=str)
    assert len({least[g] for g in group[:80]}) < 80
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_do():
    chosen = np.random.default_rng(2).integers(0, 1 << 63, 3000, np.uint64)
    pairs = minhash.smallest_hashes([own for n in range(40) for own in (chosen[n : n + 1700], chosen[n + 300 : n + 2000])])
    assert 0.6 < (pairs[::2] == pairs[1::2]).mean() < 0.8


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


@pytest.mark.parametrize("min_length", [2, 5])
def test_spelling_variants(spark, monkeypatch, min_length):
    monkeypatch.setattr(spelling, "MOST_LETTERS", 500)
    chosen = random.Random(min_length)
    words = {"".join(chosen.choices("abé", k=chosen.randint(2, 8))): chosen.randint(1, 40) for _ in range(500)}
    words |= {"a" * 300: 9, "a" * 301: 30, "a" * 302: 90}
    table = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")
    table = table.union(table).withColumn("form", F.lit("x"))
    counts = {word: 2 * n for word, n in words.items() if len(word) >= min_length and 2 * n >= 4}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}
    assert set(map(tuple, spelling.spelling_variants(table, min_length, 4).collect())) == want
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_near_words_are_paired_once_in_any_order_of_the_lists(spark, monkeypatch):
    lists = spelling.gram_lists
    # Orders each list in its own way, as rows fetched from several machines can be.
    monkeypatch.setattr(spelling, "gram_lists", lambda *given: lists(*given).orderBy(F.xxhash64("list", "word")).checkpoint())
    words = [f"{a}{b}rden{c}" for a in "bgh" for b in "aeu" for c in "rst"] + ["garden", "burdens"]
    words = sorted(set(words))
    found = spelling.near_words(spark.createDataFrame([(word,) for word in words], "word string"), 4).collect()
    assert sorted(map(tuple, found)) == [(a, b) for a in words for b in words if one_apart(a, b)]


def test_words_are_runs_of_letters(spark):
    texts = [(1, "Été,ÉTÉ x2y\nx"), (1, "x"), (None, "ŒUVRE €été"), (3, None), (4, "")]
    found = spelling.document_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = [(1, "Été", 1), (1, "ÉtÉ", 1), (1, "x", 2), (1, "y", 1), (1, "x", 1), (None, "uvre", 1), (None, "été", 1)]
    assert Counter(map(tuple, found)) == Counter(want)


def test_filter_audit(spark):
    chosen, data = random.Random(9), []
    for n in range(300):
        words = invented(n % 200, chosen.choice([20, 150])) + ["same"] * chosen.choice([0, 80]) + ["LOUD"] * chosen.choice([0, 60]) + ["$"] * chosen.choice([0, 1])
        data.append((n, " ".join(words) if n % 3 else f"text {n % 9}", chosen.choice(["a", "b", None])))
    data += [(3, "text 3", "a"), (None, "text 3", "b"), (400, None, "a"), (401, "", "a")]
    labels = [(n, n % 2, n % 5 == 0 and 1 or 0) for n in range(0, 300, 2)] + [(0, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*row, 1) for row in data], "doc_id long, text string, lang string, row int")
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), queries.quality_filters())

    first: dict[str, int] = {}
    for name, text, _ in data:
        if name is not None:
            first[text or ""] = min(first.get(text or "", name), name)
    fails = []
    for name, text, _ in data:
        text, words = text or "", WORDS.findall(text or "")
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)}
        tests |= {"D": bool(re.search("[#$%&*|]", text)), "E": name is not None and first[text] < name}
        fails.append({letter for letter, failed in tests.items() if failed})
    good, toxic = ({name for name, *own in labels if own[n] and name is not None} for n in (0, 1))
    want = set()
    for part in ("a", "b", ""):
        rows = [n for n, row in enumerate(data) if (row[2] or "") == part]
        steps, total = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [n for n in left if letter in fails[n]]
                left = [n for n in left if letter not in fails[n]]
                total[letter] += len(gone)
                failing = sum(letter in fails[n] for n in rows)
                lost = [sum(data[n][0] in ids for n in gone) for ids in (good, toxic)]
                steps.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(fails[n] == {letter} for n in rows), *lost, letter))
        want |= {(*step[:-1], total[step[-1]]) for step in steps}
    assert set(map(tuple, found.collect())) == want
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), queries.quality_filters()).count() == 0
