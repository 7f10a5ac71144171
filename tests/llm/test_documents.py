"""Near duplicates, repeated passages, fingerprints, toxicity, archives and vector search
against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keytally.llm import components, phrase_fingerprints, repeated_passages, simhash, toxicity, vector_search, warc, words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefgh", k=chosen.randint(2, 6))) for _ in range(count)]


def documents(spark):
    """Copies, near copies, shared passages, short, empty and null texts, a null id."""
    base, other = invented(1, 300), invented(2, 200)
    near = base.copy()
    near[100] = "changed"
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(other), " ".join(other[:60] + invented(3, 90)), "", None, " \t\n"]
    texts += ["One two", "one TWO", "\n".join(other[40:70]), " ".join(["same"] * 40), " ".join(["same"] * 50)]
    texts += [" ".join(invented(seed, 40)) for seed in range(10, 60)]
    data = [(100 - n if n % 2 else n, text, n) for n, text in enumerate(texts)] + [(None, " ".join(base), 0)]
    return spark.createDataFrame(data, "doc_id long, text string, component_id int").repartition(4)


def slow_fingerprint(text: str) -> int:
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(own.encode(), 42) for own in shingles]
    return sum(1 << bit for bit in range(64) if sum(own >> bit & 1 for own in hashes) * 2 > len(hashes))


def test_near_duplicates(spark):
    docs = documents(spark)
    texts = [(row.doc_id, slow_fingerprint(row.text or "")) for row in docs.collect()]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (texts[a][1] ^ texts[b][1]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if own == group[a] else own for own in group]
    least = {own: min(name for (name, _), g in zip(texts, group, strict=True) if g == own and name is not None) for own in group}
    want = sorted(((name, f"{bits:016x}", least[own]) for (name, bits), own in zip(texts, group, strict=True)), key=str)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str) == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_index_lists_join_what_close_pairs_join():
    chosen = np.random.default_rng(4)
    center = chosen.integers(0, 1 << 63, 1, np.uint64)
    values = np.unique(center ^ (np.uint64(1) << chosen.integers(0, 24, (300, 3)).astype(np.uint64)).sum(1, dtype=np.uint64))
    group = np.arange(len(values))
    for a, b in simhash._links(values, 2):
        for x, y in zip(np.searchsorted(values, a), np.searchsorted(values, b), strict=True):
            assert int(values[x] ^ values[y]).bit_count() <= 2
            group[group == group[x]] = group[y]
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    reach = near.copy()
    while (wider := reach @ reach).sum() > reach.sum():
        reach = wider
    assert ((group[:, None] == group) == reach).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(50)] + [(200, n) for n in range(100, 130)] + [(7, 7), (3, 2)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(n, 0) for n in range(1, 51)} | {(n, 100) for n in [*range(101, 130), 200]}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages(spark):
    docs = documents(spark)
    rows = [(row.doc_id, row.text or "") for row in docs.collect()]
    first: dict[tuple[str, ...], int] = {}
    for name, text in rows:
        words = WORDS.findall(text)
        for n in range(len(words) - 12):
            if name is not None:
                first[key] = min(first.get(key := tuple(words[n : n + 13]), name), name)
    want = []
    for name, text in rows:
        words = WORDS.findall(text)
        gone = [False] * len(words)
        for n in range(len(words) - 12):
            if name is not None and first[tuple(words[n : n + 13])] < name:
                gone[n : n + 13] = [True] * 13
        want.append((name, [word for word, out in zip(words, gone, strict=True) if not out], len(words), sum(gone)))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted([(r.doc_id, WORDS.findall(r.text), r.n_words, r.n_removed) for r in found], key=str) == sorted(want, key=str)
    assert sum(row.n_removed > 0 for row in found) >= 5
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_text_outside_passages_stays_as_it_is():
    assert repeated_passages.without("  a b\n\nc  d ", np.array([False, True, False, False])) == "  a c  d "
    assert repeated_passages.without("a b", np.array([True, True])) == ""


def test_fingerprints_tell_how_much_is_alike(spark):
    base, other = " ".join(invented(1, 2000)), " ".join(invented(2, 2000))
    half = len(base) // 2
    texts = [(base, base), (base, "moved " + base), (base, base[:half] + other[:half]), (base, other), ("", None), ("a", "b"), ("ab" * 5000, "ab" * 5000)]
    docs = spark.createDataFrame([(n, *own, "kept") for n, own in enumerate(texts)], "doc_id long, a string, b string, fingerprint string")
    found = phrase_fingerprints.with_fingerprints(docs, {"a": "x", "b": "y"}).withColumn("near", phrase_fingerprints.likeness("x", "y"))
    near = [row.near for row in found.orderBy("doc_id").collect()]
    assert near[0] == 1 and near[1] > 0.9 and 0.15 < near[2] < 0.55 and near[3] < 0.05 and near[4] == 1 and near[5] == 0 and near[6] == 1
    assert found.where("fingerprint = 'kept'").count() == len(texts)
    alone, among = phrase_fingerprints.fingerprints([base]), phrase_fingerprints.fingerprints(["", other, base, "", base[:50]])
    assert alone[0] == among[2]


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts in which either of two words marks the second category."""
    chosen = random.Random(8)
    data = []
    for n in range(1200):
        bad, low = chosen.random() < 0.3, chosen.random() < 0.4
        words = invented(n, 30) + [chosen.choice(["grim", "vile"])] * bad + ["### junk"] * low
        chosen.shuffle(words)
        data.append((n, " ".join(words), int(low), int(bad)))
    table = spark.createDataFrame(data, "doc_id long, text string, low int, bad int")
    chain = toxicity.train(table, table.where("doc_id < 800").select("doc_id", "low", "bad"), ["low", "bad"])
    odd = spark.createDataFrame([(5000, None), (None, "vile")], "doc_id long, text string")
    found = toxicity.score(table.select("doc_id", "text").union(odd), chain, ["p_low", "p_bad"]).cache()
    assert found.count() == 1202
    held = found.join(table, "doc_id").where("doc_id >= 800")
    assert held.where((F.col("p_bad") >= 0.5) == (F.col("bad") == 1)).count() >= 0.98 * 400
    assert held.where((F.col("p_low") >= 0.5) == (F.col("low") == 1)).count() >= 0.98 * 400
    nothing = toxicity.train(table, table.limit(0), ["low", "bad"])
    assert toxicity.score(table, nothing, ["low", "bad"]).where("bad > 0.01 or low > 0.01").count() == 0


def test_toxicity_of_rare_words(spark):
    """Made-up texts. The bad ones of a rare language share a stem, never a whole word,
    and are fewer than ten."""
    data = [(n, " ".join(invented(n, 30) + ["vile"] * (n % 4 == 0)), int(n % 4 == 0)) for n in range(600)]
    data += [(n, " ".join(invented(n, 30) + [f"zwyrok{end}" for end in invented(-n, 3)]), 1) for n in range(1000, 1016)]
    table = spark.createDataFrame(data, "doc_id long, text string, bad int")
    chain = toxicity.train(table, table.where("doc_id < 1008").select("doc_id", "bad"), ["bad"])
    found = toxicity.score(table.select("doc_id", "text"), chain, ["p_bad"]).join(table, "doc_id")
    assert found.where("doc_id >= 1008 and p_bad >= 0.5").count() >= 6
    assert found.where("bad = 0 and p_bad >= 0.5").count() == 0


def test_archives(spark, tmp_path):
    page = "<p>é</p>" * 20
    data = [(1, "http://a.example/", page), (5, "http://b.example/\r\nX: y", page), (3, None, page), (7, "u", "short"), (8, "u", "short"), (9, "u", None)]
    data += [(12, "u", "WARC/1.1\r\n\r\n" * 20), (None, "u", page[8:])]
    pages = spark.createDataFrame(data, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    warc.write_archives(pages, str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    found = {row.page_id: tuple(row)[1:] for row in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    want = {}
    for name, _, html in data:
        body = (html or "").encode()
        again = name in (3, 5)
        want[name] = (len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", 1 if again else None)
    assert found == want


def test_archives_of_a_page_captured_again(spark, tmp_path):
    """Made-up pages, of which two ids come with two payloads."""
    a, b, c = ("<p>" + letter * 200 for letter in "abc")
    pages = spark.createDataFrame([(1, "u", a), (2, "u", b), (5, "u", a), (5, "u", c), (6, "u", a), (6, "u", b)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    found = [(row.page_id, row.payload_digest, row.refers_to) for row in warc.read_archives(spark, str(tmp_path / "w")).collect()]
    want = [(1, a, None), (2, b, None), (5, a, 1), (5, c, None), (6, a, 1), (6, b, 2)]
    assert sorted(found, key=str) == sorted([(name, hashlib.sha256(body.encode()).hexdigest(), first) for name, body, first in want], key=str)


def test_vector_search_with_repeated_ids(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (7, [3.0, 0.0]), (7, [2.0, 0.0]), (7, [2.0, 0.0]), (0, [5.0, 0.0])], "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, F.col("vec_id") == 0, k=3, scale=1).collect()
    want = [(0, 1, 0, 5), (0, 2, 7, 3), (0, 3, 7, 2), (0, 1, 7, 15), (0, 2, 7, 10), (0, 3, 7, 10)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_vector_search(spark):
    chosen = np.random.default_rng(6)
    vectors = chosen.normal(size=(3000, 8)).round(2)
    vectors[100:200] = vectors[0]
    rows = [(n, own.tolist()) for n, own in enumerate(vectors)] + [(4000, None), (4050, [1.0, None] * 4), (4100, [float("nan")] * 8), (4150, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = vector_search.top_products(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for query in range(0, 3000, 50):
        scores = whole @ whole[query]
        best = [int(n) for n in np.lexsort((np.arange(3000), -scores)) if n != query][:5]
        want += [(query, rank, n, int(scores[n])) for rank, n in enumerate(best, 1)]
    assert [tuple(row) for row in found] == want


@pytest.mark.parametrize("scale", [1, 1 << 15])
def test_vector_search_answers_queries_together(monkeypatch, scale):
    """Several blocks and copies, with numbers for single and double precision."""
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    chosen = np.random.default_rng(scale)
    rows = chosen.integers(-9, 9, (2000, 6)).astype(float) * scale
    rows[500:900] = rows[3]
    ids, numbers = chosen.permutation(2000), np.arange(2000)
    asks = np.array([3, 4, 600, 899, 1999])
    candidates = vector_search.Candidates(numbers, ids, rows, rows[:20], 5)
    places, found, scores = candidates.top(asks, rows[asks])
    want = []
    for place, query in enumerate(asks):
        products = rows @ rows[query]
        want += [(place, ids[n], products[n]) for n in [n for n in np.lexsort((ids, -products)) if n != query][:5]]
    assert list(zip(places, found, scores, strict=True)) == want


def test_words_are_those_of_a_plain_split():
    texts = ["", " \t", "a", " one two\x0bone\n", "é" * 40 + " x", "long" * 9 + "\xa0y " + "long" * 9, "12345678 123456789 12345678", "z" * 100_000, "two"]
    found, known = words.read_words(texts), {}
    for text, own in zip(texts, found, strict=True):
        data = text.encode()
        assert [data[at:].split()[0] for at in own.starts] == data.split()
        for word, value in zip(data.split(), own.hashes.tolist(), strict=True):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)
