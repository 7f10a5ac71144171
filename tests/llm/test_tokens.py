"""Token counts, token files, packing and the SentencePiece codec against the libraries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytally.llm import packing, sentencepiece_codec, token_counts, token_files, tokenizing
from keytally.llm.tokenizing import WordTokenizer, read_tokenizer, tokenizer_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Pieces of made-up texts that tokenizers treat in different ways.
BITS = [" ", "  ", "\n", "\t", "\xa0", " ", "\x85", "\x1c", "​", "'s", "'S", "<|endoftext|>", "é", "é", "Σ", "ΑΣ"]
BITS += ["日本", "12", "½", "_", "a", "Word", "İ", "\x00", "👍🏽", "\r", "aaa", "▁", "</s>", "==", "..."]


def odd_texts(count: int) -> list[str]:
    chosen = random.Random(3)
    return ["", " ", "\n", "x" * 3000, "ab " * 2000] + ["".join(chosen.choices(BITS, k=chosen.randint(1, 12))) for _ in range(count)]


def rows(spark, texts):
    """Documents with a null text, a null id, a repeated row and an unrelated column
    named like a result."""
    data = [(n, text, "extra") for n, text in enumerate(texts)] + [(9000, None, None), (None, "no id", "x"), (9001, "twice", ""), (9001, "twice", "")]
    return spark.createDataFrame(data, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_library(name):
    own = WordTokenizer(read_tokenizer(name))
    texts = odd_texts(3000) + [f"a {chr(n)} b{chr(n)}  c {chr(n)}{chr(n)}d" for n in range(0x700)]
    for text in texts:
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize("name", FILES)
def test_ids_stay_right_when_words_are_forgotten(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 8)
    own = WordTokenizer(read_tokenizer(name))
    for text in ["one two three four five six", "two seven " + "long" * 50, "one eight two nine ten eleven twelve", "two one"] * 3:
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert "long" * 50 not in own._words


def test_token_counts(spark):
    tokenizer_json = read_tokenizer(FILES[0])
    texts = odd_texts(300)
    library = WordTokenizer(tokenizer_json).tokenizer
    found = token_counts.count_tokens(rows(spark, texts), tokenizer_json, limit=3).collect()
    assert len(found) == len(texts) + 4
    every = {**dict(enumerate(texts)), 9000: "", None: "no id", 9001: "twice"}
    for row in found:
        text = every[row.doc_id]
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 3)


def test_packed_bits_come_back():
    values = np.random.default_rng(1).integers(0, 1 << 13, 1001)
    for bits in (13, 16, 32):
        packed = token_files.pack(values, bits)
        assert len(packed) == -(-1001 * bits // 8)
        assert token_files.unpack(packed, bits, 0, 1001).tolist() == values.tolist()
        assert token_files.unpack(packed, bits, 7, 90).tolist() == values[7:97].tolist()


def test_token_files(spark, tmp_path):
    tokenizer_json = read_tokenizer(FILES[1])
    texts = odd_texts(200)
    token_files.write_token_files(rows(spark, texts), tokenizer_json, str(tmp_path / "ids"), end_id=1)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    library = WordTokenizer(tokenizer_json).tokenizer
    names = [None, *range(len(texts)), 9000, 9001, 9001]
    assert [row.doc_id for row in found] == names
    start = 0
    for row, text in zip(found, ["no id", *texts, "", "twice", "twice"], strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_random_access_to_a_block():
    ids = [np.arange(n, dtype="<u4") for n in (3, 0, 5)]
    blocks = [token_files.block([1, None, 3], ids, 13) + b"\n", token_files.block([4], [np.array([7], "<u4")], 13) + b"\n"]
    index = np.array([0, len(blocks[0])], "<u8").tobytes() + (2).to_bytes(8, "little") + b"TOKI\n"
    content = b"".join(blocks) + index
    offsets = token_files.block_offsets(content).tolist()
    assert [(name, own.tolist()) for name, own in token_files.read_block(content, offsets[1])] == [(4, [7])]
    assert [(name, len(own)) for name, own in token_files.read_block(content, offsets[0])] == [(1, 3), (None, 0), (3, 5)]


def test_packing_needs_no_padding():
    chosen = random.Random(5)
    lengths = [chosen.choice([1, 3, 500, 1024, 1025, 5000, chosen.randint(1, 3000)]) for _ in range(400)]
    pieces = packing.pack(lengths, 1024)
    sequences: dict[int, list[tuple[int, int]]] = {}
    covered: dict[int, list[tuple[int, int]]] = {}
    for doc, start, length, sequence, offset in pieces:
        sequences.setdefault(sequence, []).append((offset, length))
        covered.setdefault(doc, []).append((start, length))
    for parts, total in [*((covered[doc], length) for doc, length in enumerate(lengths)), *((own, None) for own in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == total if total else at <= 1024 and at.bit_count() == 1


def test_packing_keeps_every_id(spark):
    tokenizer_json = read_tokenizer(FILES[0])
    found = packing.pack_documents(rows(spark, odd_texts(100)), tokenizer_json, capacity=64, end_id=0)
    sums = found.groupBy("doc_id").agg(F.sum("length").alias("ids"), F.sum("doc_tokens").alias("x"), F.max("doc_tokens").alias("own"))
    assert sums.where("ids <> own and doc_id <> 9001").count() == 0
    assert found.select("doc_id").distinct().count() == 105 + 3
    assert packing.pack_documents(rows(spark, []).limit(0), tokenizer_json).count() == 0


def test_sentencepiece_ids_equal_those_of_the_library(spark):
    model = sentencepiece_codec.read_model(tokenizer_path("piece_bpe_32k.model"))
    codec = sentencepiece_codec.Codec(model)
    texts = odd_texts(3000)
    ids = codec.encode(texts)
    assert [own.tolist() for own in ids] == codec.library.encode(texts)
    docs = rows(spark, texts[:100])
    encoded = sentencepiece_codec.encode_documents(docs, model)
    again = sentencepiece_codec.decode_documents(encoded, model)
    want = {(row.doc_id, row.text or "") for row in docs.collect()}
    # A piece that stands for a space gives a space, also where the text had its sign.
    assert {(row.doc_id, row.text) for row in again.collect()} == {(name, text.replace("▁", " ")) for name, text in want}
    assert encoded.where("not round_trip").count() == sum("▁" in text for text in texts[:100])
