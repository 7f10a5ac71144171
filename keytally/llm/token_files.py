"""Files of token ids, packed into the fewest bits that the vocabulary needs.

A file is a run of blocks and an index. All numbers are little-endian.

- Block: ``TOKB``, bits per id (uint32), documents (uint64), ids (uint64); then each
  document's id (int64; the smallest int64 for null) and number of ids (int64); then
  the ids, each in the same number of bits, lowest bit first; then a line feed.
- Index, at the end: the byte offset of each block (uint64), their number (uint64),
  ``TOKI``, a line feed.

Documents stand in ascending order of their ids, within a file and from file to file.
Files are written by Spark's own text sink, so they can go to any store it reaches and
a task that is lost and run again leaves no half-written file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.arrow import id_and_text, map_texts
from keytally.llm.tokenizing import loaded
from keytally.session import ensure_checkpoint_dir

BLOCK_IDS = 1 << 18
HEADER = struct.Struct("<4sIQQ")
NO_ID = -(1 << 63)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first, filled up to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack(data: bytes | memoryview, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` on of what ``pack`` made."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count, start * bits // 8).astype("<u4")
    first, end = start * bits, (start + count) * bits
    held = np.frombuffer(data, np.uint8, (end + 7) // 8 - first // 8, first // 8)
    each = np.unpackbits(held, bitorder="little")[first % 8 :][: count * bits].reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = each
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(count)


def block(doc_ids: list[int | None], ids: list[np.ndarray], bits: int) -> bytes:
    """One block, without its line feed."""
    lengths = np.array([len(own) for own in ids], "<i8")
    names = np.array([NO_ID if name is None else name for name in doc_ids], "<i8")
    head = HEADER.pack(b"TOKB", bits, len(ids), int(lengths.sum()))
    return head + names.tobytes() + lengths.tobytes() + pack(np.concatenate(ids), bits)


def block_offsets(content: bytes) -> np.ndarray:
    """Where each block of a file begins, from the file's index."""
    count, magic = struct.unpack("<Q4s", content[-13:-1])
    if magic != b"TOKI":
        raise ValueError("not a token file")
    return np.frombuffer(content, "<u8", count, len(content) - 13 - 8 * count).astype(np.int64)


def read_block(content: bytes, offset: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, of the block at ``offset``."""
    magic, bits, docs, count = HEADER.unpack_from(content, offset)
    if magic != b"TOKB":
        raise ValueError("not a block of token ids")
    names = np.frombuffer(content, "<i8", docs, offset + HEADER.size)
    lengths = np.frombuffer(content, "<i8", docs, offset + HEADER.size + 8 * docs)
    ids = unpack(memoryview(content)[offset + HEADER.size + 16 * docs :], bits, 0, count)
    ends = np.cumsum(lengths)
    for name, start, end in zip(names.tolist(), (ends - lengths).tolist(), ends.tolist(), strict=True):
        yield None if name == NO_ID else name, ids[start:end]


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    path: str,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encodes every text of ``docs``, puts ``end_id`` after each, and writes the ids
    to files under ``path`` in ascending order of the id column (nulls first).

    A null text counts as empty. Rows with the same id all stay, in the order of their
    texts. An empty table gives files without blocks. Other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        tokenizer = loaded(shared.value)
        bits = max(tokenizer.vocab_size - 1, end_id or 0).bit_length()
        end = np.array([] if end_id is None else [end_id], "<u4")
        names, held, size, at, offsets = [], [], 0, 0, []

        def close() -> bytes:
            nonlocal names, held, size, at
            data = block(names, held, bits)
            offsets.append(at)
            at += len(data) + 1
            names, held, size = [], [], 0
            return data

        for ids, texts in parts:
            for name, text in zip(ids, texts, strict=True):
                names.append(name)
                held.append(np.concatenate([tokenizer.encode(text), end]))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield {"data": [close()]}
        if names:
            yield {"data": [close()]}
        yield {"data": [np.array(offsets, "<u8").tobytes() + struct.pack("<Q4s", len(offsets), b"TOKI")]}

    ordered = id_and_text(docs, id_column, text_column).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = map_texts(ordered, encode, "data binary")
    blocks.select(F.col("data").cast("string").alias("value")).write.option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: doc_id, start (ids of all
    documents before it), n_tokens, ids_crc32 (of the ids as unsigned 32-bit
    little-endian numbers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                data, before = content.as_py(), 0
                for offset in block_offsets(data).tolist():
                    found = [(own, ids) for own, ids in read_block(data, offset)]
                    lengths = np.array([len(ids) for _, ids in found])
                    starts = before + np.cumsum(lengths) - lengths
                    before += int(lengths.sum())
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file": pa.array([name.as_py()] * len(found), pa.int64()),
                            "doc_id": pa.array([own for own, _ in found], pa.int64()),
                            "place": pa.array(starts, pa.int64()),
                            "n_tokens": pa.array(lengths, pa.int64()),
                            "ids_crc32": pa.array([zlib.crc32(ids.tobytes()) for _, ids in found], pa.int64()),
                        }
                    )

    ensure_checkpoint_dir(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    # Files are numbered in the order of the ids that they hold.
    numbered = files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content")
    docs = numbered.mapInArrow(read, "file long, doc_id long, place long, n_tokens long, ids_crc32 long").checkpoint()
    # One row for each file, so a running sum over all of them stays small.
    totals = docs.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return docs.join(before, "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
