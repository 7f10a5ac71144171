"""Packs documents into sequences of equal length at balanced cost.

The work that a sequence gives a model grows with its tokens and, through attention,
with the square of each document's length in it. Documents are taken in descending
length, and each goes to the sequence with the lowest estimated cost so far that still
has room for it. One that fits nowhere is cut to fill the room that is left.

Each partition of the table packs its own documents in bounded blocks, so nothing is
shuffled. A block's sequences have exactly as many places as it has tokens: full ones,
and for what is left over some whose lengths are powers of two. None needs padding.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from keytally.llm.arrow import id_and_text, map_texts
from keytally.llm.tokenizing import loaded

BLOCK_TOKENS = 1 << 21


def cost(length: int, capacity: int) -> float:
    """Estimated work for a piece: linear layers, and attention within the piece."""
    return length + length * length / capacity


def pack(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Packs documents of ``lengths`` tokens. Returns for each piece: document, start
    in it, length, sequence (from 0), offset in the sequence."""
    pieces, sequences = [], 0
    waiting = []  # the longest first, and of equal ones the earliest
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequences, 0))
            sequences += 1
        if length % capacity:
            waiting.append((-(length % capacity), doc, length - length % capacity))
    heapq.heapify(waiting)
    full, rest = divmod(-sum(piece[0] for piece in waiting), capacity)
    sizes = np.array([capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1])
    room, costs = sizes.copy(), np.zeros(len(sizes))
    while waiting:
        left, doc, start = heapq.heappop(waiting)
        fits = np.flatnonzero(room >= -left)
        to = int(fits[costs[fits].argmin()]) if len(fits) else int(room.argmax())
        length = min(-left, int(room[to]))
        pieces.append((doc, start, length, sequences + to, int(sizes[to] - room[to])))
        room[to] -= length
        costs[to] += cost(length, capacity)
        if length < -left:
            heapq.heappush(waiting, (left + length, doc, start + length))
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 1024,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encodes every text of ``docs``, puts ``end_id`` after each, and packs the ids
    into sequences of at most ``capacity``.

    One row per piece: doc_id, start (its document's ids before it), length, ids_crc32
    (of its ids as unsigned 32-bit little-endian numbers), doc_tokens (ids of its whole
    document), sequence_id, offset (in the sequence). Each id is in exactly one piece.
    A null text counts as empty; a document without any ids has no piece. Repeated rows
    are packed each for itself. Other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        tokenizer = loaded(shared.value)
        end = np.array([] if end_id is None else [end_id], "<u4")
        sequence = TaskContext.get().partitionId() << 40
        names, held, size = [], [], 0

        def close() -> dict:
            nonlocal names, held, size, sequence
            found = pack([len(ids) for ids in held], capacity)
            out = {
                "doc_id": [names[doc] for doc, *_ in found],
                "start": [start for _, start, *_ in found],
                "length": [length for _, _, length, *_ in found],
                "ids_crc32": [zlib.crc32(held[doc][start : start + length].tobytes()) for doc, start, length, *_ in found],
                "doc_tokens": [len(held[doc]) for doc, *_ in found],
                "sequence_id": [sequence + own for *_, own, _ in found],
                "offset": [offset for *_, offset in found],
            }
            sequence += 1 + max((own for *_, own, _ in found), default=0)
            names, held, size = [], [], 0
            return out

        for ids, texts in parts:
            for name, text in zip(ids, texts, strict=True):
                names.append(name)
                held.append(np.concatenate([tokenizer.encode(text), end]).astype("<u4"))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield close()
        if names:
            yield close()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return map_texts(id_and_text(docs, id_column, text_column), run, schema)
