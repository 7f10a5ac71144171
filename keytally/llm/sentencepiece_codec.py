"""SentencePiece encoding and decoding, many words at a time.

A text's distinct words are grouped by length, and all words of a group advance together
through one Viterbi search: at each end position the hashes of all substrings ending
there are looked up among the sorted hashes of the vocabulary's pieces, and the best
last piece of each word is kept as its back pointer.

For a unigram model the best path has the highest sum of scores. A BPE model's merges
are such a path too: its last piece must be one that the merges would leave beside the
piece before it, and exactly one is. So both kinds give the ids of the library itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.arrow import id_and_text, map_texts

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
# Shifts that leave the first 20 and 21 bits.
BEGINNING, PAIR_SLOT = np.uint64(44), np.uint64(43)
CACHED_WORDS = 500_000
# A word with the spaces before it, or spaces alone; no piece has a space after another
# character. Line ends stand alone, since no piece contains one.
PARTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def read_model(path: str) -> bytes:
    """The content of a .model file, to be sent to the executors."""
    with open(path, "rb") as file:
        return file.read()


def codes(texts: Sequence[str]) -> np.ndarray:
    """The code points of texts of equal length, a row for each."""
    found = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return found.reshape(len(texts), -1).astype(np.uint64) + np.uint64(1)


def prefix_hashes(points: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... code points of each row."""
    found = np.zeros((len(points), points.shape[1] + 1), np.uint64)
    for at in range(points.shape[1]):
        found[:, at + 1] = found[:, at] * BASE + points[:, at]
    return found


class Codec:
    """Encodes and decodes with a SentencePiece model of kind ``bpe`` or ``unigram``,
    without begin or end tokens."""

    def __init__(self, model: bytes, kind: str = "bpe"):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        count = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(own) for own in range(count)]
        special = np.array([self.library.is_control(n) or self.library.is_unknown(n) or self.library.is_unused(n) or self.library.is_byte(n) for n in range(count)])
        self.bytes = {int(self.pieces[n][1:-1], 16): n for n in range(count) if self.library.is_byte(n)}
        self.scores = np.array([self.library.get_score(own) for own in range(count)])
        self.kind = kind
        self.normal = np.flatnonzero(~special)
        lengths = np.array([len(own) for own in self.pieces])
        self.longest = int(lengths[self.normal].max())
        hashes = np.zeros(count, np.uint64)
        for length in np.unique(lengths[self.normal]).tolist():
            own = self.normal[lengths[self.normal] == length]
            hashes[own] = prefix_hashes(codes([self.pieces[n] for n in own]))[:, -1]
        order = np.argsort(hashes[self.normal])
        self.keys, self.key_ids = hashes[self.normal][order], self.normal[order]
        # Most substrings are no piece, which the first bits of their hashes tell.
        self.beginnings = np.zeros(1 << 20, bool)
        self.beginnings[self.keys >> BEGINNING] = True
        self.hashes, self.lengths = hashes, lengths
        self.powers = np.cumprod(np.array([1] + [BASE] * self.longest, np.uint64))
        self._words: dict[str, bytes] = {}
        if kind == "bpe":
            self._trace_merges()

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(len(keys), -1)
        likely = np.flatnonzero(self.beginnings[keys >> BEGINNING])
        keys = keys[likely]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == keys, self.key_ids[at], -1)
        return found

    # BPE: which pieces the merges leave side by side.

    def _trace_merges(self) -> None:
        """For each piece, what stands at its left and right edge while it is merged
        together, from a single character on, and when each of these is merged away."""
        when = {self.pieces[n]: -float(self.scores[n]) for n in self.normal.tolist()}
        self.made = np.full(len(self.pieces), np.inf)
        self.answers = np.full(1 << 21, -1)
        edges: dict[str, tuple[float, list[str], list[str]]] = {}
        for piece in sorted(when, key=len):
            parts, time = [*piece], -np.inf
            while len(parts) > 1:
                best = min(range(len(parts) - 1), key=lambda n: (when.get(parts[n] + parts[n + 1], np.inf), n))
                own = when.get(parts[best] + parts[best + 1], np.inf)
                if own == np.inf:
                    break
                time, halves = max(time, own), (parts[best], parts[best + 1])
                parts[best : best + 2] = ["".join(halves)]
            if len(parts) > 1:
                continue
            left, right = ([], []) if len(piece) == 1 else (edges[halves[0]][1], edges[halves[1]][2])
            edges[piece] = (time, [*left, piece], [*right, piece])
        depth = max(len(side) for _, *sides in edges.values() for side in sides)
        self.left, self.right = (np.full((len(self.pieces), depth), -1) for _ in range(2))
        numbers = {self.pieces[n]: n for n in self.normal.tolist()}
        for piece, (time, left, right) in edges.items():
            own = numbers[piece]
            self.made[own] = time
            self.left[own, : len(left)] = [numbers[part] for part in left]
            self.right[own, : len(right)] = [numbers[part] for part in right]

    def _fit(self, pairs: np.ndarray) -> np.ndarray:
        """``_stay_apart`` for numbered pairs of pieces. Each answer is kept, in the last
        bit beside its pair, until another pair takes its slot."""
        slots = (pairs.astype(np.uint64) * BASE) >> PAIR_SLOT
        kept = self.answers[slots]
        new = np.flatnonzero(kept >> 1 != pairs)
        if len(new):
            each, place = np.unique(pairs[new], return_inverse=True)
            kept[new] = (each * 2 + self._stay_apart(*np.divmod(each, len(self.pieces))))[place]
            self.answers[slots[new]] = kept[new]
        return (kept & 1).astype(bool)

    def _stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging the text of two neighbouring pieces gives these two again:
        no merge across their border comes before those within them."""
        apart = (self.made[first] < np.inf) & (self.made[second] < np.inf)
        depth = self.left.shape[1]
        for i in range(depth):
            a = self.right[first, i]
            if not (a >= 0).any():
                break
            gone_a = self._merged_away(self.right, first, i)
            for j in range(depth):
                b = self.left[second, j]
                rows = np.flatnonzero(apart & (a >= 0) & (b >= 0) & (self.lengths[a] + self.lengths[b] <= self.longest))
                if not len(rows):
                    if not (b >= 0).any():
                        break
                    continue
                x, y = a[rows], b[rows]
                joined = self.find(self.hashes[x] * self.powers[self.lengths[y]] + self.hashes[y])
                time = np.maximum(np.where(joined >= 0, -self.scores[joined], np.inf), np.maximum(self.made[x], self.made[y]))
                # Of equal merges the leftmost comes first.
                cross = (joined >= 0) & (time < gone_a[rows]) & (time <= self._merged_away(self.left, second[rows], j))
                apart[rows[cross]] = False
        return apart

    def _merged_away(self, side: np.ndarray, pieces: np.ndarray, step: int) -> np.ndarray:
        if step + 1 == side.shape[1]:
            return np.full(len(pieces), np.inf)
        after = side[pieces, step + 1]
        return np.where(after >= 0, self.made[after], np.inf)

    # Encoding.

    def search(self, words: Sequence[str]) -> list[bytes]:
        """The ids of words of equal length."""
        points = codes(words)
        count, length = points.shape
        hashes = prefix_hashes(points)
        best = np.full((count, length + 1), -np.inf)
        best[:, 0] = 0
        piece, back = (np.full((count, length + 1), -1) for _ in range(2))
        missing = self.scores[self.normal].min() - 10
        for end in range(1, length + 1):
            rows, starts, found = [], [], []
            for size in range(1, min(end, self.longest) + 1):
                own = self.find(hashes[:, end] - hashes[:, end - size] * self.powers[size])
                hit = np.arange(count) if size == 1 else np.flatnonzero(own >= 0)
                rows.append(hit)
                starts.append(np.full(len(hit), end - size))
                found.append(own[hit])
            row, start, own = map(np.concatenate, (rows, starts, found))
            if self.kind == "bpe":
                before = piece[row, start]
                # Next to a text's edge, or a character without a piece, nothing merges.
                fits = (own < 0) | (self.made[own] < np.inf)
                beside = np.flatnonzero((before >= 0) & (own >= 0))
                fits[beside] &= self._fit(before[beside] * len(self.pieces) + own[beside])
                # One piece fits for each word.
                last = np.flatnonzero(fits)
                total = np.zeros(len(row))
            else:
                total = best[row, start] + np.where(own >= 0, self.scores[own], missing)
                order = np.lexsort((total, row))
                last = order[np.flatnonzero(np.diff(row[order], append=-1))]
            best[row[last], end], piece[row[last], end], back[row[last], end] = total[last], own[last], start[last]
        # The ends of the pieces on each word's best path.
        ends, at = np.zeros(piece.shape, bool), np.full(count, length)
        while (at > 0).any():
            ends[np.arange(count), at] = True
            at = back[np.arange(count), at] * (at > 0)
        ends[:, 0] = False
        ids = piece[ends].astype("<i4").tobytes()
        bounds = np.cumsum(4 * ends.sum(axis=1)).tolist()
        out = [ids[start:end] for start, end in pairwise([0, *bounds])]
        for n in np.flatnonzero((ends & (piece < 0)).any(axis=1)).tolist():
            own_ends = np.flatnonzero(ends[n])
            out[n] = self._with_bytes(words[n], piece[n, own_ends].tolist(), own_ends.tolist())
        return out

    def _with_bytes(self, word: str, pieces: list[int], ends: list[int]) -> bytes:
        """The ids of a word in which some characters have no piece (-1)."""
        ids = []
        for own, end in zip(pieces, ends, strict=True):
            if own >= 0:
                ids.append(own)
            elif self.bytes:
                ids += [self.bytes[byte] for byte in word[end - 1].encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.library.unk_id():
                ids.append(self.library.unk_id())
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        parts = [PARTS.findall(self.library.normalize(text)) for text in texts]
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        new = set().union(*parts).difference(self._words)
        # Of several spaces only the last can join the word.
        words = {part: SPACE * part.startswith(SPACE) + part.lstrip(SPACE) for part in new}
        by_length: dict[int, set[str]] = {}
        for word in words.values():
            by_length.setdefault(len(word), set()).add(word)
        found = {}
        for same in map(list, by_length.values()):
            found.update(zip(same, self.search(same), strict=True))
        for part, word in words.items():
            spaces = len(part) - len(word)
            self._words[part] = self._after_spaces(spaces, found[word]) if spaces else found[word]
        return [np.frombuffer(b"".join(map(self._words.__getitem__, own)), "<i4") for own in parts]

    def _after_spaces(self, spaces: int, ids: bytes) -> bytes:
        """``ids`` of a word that begins with a space, after more of these. Spaces merge
        last, so the word's own is one of them if nothing else took it."""
        single = np.array([self.library.piece_to_id(SPACE)], "<i4").tobytes()
        if ids[:4] == single:
            spaces, ids = spaces + 1, ids[4:]
        # The library puts one space before a text.
        run = self.library.encode(" " * (spaces - 1)) if spaces > 1 else None
        return (single if run is None else np.array(run, "<i4").tobytes()) + ids

    # Decoding.

    def decode(self, ids: Sequence[np.ndarray]) -> list[str]:
        """The text of each row of ids; the space before a text is taken off again."""
        if not hasattr(self, "_spelled"):
            shown = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
            for byte, own in self.bytes.items():
                shown[own] = bytes([byte])
            self._spelled = np.array(shown, object)
        texts = (b"".join(self._spelled[own]).decode("utf-8", "replace") for own in ids)
        return [text.removeprefix(" ") for text in texts]


def encode_documents(
    docs: DataFrame, model: bytes, kind: str = "bpe", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (array of int), and round_trip, whether
    decoding them gives the text again.

    A null text counts as empty and has no ids. Repeated rows give repeated results.
    Other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, kind))

    def run(parts: Iterator[tuple[list, list[str]]]) -> Iterator[dict]:
        codec = loaded(*shared.value)
        for names, texts in parts:
            ids = codec.encode(texts)
            same = [text == again for text, again in zip(texts, codec.decode(ids), strict=True)]
            yield {"doc_id": names, "ids": ids, "round_trip": same}

    return map_texts(id_and_text(docs, id_column, text_column), run, "doc_id long, ids array<int>, round_trip boolean")


def decode_documents(encoded: DataFrame, model: bytes, kind: str = "bpe") -> DataFrame:
    """Columns doc_id and text of a table with doc_id and ids; null ids give no text."""
    shared = encoded.sparkSession.sparkContext.broadcast((model, kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = loaded(*shared.value)
        for batch in batches:
            texts = codec.decode([np.array(own or [], np.int64) for own in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


_loaded: dict[tuple[bytes, str], Codec] = {}


def loaded(model: bytes, kind: str) -> Codec:
    """The codec of this worker process, so that later tasks find its words."""
    if (model, kind) not in _loaded:
        _loaded.clear()
        _loaded[model, kind] = Codec(model, kind)
    return _loaded[model, kind]
