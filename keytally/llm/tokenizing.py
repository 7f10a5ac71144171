"""Token ids as the tokenizers library gives them, each distinct word encoded once.

A whole-text call of the library costs most of its time on words seen before. Both
kinds of tokenizer file read here split a text at white space before they merge
anything, so a text can be cut at single spaces, its distinct words encoded once per
worker process, and the ids put together again; the result equals encoding the whole
text. New words go to tiktoken, which is faster, if the vocabulary can be read as its
ranks; otherwise words of Latin letters go straight to the tokenizer's merge model. Texts
that hold one of the tokenizer's special strings or unusual white space, words in other
alphabets, and tokenizers of any other kind go through the library's own encoding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np

# Words kept per worker process; with their ids they take about 100 MB.
CACHED_WORDS = 500_000
# Longer words are encoded each time: they rarely come again and would take much memory.
LONGEST_CACHED = 100

# Code points below U+0250 by the classes that split patterns name \s, \p{L} and \p{N}.
SPACE = "\t-\r \x85\xa0"
LETTER = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
NUMBER = "0-9\xb2\xb3\xb9\xbc-\xbe"
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
# How byte-level tokenizers that keep spaces split any text.
BYTE_LEVEL_SPLIT = rf"{ENDINGS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a .json tokenizer file, to be sent to the executors."""
    with open(tokenizer_path(name, folder), encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters for themselves, the rest counted up from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + n) for n, byte in enumerate(hidden)}


class _Words(dict):
    """What is kept of each word, worked out when first asked for. None marks a word
    at which a text can't be cut."""

    def __init__(self, encode: Callable):
        super().__init__()
        self._encode, self._earlier = encode, {}

    def __missing__(self, word: str):
        found = self._earlier[word] if word in self._earlier else self._encode(word)
        if len(word) <= LONGEST_CACHED:
            self[word] = found
        return found

    def trim(self):
        """Forgets the words not asked for since as many new ones have come."""
        if len(self) > CACHED_WORDS // 2:
            self._earlier = self.copy()
            self.clear()


class WordTokenizer:
    """Encodes texts with a .json tokenizer, without begin, end or added special
    tokens, truncation or padding. Special strings inside a text are handled as the
    library does by default."""

    wants_ids = True

    def __init__(self, tokenizer_json: str):
        # One thread: Spark runs as many tasks as there are cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token["content"] for token in spec.get("added_tokens", [])]
        self.vocab_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if self.vocab_size <= 1 << 16 else np.dtype("<u4")
        self._alphabet = byte_alphabet()
        self._kind = self._kind_of(spec)
        if self._kind == "spaces kept":
            split = f"{ENDINGS}| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
        else:
            split = f"{ENDINGS}|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+"
        self._latin = re.compile("[\0-\u024f]*").fullmatch
        self._split = re.compile(split).findall
        self._ranks = self._ranks_of(spec["model"]) if self._kind == "spaces kept" and self.wants_ids else None
        self._first, self._words = _Words(self._of_part), _Words(self._of_word)

    @staticmethod
    def _kind_of(spec: dict) -> str | None:
        """How the tokenizer treats white space, where its split is one known here."""
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if spec.get("post_processor") or model["type"] != "BPE" or model.get("continuing_subword_prefix"):
            return None
        if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]:
            return None if spec.get("normalizer") else "spaces kept"
        steps = before.get("pretokenizers") or [{}]
        changes = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
        dropped = f"{ENDINGS}|[\\p{{L}}]+|[\\p{{N}}]|[^\\s\\p{{L}}\\p{{N}}]+"
        if steps[0].get("pattern") == {"Regex": dropped} and changes == ["NFC", "Replace", "Lowercase"]:
            return "spaces dropped"
        return None

    def _ranks_of(self, model: dict):
        """The vocabulary as tiktoken reads it. None if its ids don't follow the order of
        the merges, or if merges don't give each of its strings back as one token."""
        import tiktoken

        vocab, tokenize = self.tokenizer.get_vocab(with_added_tokens=False), self.tokenizer.model.tokenize
        merged = [vocab["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged) or any(len(tokenize(text)) != 1 for text in vocab):
            return None
        byte_of = {shown: byte for byte, shown in self._alphabet.items()}
        ranks = {bytes(map(byte_of.__getitem__, text)): own for text, own in vocab.items() if text not in self.special}
        return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def units(self, part: str) -> list[str] | None:
        """The strings of the byte-level vocabulary's alphabet that ``part`` is split
        into before merging; None if it holds characters beyond Latin."""
        if not self._latin(part):
            return None
        if self._kind == "spaces dropped":
            part = part.lower()
        if part.isascii() and part.isprintable():
            return [unit.replace(" ", self._alphabet[32]) for unit in self._split(part)]
        if not self._latin(part):
            return None
        return [unit.encode().decode("latin-1").translate(self._alphabet) for unit in self._split(part)]

    # What is kept of a text, a part of it and parts put together: here the ids.

    def of_whole(self, text: str):
        """From one call of the library."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def of_units(self, units: list[str]):
        """From the merges of each unit."""
        tokenize, ids = self.tokenizer.model.tokenize, array(self.dtype.char)
        for unit in units:
            ids.extend([token.id for token in tokenize(unit)])
        return ids.tobytes()

    joined = staticmethod(b"".join)

    def _of_part(self, part: str):
        if self._ranks:
            return array(self.dtype.char, self._ranks.encode_ordinary(part)).tobytes()
        units = self.units(part)
        return self.of_whole(part) if units is None else self.of_units(units)

    def _of_word(self, word: str):
        if self._kind == "spaces dropped":
            return self._of_part(word)
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return self._of_part(" " + word)

    def of_text(self, text: str):
        """The same as ``of_whole``, from words where the text can be cut."""
        for words in (self._first, self._words):
            words.trim()
        if self._kind is None or any(special in text for special in self.special):
            return self.of_whole(text)
        if self._kind == "spaces dropped":
            # str.split also cuts at these four, which aren't white space to the library.
            if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):
                return self.of_whole(text)
            return self.joined(map(self._words.__getitem__, text.split()))
        first, *words = text.split(" ")
        found = [*map(self._words.__getitem__, words)]
        if None in found or not first or first[-1].isspace():
            return self.of_whole(text)
        return self.joined([self._first[first], *found])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as an array of unsigned integers."""
        return np.frombuffer(self.of_text(text), self.dtype)


_loaded: dict[tuple[type, str], WordTokenizer] = {}


def loaded(tokenizer_json: str, kind: type[WordTokenizer] = WordTokenizer, *more) -> WordTokenizer:
    """The tokenizer of this worker process, so that later tasks find its words."""
    key = (kind, tokenizer_json)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = kind(tokenizer_json, *more)
    return _loaded[key]
